"""Comparing results with DuckDB and with plain Python."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        # Parquet statistics leave NaN out, and DuckDB would conclude from them that there is none.
        connection.execute("SET disabled_optimizers = 'statistics_propagation'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        cursor = connection.execute(sql)
        return [entry[0] for entry in cursor.description], cursor.fetchall()


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    names, expected = run_sql(sql, folder)
    assert result.columns == names
    assert_same_rows(collect_rows(result), expected)


def collect_rows(table: DataFrame) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.toArrow().columns)))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """The same rows in any order, with floats equal to nine digits."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for mine, theirs in zip(actual, expected):
        assert _is_close(mine, theirs), f"{mine} differs from {theirs}"


def to_matrix(lists) -> np.ndarray:
    """A pandas column of equally long lists as a matrix, with NaN for gaps."""
    return np.array(list(lists), dtype=float)


def compute_codes_and_weights(labels) -> tuple[np.ndarray, np.ndarray]:
    """Each row's class code and its balanced weight."""
    _, codes, counts = np.unique(labels, return_inverse=True, return_counts=True)
    return codes, len(codes) / (len(counts) * counts[codes])


def balanced_accuracy(truth, predicted) -> float:
    truth, predicted = np.asarray(truth), np.asarray(predicted)
    return float(
        np.mean([np.mean(predicted[truth == label] == label) for label in set(truth)])
    )


def macro_f1(truth, predicted) -> float:
    truth, predicted = np.asarray(truth), np.asarray(predicted)
    sides = [(truth == label, predicted == label) for label in {*truth, *predicted}]
    return float(
        np.mean(
            [
                2 * (real & guessed).sum() / (real.sum() + guessed.sum())
                for real, guessed in sides
            ]
        )
    )


def _is_close(mine, theirs) -> bool:
    if isinstance(mine, (list, tuple)) and isinstance(theirs, (list, tuple)):
        return len(mine) == len(theirs) and all(map(_is_close, mine, theirs))
    if isinstance(mine, float) and isinstance(theirs, (int, float)):
        return math.isclose(mine, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return mine == theirs


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(value) for value in row if not isinstance(value, (float, list, type(None)))
    ]
    return exact, [
        f"{value:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
