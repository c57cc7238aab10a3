import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.execution import create_local_dataframe
from evenkeel.operators import order_statistics
from evenkeel.operators.order_statistics import (
    evenly_spaced_values,
    compute_quartiles,
    find_values_at_ranks,
)


def get_values_at_all_ranks(spark, values, data_type):
    df = create_local_dataframe(
        spark, [(0, value) for value in [*values, None]], f"key int, value {data_type}"
    )
    values_by_rank = find_values_at_ranks(df, ["key"], {(0,): range(len(values))})[(0,)]
    return [values_by_rank[rank] for rank in range(len(values))]


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=40)
)
def test_ranks_match_sorted_order_for_finite_doubles(spark, values):
    assert get_values_at_all_ranks(spark, values, "double") == sorted(values)


def test_ranks_distinguish_adjacent_and_extreme_doubles(spark):
    clustered_values = [1e9 + step * 2.0**-23 for step in range(20)] + [
        1e9 + 1,
        1e9 + 5000,
    ]
    values = [
        *clustered_values,
        1.7e308,
        1.6e308,
        1.5e308,
        -1.7e308,
        5e-324,
        1e-323,
        1.5e-323,
        0.0,
        -0.0,
    ]
    assert get_values_at_all_ranks(spark, values, "double") == sorted(values)


def test_ranks_preserve_bigint_precision(spark):
    values = [2**63 - 1 - step for step in range(10)] + [
        2**63 - 2**51,
        -(2**63),
        1 - 2**63,
        2 - 2**63,
        0,
        -1,
    ]
    assert get_values_at_all_ranks(spark, values, "bigint") == sorted(values)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_quartiles_match_numpy_with_heavily_duplicated_value(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(order_statistics, "MAX_BROADCAST_ROWS", broadcast_rows)
    values = np.concatenate(
        [np.random.default_rng(1).normal(1e4, 1, 4001), np.full(2000, 1e4 + 0.5)]
    )
    df = create_local_dataframe(
        spark,
        [("a", value) for value in values] + [("b", 3.0)],
        "key string, value double",
    )
    rows_by_key = {
        row.key: row for row in compute_quartiles(df.repartition(5), ["key"]).collect()
    }
    assert rows_by_key["a"][2:] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15
    )
    assert rows_by_key["b"][1:] == (1, 3.0, 3.0, 3.0)


@pytest.mark.parametrize("steps", [1, 7, 254])
def test_evenly_spaced_values_match_sorted_groups(spark, steps):
    clustered_values = (
        np.random.default_rng(2).normal(1e4, 1, 1500).tolist() + [1e4] * 700
    )
    groups = [
        [],
        [3.0],
        [2.0, 1.0],
        [5.0] * 9,
        [-1.7e308, -1.6e308, -1.5e308, 0.0],
        clustered_values[:30],
        clustered_values,
    ]
    rows = [
        (key, value) for key, values in enumerate(groups) for value in [*values, None]
    ]
    actual = evenly_spaced_values(
        create_local_dataframe(spark, rows, "key int, value double"), ["key"], steps
    )
    assert actual == {
        (key,): sorted(
            {
                values[(len(values) - 1) * step // steps]
                for step in range(steps + 1)
                if values
            }
        )
        for key, values in enumerate(map(sorted, groups))
    }


def test_quartiles_support_high_cardinality_keys(spark):
    df = spark.range(450_000).selectExpr("id div 3 AS key", "double(id) AS value")
    is_correct = "n_present = 3 AND q1 = 3 * key + 0.5 AND median = 3 * key + 1 AND q3 = 3 * key + 1.5"
    assert compute_quartiles(df, ["key"]).filter(is_correct).count() == 150_000


def test_out_of_range_rank_raises(spark):
    with pytest.raises(ValueError, match="outside its group"):
        find_values_at_ranks(
            create_local_dataframe(spark, [(0, 1.0)], "key int, value double"),
            ["key"],
            {(0,): [1]},
        )
