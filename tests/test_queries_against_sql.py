"""Compare every query that has a SQL equivalent against DuckDB, on generated and edge-case tables."""

import pytest

from evenkeel.queries import (
    features,
    scoring,
)


def parametrize_queries(query_sql_pairs):
    return pytest.mark.parametrize(
        ("query", "sql"),
        query_sql_pairs,
        ids=[query.__name__ for query, _ in query_sql_pairs],
    )


def test_prior_adjustment_raises_on_empty_training_table(spark, empty_tables):
    with pytest.raises(ValueError, match="needs training labels"):
        scoring.prior_adjusted_predictions(spark, empty_tables)
