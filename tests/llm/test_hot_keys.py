"""Test that joins on skewed keys are split across tasks when neither side can be broadcast."""

from collections import Counter

import pytest

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.jaccard_join import (
    SimilarPairs,
    _first_cells,
    _build_candidate_groups,
)
from evenkeel.llm.url_filter import apply_url_rules

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def tiny_limits(spark):
    for name, value in SKEW_JOIN_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in SKEW_JOIN_CONF:
        spark.conf.unset(name)


def get_last_join_line(df) -> str:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "Join" in line)


def test_url_rules_use_skew_join_for_hot_url(spark):
    pages_df = spark.range(20_000).selectExpr(
        "id", "concat('http://a.example/', if(id < 200, string(id), 'hot')) AS url"
    )
    rules = [("example", "/", "allow"), ("a.example", "/hot", "block")]
    result_df = apply_url_rules(
        pages_df,
        create_local_dataframe(
            spark, rules, "host string, path string, verdict string"
        ),
        max_index_bytes=0,
    )
    assert sum(row.verdict == "block" for row in result_df.collect()) == 19_800
    assert "skew=true" in get_last_join_line(result_df)


def test_link_counts_use_skew_join_for_large_duplicate_group(spark):
    duplicates_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "least(id, 200) AS original"
    )
    duplicates_df = duplicates_df.selectExpr(
        "*", "if(original = 200, 19800, 1) AS n_copies"
    )
    counts_df = SimilarPairs(
        duplicates_df, spark.range(200).selectExpr("id + 1 AS doc_id", "id AS other_id")
    ).link_counts()
    counts = dict(counts_df.collect())
    assert (len(counts), counts[0], counts[1], counts[199], counts[500]) == (
        20_000,
        1,
        2,
        19_801,
        19_800,
    )
    assert "skew=true" in get_last_join_line(counts_df)


def test_cell_assignment_uses_skew_join_for_large_candidate_group(spark):
    members_df = spark.range(20_000).selectExpr(
        "least(id, 200) AS hood", "id AS doc_id"
    )
    large_groups_df = create_local_dataframe(
        spark, [(200, 80, [200])], "hood long, n_cells long, pivots array<long>"
    )
    cells_df = _first_cells(members_df, large_groups_df)
    assert max(
        Counter(row.cell for row in cells_df.collect()).values()
    ) < 400 and "skew=true" in get_last_join_line(cells_df)


def test_block_count_lookup_uses_skew_join_for_hot_block(spark):
    shared_blocks_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "2 * least(id, 200) AS key"
    )
    count_expr = (
        "CASE WHEN doc_id < 200 THEN 2 WHEN doc_id = 200 THEN 19800 END AS n_holders"
    )
    shared_blocks_df = shared_blocks_df.selectExpr(
        "*", count_expr, "if(doc_id <= 200, doc_id, NULL) AS first_holder"
    )
    sketches_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "0 AS band", "0 AS spare", "9 AS n_shingles"
    )
    members_df = _build_candidate_groups(sketches_df, shared_blocks_df)
    assert max(Counter(row.hood for row in members_df.collect()).values()) == 19_800
    assert "skew=true" in members_df._jdf.queryExecution().executedPlan().toString()
