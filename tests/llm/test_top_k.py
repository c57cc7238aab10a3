import math
from pathlib import Path

import numpy as np
import pytest

from evenkeel.execution import create_local_dataframe
from evenkeel.llm.top_k import VectorBucket, top_inner_products
from tests.llm.support import with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def table(spark, rows, element_type: str):
    return with_clashing_columns(
        create_local_dataframe(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        )
    )


def brute_force_top_k(queries, vectors, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize(
    "number, width, spread", [("long", 3, 1.0), ("double", 2, 0.0), ("double", 16, 2.0)]
)
def test_matches_brute_force_across_multiple_blocks(spark, number, width, spread):
    rng = np.random.default_rng(width)
    points = rng.normal(size=(3000, width))
    points *= (
        8
        * rng.lognormal(0, spread, (3000, 1))
        / np.linalg.norm(points, axis=1, keepdims=True)
    )
    points[::3], points[50] = points[0], 0
    vectors = list(
        enumerate((points.astype(int) if number == "long" else points).tolist())
    )
    result_df = top_inner_products(
        table(spark, vectors[::50], number),
        table(spark, vectors, number),
        5,
        block_rows=700,
    )
    assert_same_rows(
        collect_rows(result_df), brute_force_top_k(vectors[::50], vectors, 5)
    )


def test_edge_case_rows_with_blocks_smaller_than_k(spark):
    valid = [
        (1, [1.0, 2.0]),
        (2, [-1.0, -2.0]),
        (3, [-3.0]),
        (4, []),
        (5, [-0.5, -0.5, 9.0]),
        (6, [1.0, 2.0]),
    ]
    valid.append((11, [1e200]))
    invalid = [
        (None, [5.0, 5.0]),
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [math.inf]),
    ]
    df = table(spark, [*valid, *invalid, valid[0], (2, [-4.0, 0.0])], "double")
    assert_same_rows(
        collect_rows(top_inner_products(df, df, 7, block_rows=2)),
        brute_force_top_k(valid, valid, 7),
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    vectors = [
        (0, [2 * 10**9, 1]),
        *((vec_id, [2 * 10**9, vec_id % 7]) for vec_id in range(1, 30)),
    ]
    result_df = top_inner_products(
        table(spark, vectors[:1], "long"),
        table(spark, vectors, "long"),
        5,
        block_rows=10,
    )
    assert sorted(collect_rows(result_df)) == brute_force_top_k(vectors[:1], vectors, 5)


def test_large_norm_vectors_raise_only_when_a_top_k_score_overflows(spark):
    vectors = [
        (0, [256, 0]),
        (1, [128, 0]),
        (2, [512 * 10**7, 0]),
        (3, [3, 2**100]),
        (4, [-(2**90), 0]),
    ]
    df = table(
        spark,
        [(vec_id, list(map(float, vector))) for vec_id, vector in vectors],
        "double",
    )
    result_df = top_inner_products(
        df.filter("vec_id = 0"), df, 3, block_rows=2, whole_numbers=True
    )
    assert sorted(collect_rows(result_df)) == brute_force_top_k(vectors[:1], vectors, 3)
    with pytest.raises(Exception, match="vectors 0 and 4 overflows"):
        top_inner_products(df.filter("vec_id = 0"), df, 4, whole_numbers=True)


def test_empty_queries_or_vectors(spark):
    non_empty_df = table(spark, [(1, [1]), (2, [2])], "long")
    empty_df = table(spark, [], "long")
    assert (
        top_inner_products(non_empty_df, empty_df, 3).isEmpty()
        and top_inner_products(empty_df, non_empty_df, 3).isEmpty()
    )


def test_cleans_up_intermediate_vector_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    vectors_df = table(spark, [(1, [1]), (2, [2])], "long")
    before = set(checkpoint_dir.glob("*/_SUCCESS"))
    result_df = top_inner_products(vectors_df, vectors_df, 1)
    assert len(set(checkpoint_dir.glob("*/_SUCCESS")) - before) == 1 and sorted(
        collect_rows(result_df)
    ) == [(1, 1, 2, 2), (2, 1, 1, 2)]


def test_high_local_threshold_prunes_candidates():
    angles = np.linspace(0, 2 * np.pi, 1000, endpoint=False)
    bucket = VectorBucket(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.ones(1000)
    )
    _, rows = bucket.candidates(
        np.array([[2.0, 0.0]]),
        np.array([2.0]),
        np.array([2 * np.cos(angles[3])]),
        wanted=1,
    )
    assert sorted(rows) == [0, 1, 2, 3, 997, 998, 999]


def test_partial_products_prune_candidates_when_some_coordinates_dominate():
    points = np.random.default_rng(0).normal(size=(1000, 64)) * np.where(
        np.arange(64) % 4, 0.1, 1
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    products = points[:50] @ points.T
    thresholds = np.sort(products)[:, -5]
    candidates = set(
        zip(
            *VectorBucket(points, np.ones(1000)).candidates(
                points[:50], np.ones(50), thresholds, wanted=5
            )
        )
    )
    assert (
        set(zip(*np.nonzero(products >= thresholds[:, None]))) < candidates
        and len(candidates) < 0.02 * products.size
    )
