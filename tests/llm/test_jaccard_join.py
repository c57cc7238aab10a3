import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import jaccard_join
from evenkeel.llm.batches import to_binary_array
from evenkeel.llm.components import connected_components
from evenkeel.llm.jaccard_join import JaccardJoin
from evenkeel.llm.parity_sketches import (
    MIN_COUNTED_SETS,
    Similarity,
    build_counted_sketches,
    build_parity_sketches,
)
from tests.llm.support import (
    documents,
    preserves_clashing_columns,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def all_links(
    shingle_sets: dict[int, set], threshold_percent: int = 80
) -> set[tuple[int, int]]:
    pairs = combinations(
        sorted((item for item in shingle_sets.items() if item[1]), reverse=True), 2
    )
    return {
        (doc_id, other_id)
        for (doc_id, a), (other_id, b) in pairs
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Generate exact duplicates, chains of cumulative edits, and a shared passage with suffixes of varying length, mostly near the threshold."""
    rng = random.Random(5)
    texts = [generate_text(0, 30)] * 40
    for seed, n_words in enumerate([3, 6, 9, 14, 20, 36, 37, 68, 70, 133, 260, 520]):
        words = generate_text(seed + 1, n_words).split()
        for _ in range(12):
            for _ in range(rng.randrange(n_words // 40 + 2)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
            words += generate_text(rng.random(), rng.randrange(3)).split()
            texts.append(" ".join(words))
    for i in range(150):
        prefix = generate_text(i % 7 + 50, i % 7 * 4)
        suffix = generate_text(i % 31 + 60, i % 31)
        texts.append(
            f"{prefix} {generate_text(99, 60)} {suffix} {generate_text(i + 100, rng.randrange(12))}"
        )
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(), JaccardJoin(cell_documents=4), JaccardJoin(Similarity(2, 55))],
)
def test_components_match_brute_force(spark, join):
    rows = make_near_duplicate_corpus()
    shingle_sets = {
        doc_id: get_shingles(text, join.similarity.shingle_words)
        for doc_id, text in rows
    }
    links = all_links(shingle_sets, join.similarity.percent)
    result = join.run(documents(spark, rows))
    assert set(collect_rows(result.links)) <= links
    expected = [
        (doc_id, len(shingle_sets[doc_id]), min_id)
        for doc_id, min_id in reference_connected_components(
            shingle_sets, links
        ).items()
    ]
    assert_same_rows(collect_rows(result.classes()), expected)


def test_all_links_option_lists_and_counts_every_link(spark):
    rows = [*make_near_duplicate_corpus(), (-1, None), (-2, "")]
    shingle_sets = {doc_id: frozenset(get_shingles(text)) for doc_id, text in rows}
    links = all_links(shingle_sets)
    canonical_ids = {
        shingles: doc_id for doc_id, shingles in reversed(shingle_sets.items())
    }
    n_links = Counter(doc_id for link in links for doc_id in link)
    n_copies = Counter(shingle_sets.values())
    result = JaccardJoin(cell_documents=8).run(
        documents(spark, [*rows, rows[0], (None, rows[0][1])]), all_links=True
    )
    assert sorted(collect_rows(result.all_links.pairs)) == sorted(
        filter(set(canonical_ids.values()).issuperset, links)
    )
    expected_copies = [
        (doc_id, canonical_ids[shingle_sets[doc_id]], n_copies[shingle_sets[doc_id]])
        for doc_id in n_links
    ]
    assert_same_rows(collect_rows(result.all_links.copies), expected_copies)
    expected_counts = [(doc_id, n_links[doc_id]) for doc_id in [*shingle_sets, None]]
    assert_same_rows(
        collect_rows(result.classes().select("doc_id", "n_links")), expected_counts
    )


def test_handles_edge_case_rows(spark):
    exactly_at_threshold = [
        (30, generate_text(2, 12)),
        (31, generate_text(2, 14)),
        (32, generate_text(3, 11)),
        (33, generate_text(3, 13)),
    ]
    rows = [
        *make_edge_case_rows(),
        (40, "ONE"),
        (41, "no id"),
        (42, "THIS"),
        (43, "é"),
        (44, "É"),
        (45, generate_text(1, 240_000)),
    ]
    rows += exactly_at_threshold
    result = JaccardJoin().run(documents(spark, rows))
    texts = {
        doc_id: text
        for doc_id, text in sorted(rows, key=lambda row: row[1] or "")
        if doc_id is not None
    }
    duplicate_of = {31: 30, 40: 3, 42: 21, 45: -7}
    expected = [
        (doc_id, len(get_shingles(text)), duplicate_of.get(doc_id, doc_id))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        collect_rows(result.classes()), [*expected, (None, 1, None), (None, 0, None)]
    )
    deduped_df = result.representatives()
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id")),
        [(doc_id,) for doc_id in [*texts.keys() - duplicate_of.keys(), None, None]],
    )
    assert (
        preserves_clashing_columns(deduped_df)
        and deduped_df.columns == result.documents.columns
    )


def test_handles_empty_input(spark):
    result = JaccardJoin().run(documents(spark, []), all_links=True)
    assert result.classes().isEmpty() and result.representatives().isEmpty()


def test_duplicate_group_produces_linear_number_of_links(spark):
    result = JaccardJoin().run(
        documents(
            spark, [(i, f"{generate_text(0, 80)} {i % 900}") for i in range(3000)]
        )
    )
    assert result.links.count() < 10 * 3000
    assert collect_rows(result.classes().groupBy("component_id").count()) == [(0, 3000)]


@given(
    st.sets(st.integers(0, 2**64 - 1)),
    st.sets(st.integers(0, 2**64 - 1)),
    st.integers(1, 4),
)
def test_hamming_distance_never_exceeds_symmetric_difference(left, right, n_words):
    sketches = build_parity_sketches(
        np.array([*left, *right], np.uint64), np.array([len(left), len(right)]), n_words
    )
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= len(left ^ right)


@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.floats(0, 1),
    st.sampled_from([51, 70, 80, 100]),
)
def test_sets_at_threshold_share_block_key_after_pruning(
    seed, n_common, left_fraction, threshold_percent
):
    n_differing = n_common * (100 - threshold_percent) // threshold_percent
    words = [f"{seed}-{i}" for i in range(n_common + n_differing)]
    n_left_only = int(left_fraction * n_differing)
    texts = [" ".join(words[: n_common + n_left_only]), " ".join(words[n_left_only:])]
    batch = pa.record_batch({"doc_id": [0, 1], "text": texts})
    required_keys = [set(), set()]
    for row in pa.concat_batches(
        Similarity(1, threshold_percent).sketch([batch])
    ).to_pylist():
        required_keys[row["doc_id"]].update(sorted(row["keys"])[max(row["spare"], 0) :])
    assert required_keys[0] & required_keys[1]


@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_connected_components_on_chain_and_star_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(-20, 200)] + [
        (999, node) for node in range(300, 400)
    ]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)] * 2
    result_df = connected_components(
        create_local_dataframe(spark, edges, "doc_id long, other_id long"),
        links_per_task,
    )
    assert sorted(collect_rows(result_df)) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )


def make_edited_copies(n_copies: int) -> list[tuple[int, str]]:
    """Generate copies of one text with a few words replaced. Many fall just below the similarity threshold with every other copy."""
    rng, texts = random.Random(3), []
    for _ in range(n_copies):
        words = generate_text(0, 150).split()
        for _ in range(rng.randrange(7)):
            words[rng.randrange(len(words))] = rng.choice(["the", "of"])
        texts.append(" ".join(words))
    return list(enumerate(texts))


def test_edited_copies_are_verified_in_few_candidate_groups(spark, monkeypatch):
    rows = make_edited_copies(400)
    original_first_cells = jaccard_join._first_cells
    member_counts = []

    def spy_first_cells(members_df, large_groups_df):
        member_counts.append(members_df.count())
        return original_first_cells(members_df, large_groups_df)

    monkeypatch.setattr(jaccard_join, "_first_cells", spy_first_cells)
    result = JaccardJoin(cell_documents=8).run(documents(spark, rows))
    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in rows}
    assert dict(
        collect_rows(result.classes().select("doc_id", "component_id"))
    ) == reference_connected_components(shingle_sets, all_links(shingle_sets))
    assert member_counts[0] < 3 * len(rows)


def test_link_cells_finds_all_pairs_with_counted_sketches():
    rows = sorted(
        make_edited_copies(MIN_COUNTED_SETS), key=lambda row: len(get_shingles(row[1]))
    )
    doc_ids, texts = map(list, zip(*rows))
    shingles = to_binary_array(*Similarity().shingle_sets(pa.array(texts)))
    cell = pa.record_batch(
        {
            "cell": [0] * len(rows),
            "doc_id": doc_ids,
            "component_id": doc_ids,
            "shingles": shingles,
        }
    )
    pairs = Similarity().link_cells(cell, spanning=False).to_pydict()
    assert set(zip(*pairs.values())) == all_links(
        {doc_id: get_shingles(text) for doc_id, text in rows}
    )


@given(
    st.lists(st.sets(st.integers(0, 200), min_size=1), min_size=2, max_size=30),
    st.integers(1, 4),
)
def test_counted_sketches_lower_bound_symmetric_difference_and_are_exact_when_wide_enough(
    shingle_sets, n_words
):
    shingles = np.array(
        [shingle for shingle_set in shingle_sets for shingle in shingle_set], np.uint64
    )
    sketches, n_singletons = build_counted_sketches(
        shingles, np.array(list(map(len, shingle_sets))), n_words
    )
    lower_bound = (
        np.bitwise_count(sketches[0] ^ sketches[1]).sum() + n_singletons[:2].sum()
    )
    exact = len(shingle_sets[0] ^ shingle_sets[1])
    assert lower_bound == exact if n_words == 4 else lower_bound <= exact
