import random
import zlib

import pytest
from pyspark.sql import functions as F

from evenkeel.execution import create_local_dataframe
from evenkeel.llm import url_filter
from evenkeel.llm.url_filter import apply_url_rules
from tests.llm.support import preserves_clashing_columns, with_clashing_columns
from tests.support import assert_same_rows, collect_rows

# Synthetic rules and URLs.
RULES = [
    ("test", "/", "allow"),
    ("Shop.test", None, "block"),
    ("shop.test", "/help", "allow"),
    ("shop.test", "/help/é", "block"),
    ("a.shop.test", "/he", "block"),
    ("twice.test", "x", "allow"),
    ("twice.test", "/x", "block"),
    (None, "/", "block"),
    ("", "", "block"),
    ("other.test", "/", None),
]
LONG_PATH = "/" + "x" * 100_000
CASES = [
    ("http://SHOP.test", "shop.test", "", "shop.test", "block"),
    (
        "http://x.y.shop.test/helpful?q=/",
        "x.y.shop.test",
        "/helpful",
        "shop.test/help",
        "allow",
    ),
    (
        "https://shop.test/help/été#top",
        "shop.test",
        "/help/été",
        "shop.test/help/é",
        "block",
    ),
    ("https://shop.test/HELP", "shop.test", "/HELP", "shop.test", "block"),
    ("http://a.shop.test/help", "a.shop.test", "/help", "a.shop.test/he", "block"),
    ("http://workshop.test/", "workshop.test", "/", "test/", "allow"),
    ("http://workshop.test/", "workshop.test", "/", "test/", "allow"),
    ("http://twice.test/xy", "twice.test", "/xy", "twice.test/x", "block"),
    ("http://other.test?u=http://shop.test/", "other.test", "", None, "review"),
    (f"http://É.test{LONG_PATH}", "É.test", LONG_PATH, "test/", "allow"),
    ("http://shop.test.invalid/", "shop.test.invalid", "/", None, "review"),
    ("file:///shop.test", "", "/shop.test", None, "review"),
    ("shop.test/", "", "", None, "review"),
    ("", "", "", None, "review"),
    (None, "", "", None, "review"),
]


def run_url_filter(spark, cases, rules, **options):
    pages_df = with_clashing_columns(
        create_local_dataframe(spark, [case[:1] for case in cases], "url string")
    )
    rules = create_local_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    return apply_url_rules(
        pages_df.withColumn("rule", F.lit(1)), rules, default="review", **options
    )


def assert_expected_verdicts(result_df) -> None:
    assert_same_rows(
        collect_rows(result_df.select("url", "host", "path", "rule", "verdict")), CASES
    )
    assert preserves_clashing_columns(result_df)


def test_applies_longest_matching_rule_without_a_shuffle(spark):
    result_df = run_url_filter(spark, CASES, RULES)
    assert_expected_verdicts(result_df)
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_hash_collisions_across_shards_do_not_change_verdicts(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 100)
    assert_expected_verdicts(
        run_url_filter(spark, CASES, RULES, digest=lambda key: zlib.crc32(key) % 3)
    )


def test_applies_rules_when_index_is_too_large_to_broadcast(spark):
    assert_expected_verdicts(run_url_filter(spark, CASES, RULES, max_index_bytes=1))


@pytest.mark.parametrize("max_index_bytes", [1, 1 << 30])
def test_random_rules_match_brute_force(spark, monkeypatch, max_index_bytes):
    monkeypatch.setattr(url_filter, "SHARD_BYTES", 2000)
    rng = random.Random(0)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        labels, segments = (
            rng.choices(["a", "b", "ab"], k=rng.randint(min_parts, max_parts))
            for min_parts in (1, 0)
        )
        return ".".join(labels), "".join(f"/{segment}" for segment in segments)

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    cases = []
    for host, path in (random_host_and_path(4) for _ in range(500)):
        matches = [
            (len(h + p), v, h + p)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "review", None))
        cases.append((f"http://{host}{path}", rule, verdict))
    result_df = run_url_filter(
        spark,
        cases,
        rules,
        max_index_bytes=max_index_bytes,
        digest=lambda key: zlib.crc32(key) % 101,
    )
    assert_same_rows(collect_rows(result_df.select("url", "rule", "verdict")), cases)


@pytest.mark.parametrize("rules", [[], [("shop.test", "/nowhere", "block")]])
def test_uses_default_verdict_when_no_rule_matches(spark, rules):
    assert collect_rows(
        run_url_filter(spark, CASES, rules).select("rule", "verdict")
    ) == [(None, "review")] * len(CASES)


def test_empty_input(spark):
    assert run_url_filter(spark, [], RULES).isEmpty()
