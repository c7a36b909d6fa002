"""Test URL filtering via digest array lookups and via joins against brute-force rule matching."""

import random
import re

import pytest

from fleetmeter.llm import queries, queries_sql
from fleetmeter.llm.batches import map_rows
from fleetmeter.llm.digest_array import DigestArray
from fleetmeter.llm.url_filter import MAX_INDEX_BYTES, drop_blocked, classify_urls
from tests.builders import create_df, values
from tests.compare import assert_same_rows
from tests.llm.corpus import run_corpus_sql, with_clashing_columns


def pages(spark, rows):
    return with_clashing_columns(
        create_df(spark, "page_id bigint, url string", list(rows))
    )


def create_rules_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "verdict string, host string, path string", list(rows))
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/a?b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://blog.example.com/en/": (
            "blog.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?next=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://É.net/fr/\n1": ("É.net", "/fr/\n1", "net/fr/", "block"),
        f"x://{'a.' * 50_000}net/es/": (
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = classify_urls(
        pages(spark, enumerate(cases)), create_rules_df(spark, queries.URL_RULES)
    )
    assert values(result) == [
        (n, *expected) for n, expected in enumerate(cases.values())
    ]


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_index_lookup_and_join_match_brute_force(spark, max_index_bytes):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("/xé", k=4))
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 3))),
            path[: rng.randint(0, 5)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = [
        f"http://{host}{path}"
        for host, path in (generate_host_and_path() for _ in range(400))
    ]
    expected = []
    for n, url in enumerate(urls):
        host, path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        expected.append((n, host, path, rule, verdict))
    invalid_rules = [
        ("allow", None, "/"),
        ("allow", "", ""),
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("allow", "a", ".b"),
    ]
    pages_df = pages(spark, enumerate([*urls, None]))
    result = classify_urls(
        pages_df,
        create_rules_df(spark, rules + invalid_rules),
        "block",
        max_index_bytes,
    )
    assert values(result) == [*expected, (400, "", "", None, "block")]


def test_digest_collisions_are_resolved_by_comparing_keys(spark):
    entries_df = spark.range(0, 300, 2).selectExpr(
        "concat('ké', id) AS key", "id AS value"
    )
    index = DigestArray.distribute(entries_df, shard_rows=20, digest_bits=3)
    probes_df = spark.range(1).selectExpr(
        "transform(sequence(0, 299), n -> concat('ké', n))"
    )
    matches_df = map_rows(
        probes_df,
        lambda keys: index.lookup(keys, "value"),
        "position int, value bigint",
    )
    assert values(matches_df) == [(n, n) for n in range(0, 300, 2)]


def test_filter_preserves_columns_and_handles_empty_inputs(spark):
    pages_df = pages(
        spark,
        [(1, "http://a.org"), (None, None), (2, "http://b.org"), (2, "http://b.org")],
    )
    allowed_df = drop_blocked(
        pages_df, create_rules_df(spark, [("block", "A.org", None)])
    )
    assert allowed_df.dtypes == pages_df.dtypes
    assert values(allowed_df, "page_id", "host") == [
        (None, "mine"),
        (2, "mine"),
        (2, "mine"),
    ]
    assert drop_blocked(pages_df, create_rules_df(spark, [])).count() == 4
    assert classify_urls(
        pages(spark, []), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()


def test_query_matches_reference_sql_without_shuffling_or_reading_html(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir)
    assert_same_rows(
        result.toArrow(), run_corpus_sql(data_dir, queries_sql.URL_VERDICTS)
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        "Exchange" not in plan
        and "html" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
