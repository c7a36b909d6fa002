"""Allow or block pages using rules on the URL host and path.

Rules are stored in a memory-mapped digest array, so pages are classified without a shuffle. Each URL is matched in
two steps: look up the host and its parent domains to get the path lengths of their rules, then look up only the
path prefixes of those lengths.
"""

import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from fleetmeter.functions.sql import literal, named
from fleetmeter.llm.batches import make_arrow_udf
from fleetmeter.llm.digest_array import DigestArray
from fleetmeter.llm.staging import materialize
from fleetmeter.operators.joins import join_summary, union_all

ALLOW, BLOCK = "allow", "block"
MAX_INDEX_BYTES = 8 << 30

_LOWERCASE_TRANSLATE_ARGS = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
_URL_PART_TEMPLATE = (
    "regexp_extract(coalesce(make_valid_utf8(url), ''), '://([^/?#]*)([^?#]*)', {})"
)
_HOST = f"translate({_URL_PART_TEMPLATE.format(1)}, {_LOWERCASE_TRANSLATE_ARGS})"
_PATH = _URL_PART_TEMPLATE.format(2)
# Maximum length of a DNS name.
_MAX_HOST_LENGTH = 253


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as allowed or blocked.

    Returns one row per input row, with columns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule (``host``, ``path``, and a
    ``verdict`` of ``allow`` or ``block``) matches its host and all subdomains when its path is a prefix of the URL's.
    The longest ``rule`` (host and path concatenated) takes precedence; ties go to a blocking rule, then to the
    lexicographically greater one. If no rule matches, the verdict is ``default``.

    A rule with a null path matches every path. A rule is ignored if its host is missing or over 253 characters, its
    path does not start with ``/``, or its verdict is unknown. IDs may be null or duplicated, either table may be
    empty, and other columns are not read. If the rule index exceeds ``max_index_bytes``, matching falls back to joins,
    with identical results.
    """
    matched = _with_best_rule(pages.select("page_id", "url"), rules, max_index_bytes)
    return matched.selectExpr(
        "page.page_id",
        "host",
        "path",
        "best.rule",
        f"coalesce(best.verdict, {literal(default)}) AS verdict",
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all input columns."""
    matched = _with_best_rule(pages, rules, max_index_bytes)
    return matched.filter(coalesce("best.verdict", lit(default)) == ALLOW).select(
        "page.*"
    )


def _with_best_rule(
    pages: DataFrame, rules: DataFrame, max_index_bytes: int
) -> DataFrame:
    parsed = pages.selectExpr(
        "struct(*) AS page", f"{_HOST} AS host", f"{_PATH} AS path"
    )
    entries = materialize(_build_index_entries(rules), "url-rules")
    (index_bytes,) = entries.selectExpr(
        "coalesce(sum(32 + octet_length(key) + 4 * size(lengths)), 0)"
    ).first()
    if index_bytes > max_index_bytes:
        return _match_with_salted_joins(parsed, entries)
    index = DigestArray.distribute(entries)
    result_type = "struct<length int, verdict string, rule string>"
    match_udf = make_arrow_udf(
        pages.sparkSession,
        lambda hosts, paths: _probe_index(index, hosts, paths),
        result_type,
    )
    return parsed.withColumn("best", match_udf("host", "path"))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one row per ``key``: host keys hold their rules' path ``lengths``, and rule keys hold the ``verdict``."""
    valid_rules = rules.selectExpr(
        f"translate(host, {_LOWERCASE_TRANSLATE_ARGS}) AS host",
        "coalesce(path, '') AS path",
        "verdict",
    ).filter(
        f"length(host) BETWEEN 1 AND {_MAX_HOST_LENGTH} AND left(path, 1) IN ('', '/') AND verdict IN ('{ALLOW}', '{BLOCK}')"
    )
    hosts = valid_rules.selectExpr("host AS key", "length(path) AS length")
    grouped = union_all(
        [hosts, valid_rules.selectExpr("host || path AS key", "verdict")]
    ).groupBy("key")
    return grouped.agg(*named(lengths="collect_set(length)", verdict="max(verdict)"))


def _probe_index(
    index: DigestArray, hosts: pa.Array, paths: pa.Array
) -> list[tuple | None]:
    paths = paths.to_pylist()
    suffixes = [
        (row, suffix)
        for row, host in enumerate(hosts.to_pylist())
        for suffix in _host_suffixes(host)
    ]
    candidates = []
    for position, lengths in index.lookup(
        [suffix for _, suffix in suffixes], "lengths"
    ):
        row, suffix = suffixes[position]
        candidates += (
            (row, suffix + paths[row][:length])
            for length in lengths
            if length <= len(paths[row])
        )
    best_matches = {}
    for position, verdict in index.lookup([rule for _, rule in candidates], "verdict"):
        row, rule = candidates[position]
        best_matches[row] = max(best_matches.get(row, ()), (len(rule), verdict, rule))
    return [best_matches.get(row) for row in range(len(paths))]


def _host_suffixes(host: str) -> list[str]:
    """Return the host and its parent domains, excluding any that are too long to have a rule."""
    labels = f".{host}"[-_MAX_HOST_LENGTH - 1 :].split(".")
    return [".".join(labels[start:]) for start in range(1, len(labels))]


def _match_with_salted_joins(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    """Run the two-step lookup as salted joins over the distinct (host, path) pairs."""
    labels_expr = f"split(right('.' || host, {_MAX_HOST_LENGTH + 1}), '[.]') AS labels"
    distinct_urls = (
        parsed.select("host", "path").distinct().selectExpr("*", labels_expr)
    )
    suffix_expr = "explode(transform(labels, (_, i) -> array_join(slice(labels, i + 2, size(labels)), '.'))) AS key"
    url_cols = ["host", "path"]
    host_matches = join_summary(
        distinct_urls.selectExpr(*url_cols, suffix_expr),
        entries.select("key", "lengths"),
        ["key"],
        url_cols,
    )
    prefix_lengths = host_matches.selectExpr(
        *url_cols, "key", "explode(filter(lengths, n -> n <= length(path))) AS n"
    )
    candidates = prefix_lengths.selectExpr(*url_cols, "key || left(path, n) AS key")
    rule_matches = join_summary(
        candidates, entries.select("key", "verdict"), ["key"], url_cols
    )
    best_matches = rule_matches.groupBy(*url_cols).agg(
        expr("max(struct(length(key) AS length, verdict, key AS rule)) AS best")
    )
    return join_summary(parsed, best_matches, url_cols, ["page.url"], "left")
