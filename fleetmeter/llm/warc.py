"""Write web pages to WARC archives with payload deduplication, and read them back.

Archives are opened by Python tasks, so the path must be accessible to Arrow on every node: a shared mount, HDFS, S3
or Google Cloud Storage.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession

from fleetmeter.functions.sql import assign, with_columns_evaluated_once, named
from fleetmeter.functions.times import to_micros
from fleetmeter.llm.batches import add_library_to_local_workers
from fleetmeter.llm.staging import broadcast_if_small, materialize, workspace
from fleetmeter.llm.warc_source import SCHEMA, WarcDataSource
from fleetmeter.operators.joins import join_summary, union_all

# Standard WARC identifiers for an HTTP response and for a revisit with an identical payload.
_HTTP_RESPONSE = "application/http; msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    r"concat('HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ', "
    r"length(payload), '\r\n\r\n')"
)
_PAGE_ID_FIELD = "Page-ID"
_URI_ESCAPES = {r"\r": "%0D", r"\n": "%0A", r"\t": "%09", " ": "%20"}


def read_warc(
    spark: SparkSession, path: str, where: Column | str | None = None, **options: object
) -> DataFrame:
    """Read the WARC records at ``path`` that satisfy ``where``. See ``warc_source`` for the schema and options.

    Predicates on record type, ID, URI, date, length and other header columns are pushed down and evaluated before the
    payload is decoded. A directory with no archives returns an empty DataFrame.
    """
    _register_data_source(spark)
    reader = (
        spark.read.format("warc")
        .schema(SCHEMA)
        .option("minPartitions", spark.sparkContext.defaultParallelism)
    )
    records = reader.options(**options).load(path)
    # Spark 4.1 reuses the last filters pushed into a loaded Python source for all its other scans, which drops rows.
    # The ``inline`` generator blocks pushdown of downstream filters, so the source only ever sees ``where``.
    return (records if where is None else records.filter(where)).selectExpr(
        "inline(array(struct(*)))"
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append records to a directory as new archives.

    Uses the ``read_warc`` schema, of which only ``record_type``, ``record_id`` and ``date`` are required.
    """
    _register_data_source(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    **options: object,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``), dated ``captured_at`` (default: now).

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the greatest ID, then the
    greatest URL, is written as a ``response``, and the others as ``revisit`` records that refer to it. Smaller pages
    are always responses. Payloads are not shuffled as long as the table of duplicate hashes can be broadcast.

    Null HTML is treated as empty, and HTML is stored as UTF-8 without truncation. A null URL becomes ``about:blank``,
    and whitespace in URLs is percent-encoded. Null IDs sort lowest. Duplicate rows produce identical records. Other
    columns are not read, and empty input produces an empty directory.
    """
    uri_expr = "coalesce(make_valid_utf8(url), 'about:blank')"
    for character, escaped in _URI_ESCAPES.items():
        uri_expr = f"replace({uri_expr}, '{character}', '{escaped}')"
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"{uri_expr} AS uri",
        "binary(coalesce(html, '')) AS payload",
    )
    hashed = with_columns_evaluated_once(
        normalized, content="unhex(sha2(payload, 256))"
    )
    capture_time = captured_at or datetime.now(UTC).replace(microsecond=0)

    with workspace(pages.sparkSession, "archive") as save:
        grouped = hashed.filter(f"length(payload) >= {min_revisit_bytes}").groupBy(
            "content"
        )
        duplicates = grouped.agg(
            *named(original="max(struct(page_id, uri))", pages="count(*)")
        ).filter("pages > 1")
        originals = broadcast_if_small(
            save(duplicates.drop("pages")), "8 + length(original.uri)"
        )
        write_warc(
            _build_records(
                join_summary(hashed, originals, ["content"], ["page_id"], "left"),
                capture_time,
            ),
            path,
            **options,
        )


def read_archived_pages(
    spark: SparkSession, path: str, with_payloads: bool = False
) -> DataFrame:
    """Read one row per response or revisit record at ``path``, resolving each revisit to its original response.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` (the ID of
    a revisit's original page) and ``url``. Size and digest are computed from the payload as read. ``with_payloads``
    adds the ``payload`` column. Page IDs are null for third-party archives, and a revisit whose response is missing
    has nulls in all columns taken from that response. Duplicate records produce duplicate rows.
    """
    page_cols = (
        f"try_cast(headers['{_PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
        "record_type",
        "target_uri AS url",
    )
    payload_cols = ["payload"] if with_payloads else []
    content_cols = (
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        *payload_cols,
    )
    responses = read_warc(spark, path, "record_type = 'response'").selectExpr(
        "record_id", *page_cols, *content_cols
    )
    responses = materialize(responses, "archived-responses")
    revisits = read_warc(spark, path, "record_type = 'revisit'", payloads=False)
    revisits = materialize(
        revisits.selectExpr(*page_cols, "refers_to AS target"), "archived-revisits"
    )
    originals = responses.selectExpr(
        "record_id AS target",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
        *payload_cols,
    )
    referenced = originals.join(
        revisits.select("target").distinct(), "target", "semi"
    ).dropDuplicates(["target"])
    combined = union_all(
        [
            responses,
            join_summary(revisits, referenced, ["target"], ["page_id", "url"], "left"),
        ]
    )
    return combined.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        *payload_cols,
    )


def _build_records(pages: DataFrame, capture_time: datetime) -> DataFrame:
    """Convert pages to response and revisit records.

    Record IDs are derived from the page ID, URL and content hash, so a revisit can reference its response without a
    lookup.
    """

    def record_id_expr(struct_col: str) -> str:
        md5_expr = (
            f"md5(concat_ws(' ', {struct_col}.page_id, {struct_col}.uri, hex(content)))"
        )
        return f"regexp_replace({md5_expr}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"

    date = datetime.fromtimestamp(to_micros(capture_time) // 1_000_000, UTC)
    revisit_headers = {
        "WARC-Profile": f"'{_REVISIT_PROFILE}'",
        "WARC-Refers-To-Target-URI": "original.uri",
        "WARC-Refers-To-Date": f"'{date:%Y-%m-%dT%H:%M:%SZ}'",
    }
    header_args = "".join(
        f", '{name}', IF(revisits, {value}, NULL)"
        for name, value in revisit_headers.items()
    )
    flagged = assign(
        pages,
        page="struct(page_id, uri)",
        revisits="(original != struct(page_id, uri)) <=> true",
    )
    return flagged.selectExpr(
        "IF(revisits, 'revisit', 'response') AS record_type",
        f"{record_id_expr('page')} AS record_id",
        f"timestamp_micros({to_micros(date)}L) AS date",
        "uri AS target_uri",
        f"'{_HTTP_RESPONSE}' AS content_type",
        "concat('sha1:', sha1(payload)) AS payload_digest",
        f"IF(revisits, {record_id_expr('original')}, NULL) AS refers_to",
        f"map('{_PAGE_ID_FIELD}', string(page_id){header_args}) AS headers",
        f"binary({_HTTP_HEAD}) AS http_head",
        "IF(revisits, NULL, payload) AS payload",
    )


def _register_data_source(spark: SparkSession) -> None:
    add_library_to_local_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
