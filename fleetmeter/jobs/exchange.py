"""Export and import full usage tables as line protocol. See ``streaming.forwarding`` for incremental export.

A table's name in the time-series store is its layout's ``measurement``; override it with ``UsageLayout.named``.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetmeter.functions.sql import assign
from fleetmeter.operators.joins import union_all
from fleetmeter.schemas import UsageLayout
from fleetmeter.session import truncate_lineage, run_concurrently
from fleetmeter.sinks.line_protocol import encode_lines, write_lines
from fleetmeter.sinks.tables import partition_append_writer, read_parquet
from fleetmeter.sinks.usage_table import UsageTable
from fleetmeter.sources.line_protocol import merge_parsed_points, parse_lines

_REJECTED_TYPES = {"line": "string", "reason": "string"}


def export_line_protocol(
    tables: Mapping[UsageLayout, DataFrame], output_dir: str, reread: bool = False
) -> DataFrame:
    """Overwrite the export in ``output_dir`` with the given merged points; return the lines and their components.

    Set ``reread`` if the returned DataFrame will be used, to avoid recomputing it.
    """
    lines = union_all(encode_lines(points, layout) for layout, points in tables.items())
    lines = truncate_lineage(lines) if reread else lines
    write_lines(lines, output_dir, (layout.measurement for layout in tables))
    return lines


def import_line_protocol(
    lines: DataFrame, tables: Sequence[UsageTable], quarantine_dir: str
) -> None:
    """Upsert a dump, as returned by ``read_dump``, into the tables matching its measurement names.

    Fully or partially invalid lines are appended to ``quarantine_dir`` with their rejection reason.
    """
    parsed_df = parse_lines(lines.toDF("line"), [table.layout for table in tables])
    parsed_df = truncate_lineage(
        assign(parsed_df, line="IF(reason IS NULL, NULL, line)")
    )
    rejected_df = (
        parsed_df.filter("reason IS NOT NULL").select(*_REJECTED_TYPES).distinct()
    )
    run_concurrently(
        lines.sparkSession,
        *(
            partial(
                table.upsert, merge_parsed_points(parsed_df, table.layout), merged=True
            )
            for table in tables
        ),
        lambda: partition_append_writer(rejected_df).parquet(quarantine_dir),
    )


def rejected_lines(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Return each distinct ``line`` quarantined by imports, with its rejection ``reason``."""
    return (
        read_parquet(spark, quarantine_dir, _REJECTED_TYPES)
        .select(*_REJECTED_TYPES)
        .distinct()
    )
