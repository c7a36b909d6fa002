"""Load raw scrapes into a validated, deduplicated sample table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetmeter.functions.labels import series_key
from fleetmeter.functions.numbers import is_finite
from fleetmeter.functions.sql import assign, named
from fleetmeter.functions.times import TimeRange, floor_micros, utc_date
from fleetmeter.operators.grid import (
    MINUTE_GRID,
    pack_labels,
    unpack_labels,
    with_labels,
)
from fleetmeter.schemas import RAW_SAMPLE_TYPES
from fleetmeter.session import run_concurrently, estimate_num_partitions
from fleetmeter.sinks.tables import DatedTable

_SCRAPES_PER_TASK = 250_000


class SampleStore:
    """Holds the cleaned ``samples`` table, which every sample operator can read, and the ``rejected`` table.

    Files are sorted by metric so that queries filtering on a few metrics can skip most of the data.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        sample_types = {
            **RAW_SAMPLE_TYPES,
            "series_key": "string",
            "deliveries": "bigint",
        }
        sort_cols = ("metric", "cluster_name", "series_key", "ts")
        self.samples = DatedTable(
            spark, f"{root}/samples", sample_types, order=sort_cols
        )
        self.rejected = DatedTable(
            spark, f"{root}/rejected_samples", {**RAW_SAMPLE_TYPES, "reason": "string"}
        )


def deduplicate_samples(scrapes: DataFrame) -> DataFrame:
    """Return one row per series and timestamp with the max finite value, earliest arrival and ``deliveries`` count.

    Triggers a Spark job to count the scrapes. Duplicates are rare, so rows are shuffled before aggregation; a map-side
    combine would make each task hold its whole input in a hash table. Labels and the series key are computed once per
    time block of a series.
    """
    block_keys = ("cluster_name", "metric", "label_text", "label_set", "block")
    valid_df = pack_labels(scrapes.filter(is_finite("value")))
    bucketed_df = assign(
        valid_df, block=floor_micros("unix_micros(ts)", MINUTE_GRID.block_seconds)
    )
    partitioned_df = bucketed_df.repartition(
        estimate_num_partitions(scrapes, _SCRAPES_PER_TASK), *block_keys
    )
    deduplicated_df = partitioned_df.groupBy(*block_keys, "ts").agg(
        *named(
            value="max(value)", received_at="min(received_at)", deliveries="count(*)"
        )
    )
    blocks_df = deduplicated_df.groupBy(
        *named(key_hash=f"xxhash64({', '.join(block_keys)})"), *block_keys
    ).agg(*named(samples="collect_list(struct(ts, value, received_at, deliveries))"))
    keyed_df = with_labels(
        assign(unpack_labels(blocks_df), series_key=series_key("label_set"))
    )
    return keyed_df.selectExpr(
        "cluster_name", "metric", "inline(samples)", "labels", "series_key"
    )


def rejected_samples(scrapes: DataFrame) -> DataFrame:
    """Return the rows with a null, NaN or infinite value, with their rejection ``reason``."""
    reason_expr = "CASE WHEN value IS NULL THEN 'null_value' WHEN isnan(value) THEN 'not_a_number' ELSE 'infinite' END"
    return assign(
        scrapes.filter(f"value IS NULL OR NOT {is_finite('value')}"), reason=reason_expr
    )


def ingest_samples(
    scrapes: DataFrame,
    store: SampleStore,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Overwrite the store's UTC date partitions: those present in the scrapes, or all from ``first_day`` to ``last_day``."""
    overwrite_ranges = [TimeRange.of_days(first_day, last_day)]
    scrapes = scrapes.filter(overwrite_ranges[0].holds("ts"))
    if not (first_day and last_day):
        existing_dates = {
            *store.samples.dates(overwrite_ranges[0]),
            *store.rejected.dates(overwrite_ranges[0]),
        }
        days_df = (
            scrapes.selectExpr(f"{utc_date('ts')} AS day")
            .filter(col("day").isin(existing_dates))
            .distinct()
        )
        overwrite_ranges = [TimeRange.of_days(day, day) for (day,) in days_df.collect()]
    run_concurrently(
        scrapes.sparkSession,
        lambda: store.samples.replace(deduplicate_samples(scrapes), *overwrite_ranges),
        lambda: store.rejected.replace(
            rejected_samples(scrapes).hint("rebalance"), *overwrite_ranges
        ),
    )
