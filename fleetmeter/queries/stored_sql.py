"""DuckDB definitions of the queries in ``stored``."""

from fleetmeter.queries.shared_sql import bucket, expand_template
from fleetmeter.schemas import FUNCTIONS, INFRASTRUCTURE, UsageLayout


def _merge_writes(table: str, layout: UsageLayout, *extra_keys: str) -> str:
    text_template = (
        "first(@ ORDER BY write_seq DESC, @ DESC) FILTER (@ IS NOT NULL) AS @"
    )
    field_template = f"first(@ ORDER BY write_seq DESC, {layout.place} DESC NULLS LAST, @ DESC) FILTER (isfinite(@)) AS @"
    keys = ", ".join([*extra_keys, *layout.key])
    return f"SELECT {keys}, {expand_template(text_template, layout.texts)}, {expand_template(field_template, layout.fields)} FROM {table} GROUP BY {keys}"


def _merge_writes_by_cycle(table: str, layout: UsageLayout) -> str:
    keys = ", ".join(layout.key)
    cycles_query = f"SELECT DISTINCT {keys}, {bucket('written_at', 30)} AS cycle_start FROM {table}"
    cumulative_writes = f"(FROM ({cycles_query}) JOIN {table} USING ({keys}) WHERE written_at < cycle_start + INTERVAL 30 SECOND)"
    return _merge_writes(cumulative_writes, layout, "cycle_start")


FUNCTION_POINTS = _merge_writes("function_writes", FUNCTIONS)
SYSTEM_POINTS = _merge_writes("system_writes", INFRASTRUCTURE)

# Expected values in the line protocol output of an incremental export.
FUNCTION_POINTS_BY_CYCLE = _merge_writes_by_cycle("function_writes", FUNCTIONS)
SYSTEM_POINTS_BY_CYCLE = _merge_writes_by_cycle("system_writes", INFRASTRUCTURE)

HOURLY_USAGE_ROLLUP = f"""
SELECT cluster_name, function_name, {bucket("ts", 3600)} AS bucket, field, count(*) AS point_count,
       sum(value) AS total, min(value) AS minimum, max(value) AS maximum, avg(value) AS mean
FROM ({FUNCTION_POINTS}) UNPIVOT (value FOR field IN ({", ".join(FUNCTIONS.fields)}))
GROUP BY ALL"""

_UNPIVOT_FIELDS = f"UNPIVOT (value FOR field IN ({', '.join(FUNCTIONS.fields)}))"

REVISION_LAG = f"""
WITH points AS (
    SELECT cluster_name, function_name, ts, field, count(DISTINCT written.value) AS versions,
           min(epoch_us(written_at) - epoch_us(ts)) FILTER (written.value = merged.value) / 1e6 AS wait
    FROM (FROM function_writes {_UNPIVOT_FIELDS}) AS written
    JOIN (FROM ({FUNCTION_POINTS}) {_UNPIVOT_FIELDS}) AS merged USING (cluster_name, function_name, ts, field)
    WHERE isfinite(written.value) GROUP BY ALL
)
SELECT cluster_name, field, count(*) AS point_count, count(*) FILTER (versions > 1) AS revised_points,
       avg(wait) AS mean_settle_seconds, max(wait) AS max_settle_seconds
FROM points GROUP BY ALL"""

EXPIRE_USAGE_HISTORY = f"""
WITH stored AS (
    SELECT 'functions' AS source, cluster_name, function_name, field, ts, value FROM ({FUNCTION_POINTS}) {_UNPIVOT_FIELDS}
    UNION ALL
    SELECT 'infrastructure', cluster_name, NULL, field, ts, value
    FROM ({SYSTEM_POINTS}) UNPIVOT (value FOR field IN ({", ".join(INFRASTRUCTURE.fields)}))
),
tiered AS (
    SELECT *, ts < (SELECT {bucket("max(ts) - INTERVAL 86400 SECOND", 3600)}
                    FROM (SELECT ts FROM function_writes UNION ALL SELECT ts FROM system_writes)) AS expired
    FROM stored
)
SELECT source, cluster_name, function_name, field, if(expired, {bucket("ts", 3600)}, ts) AS ts,
       if(expired, 'hour', 'point') AS tier, count(*) AS point_count, sum(value) AS total, min(value) AS minimum,
       max(value) AS maximum
FROM tiered GROUP BY ALL"""
