"""Response body formats, keyed by source table."""

from fleetmeter.sources.cloud_monitoring import SERIES_BODY_FORMAT
from fleetmeter.sources.cloudwatch import LOGS_BODY_FORMAT, METRICS_BODY_FORMAT
from fleetmeter.sources.prometheus import (
    INSTANT_BODY_FORMAT,
    NAMED_RANGE_BODY_FORMAT,
    RANGE_BODY_FORMAT,
)

BODY_FORMATS = {
    fmt.source: fmt
    for fmt in (
        RANGE_BODY_FORMAT,
        INSTANT_BODY_FORMAT,
        METRICS_BODY_FORMAT,
        LOGS_BODY_FORMAT,
        SERIES_BODY_FORMAT,
    )
}
# These formats keep only the data that the usage tables need.
USAGE_FORMATS = {
    fmt.source: fmt
    for fmt in (
        NAMED_RANGE_BODY_FORMAT,
        METRICS_BODY_FORMAT,
        LOGS_BODY_FORMAT,
        SERIES_BODY_FORMAT,
    )
}
