"""Time arithmetic on epoch microseconds, independent of the session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from fleetmeter.functions.numbers import MICROS_PER_SECOND
from fleetmeter.functions.sql import all_of

MINUTE = 60
HOUR = 3_600
DAY = 86_400

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Also accepts omitted separators, omitted minutes or seconds, and a decimal comma.
_ISO_8601_PATTERN = rf"^(\d{{4}})-?(\d\d)-?(\d\d)[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?({_TIMEZONE_PATTERN})?$"
_MAX_EPOCH_SECONDS = "9e12"
# Epoch microseconds from about year 70 to 9890, well within the range of Python's datetime.
_VALID_MICROS_RANGE = range(-60 * 10**15, 250 * 10**15)


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive datetimes are treated as UTC."""
    aware_dt = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (aware_dt - EPOCH) // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=epoch_micros)


def floor_time(moment: datetime, seconds: float) -> datetime:
    """Round a datetime down to the start of its epoch-aligned bucket."""
    return from_micros(
        to_micros(moment) - to_micros(moment) % round(seconds * MICROS_PER_SECOND)
    )


def micros_literal(seconds: float) -> str:
    """Format a duration as a bigint literal in microseconds."""
    return f"{round(seconds * MICROS_PER_SECOND)}L"


def floor_micros(moment: str, seconds: float, origin: float = 0) -> str:
    """Round ``moment`` (in microseconds) down to a multiple of ``seconds``, counted from ``origin``."""
    return f"({moment} - pmod({moment} - {micros_literal(origin)}, {micros_literal(seconds)}))"


def ceil_micros(moment: str, seconds: float, origin: float = 0) -> str:
    """Round ``moment`` (in microseconds) up to a multiple of ``seconds``, counted from ``origin``."""
    return f"({moment} + pmod({micros_literal(origin)} - ({moment}), {micros_literal(seconds)}))"


def bucket_start(timestamp: str, seconds: float) -> str:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    if seconds <= 0:
        raise ValueError(f"a bucket must be longer than zero seconds, got {seconds}")
    return f"timestamp_micros({floor_micros(f'unix_micros({timestamp})', seconds)})"


def utc_date(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({floor_micros(f'unix_micros({timestamp})', DAY)} div {micros_literal(DAY)}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"((unix_micros({end}) - unix_micros({start})) / {MICROS_PER_SECOND}D)"


def parse_instant(text: str) -> str:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Any other input yields null."""
    reformatted = (
        f"regexp_replace({text}, r'{_ISO_8601_PATTERN}', '$1-$2-$3T$4:$5:$6.$70$8')"
    )
    normalized = rf"regexp_replace(regexp_replace({reformatted}, ':(?=[:.])', ':00'), r'\.\d+$', '$0Z')"
    with_timezone = (
        f"CASE WHEN {text} RLIKE r'{_DATETIME_PATTERN}{_TIMEZONE_PATTERN}$' THEN {text} "
        f"WHEN {text} RLIKE r'{_DATETIME_PATTERN}$' THEN concat({text}, 'Z') "
        f"WHEN {text} RLIKE r'{_ISO_8601_PATTERN}' THEN {normalized} END"
    )
    return f"try_cast({with_timezone} AS timestamp_ltz)"


def parse_epoch_seconds(text: str) -> str:
    """Parse epoch seconds, rounding to the nearest millisecond. Malformed or out-of-range input yields null."""
    seconds = f"try_cast({text} AS double)"
    return f"IF(abs({seconds}) < {_MAX_EPOCH_SECONDS}, timestamp_millis(floor({seconds} * 1e3 + 0.5D)), NULL)"


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. A bound of ``None`` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and to_micros(self.start) > to_micros(self.end):
            raise ValueError(
                f"the range starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def trailing(cls, end: datetime, seconds: float) -> "TimeRange":
        """Create a range of the given duration that ends at ``end``."""
        return cls(end - timedelta(seconds=seconds), end)

    @classmethod
    def covering(cls, min_micros: int | None, max_micros: int | None) -> "TimeRange":
        """Create a range from epoch microseconds. A missing or out-of-range bound leaves that side unbounded."""
        bounds = min_micros, max_micros
        return cls(
            *(
                (
                    from_micros(bound)
                    if bound is not None and bound in _VALID_MICROS_RANGE
                    else None
                )
                for bound in bounds
            )
        )

    @classmethod
    def of_days(cls, first: date | None, last: date | None) -> "TimeRange":
        """Create a range covering the UTC dates from ``first`` to ``last``, inclusive."""
        return cls(
            first and datetime.combine(first, time.min, UTC),
            last and datetime.combine(last, time.max, UTC),
        )

    @classmethod
    def of_bucket(cls, start: datetime, seconds: float) -> "TimeRange":
        """Create a range for the bucket that begins at ``start``, excluding the start of the next bucket."""
        return cls(start, start + (timedelta(seconds=seconds) - MICROSECOND))

    def whole(self, seconds: float) -> "TimeRange":
        """Return the range expanded to epoch-aligned bucket boundaries."""
        end = (
            self.end and TimeRange.of_bucket(floor_time(self.end, seconds), seconds).end
        )
        return TimeRange(self.start and floor_time(self.start, seconds), end)

    def widened(self, before: float = 0, after: float = 0) -> "TimeRange":
        """Return the range padded by ``before`` seconds at the start and ``after`` seconds at the end."""
        return TimeRange(
            self.start and self.start - timedelta(seconds=before),
            self.end and self.end + timedelta(seconds=after),
        )

    def holds(self, timestamp: str) -> str:
        """Build a range predicate on a timestamp that supports Parquet predicate pushdown."""
        bounds = {">=": self.start, "<=": self.end}
        return all_of(
            f"{timestamp} {op} timestamp_micros({to_micros(bound)}L)"
            for op, bound in bounds.items()
            if bound
        )

    def overlaps(self, other: "TimeRange") -> bool:
        """Return whether the two ranges overlap."""
        bound_pairs = (self.start, other.end), (other.start, self.end)
        return all(
            to_micros(start) <= to_micros(end)
            for start, end in bound_pairs
            if start and end
        )

    def within(self, other: "TimeRange") -> "TimeRange":
        """Return the intersection with another range, which must overlap this one."""
        starts = filter(None, (self.start, other.start))
        ends = filter(None, (self.end, other.end))
        return TimeRange(
            max(starts, key=to_micros, default=None),
            min(ends, key=to_micros, default=None),
        )

    def __contains__(self, moment: datetime) -> bool:
        return (
            to_micros(self.start or moment)
            <= to_micros(moment)
            <= to_micros(self.end or moment)
        )


ALL_TIME = TimeRange()
