"""Numeric helpers: finiteness checks, parsing and unit constants."""

BYTES_PER_MEBIBYTE = 1_048_576
BYTES_PER_GIGABYTE = 1_000_000_000
MILLIS_PER_SECOND = 1_000
MICROS_PER_SECOND = 1_000_000
NANOS_PER_SECOND = 1_000_000_000

MIN_BIGINT = -(1 << 63)
INFINITY = "double('Infinity')"
NAN = "double('NaN')"

_DECIMAL_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*$"


def is_finite(value: str) -> str:
    """Check whether a value is finite. The result is false for NaN and both infinities, and null for null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null.

    The input is evaluated only once: ``x % Infinity`` is ``x`` for finite values and NaN otherwise.
    """
    return f"nanvl(({value}) % {INFINITY}, NULL)"


def parse_number(text: str) -> str:
    """Parse decimal or scientific notation as a finite double. Any other input, such as ``5d``, yields null."""
    parsed = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(parsed)}, NULL)"


def weighted_mean(value: str, weight: str, where: str = "true") -> str:
    """Build an aggregate for the weighted mean of finite values with a positive weight, or null if there are none."""
    filter_clause = f"FILTER (WHERE {where} AND {weight} > 0 AND {is_finite(value)})"
    return f"try_divide(sum(({value}) * {weight}) {filter_clause}, sum(double({weight})) {filter_clause})"


def magnitude_bucket(value: str) -> str:
    """Map a value to an order-preserving, log-scale bucket index. Each bucket is about 1.5 percent wide."""
    return f"floor(signum({value}) * log1p(abs({value}) * 1e6) * 64)"
