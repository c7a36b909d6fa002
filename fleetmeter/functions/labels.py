"""Series keys and label matchers for the ``labels`` map column."""

from fleetmeter.functions.sql import literal

# Maps are not comparable, so series are grouped by their map entries sorted by label name.
LABEL_SET = "sort_array(map_entries(labels))"


def label(name: str, default: str | None = None) -> str:
    """Return the value of a label, or ``default`` if the label is missing."""
    value = f"labels[{literal(name)}]"
    return value if default is None else f"coalesce({value}, {literal(default)})"


def double_quote(text: str) -> str:
    """Wrap a string in double quotes, escaping any backslashes and double quotes it contains."""
    return rf"""concat('"', replace(replace({text}, '\\', '\\\\'), '"', '\\"'), '"')"""


def series_key(label_set: str = LABEL_SET) -> str:
    """Serialize a label set as ``name="value",...``. Distinct label sets produce distinct keys."""
    pairs = f"transform({label_set}, entry -> concat(entry.key, '=', {double_quote('entry.value')}))"
    return f"concat_ws(',', {pairs})"


def label_equals(name: str, value: str) -> str:
    """Match series whose label equals ``value``. All matchers treat a missing label as an empty string."""
    return f"{label(name, '')} = {literal(value)}"


def label_not_equals(name: str, value: str) -> str:
    """Match series whose label does not equal ``value``."""
    return f"{label(name, '')} != {literal(value)}"


def label_contains(name: str, substring: str) -> str:
    """Match series whose label contains ``substring``. Cheaper than the regex ``.*substring.*``."""
    return f"contains({label(name, '')}, {literal(substring)})"


def label_matches(name: str, pattern: str) -> str:
    """Match series whose label fully matches a regular expression."""
    return regex_full_match(label(name, ""), pattern)


def regex_full_match(text: str, pattern: str) -> str:
    """Check whether a regular expression matches the entire string (case-sensitive)."""
    anchored = rf"\A(?s:{pattern})\z"
    return f"{text} RLIKE {literal(anchored)}"
