"""What all landed responses share: repeats, HTTP status and a JSON body that may be broken."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from fleetmeter.functions.sql import (
    bind,
    with_columns_evaluated_once,
    literal,
    case_when,
    deduplicate_names,
)
from fleetmeter.operators.joins import join_summary
from fleetmeter.session import estimate_num_partitions

POLL_KEYS = ("cluster_name", "poll_id")

# Each poll asks for this many trailing seconds, and agents poll at this period.
POLL_WINDOW_SECONDS = 300
POLL_PERIOD_SECONDS = 30

USAGE_SOURCES = (
    "range_payloads",
    "lambda_metric_payloads",
    "lambda_log_payloads",
    "gcf_payloads",
)

RESPONSE_TYPES = {
    "source": "string",
    "response_id": "bigint",
    "poll_id": "bigint",
    "cluster_name": "string",
    "polled_at": "timestamp",
    "category": "string",
    "field": "string",
    "function_name": "string",
    "status": "int",
    "body": "string",
}

IS_REJECTED = "outcome IN ('failed', 'malformed')"
REJECTED_COLUMNS = (
    *(name for name in RESPONSE_TYPES if name != "body"),
    "rejected_body AS body",
    "outcome AS reason",
)

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"

_RESPONSES_PER_TASK = 20_000


@dataclass(frozen=True)
class BodyFormat:
    """How the bodies of one source are read.

    Attributes:
        source: The table that they land in.
        fields: The top-level keys that matter, with their types.
        results: The path of the list without which a body is malformed.
        column: Where ``parse_responses`` puts what a body says.
        content: That column's typed value, computed from the parsed ``document``.
    """

    source: str
    fields: str
    results: str
    column: str
    content: str


def union_responses(
    read: Callable[[str], DataFrame], sources: Iterable[str] = USAGE_SOURCES
) -> DataFrame:
    """The responses of several sources in one frame or stream, with the table's name in ``source``.

    A later filter on ``source`` removes the other tables from the plan.
    """

    def widened(source: str) -> DataFrame:
        table = read(source)
        known = {
            "source": literal(source),
            **{column: column for column in table.columns},
        }
        return table.selectExpr(
            *(
                f"{known.get(column, 'string(NULL)')} AS {column}"
                for column in RESPONSE_TYPES
            )
        )

    return reduce(DataFrame.union, map(widened, sources))


def filter_by_source(responses: DataFrame, source: str) -> DataFrame:
    """The stacked responses that came from one table."""
    return responses.filter(f"source = {literal(source)}")


def filter_by_polls(responses: DataFrame, others: DataFrame) -> DataFrame:
    """The responses whose poll also has one among ``others``."""
    return join_summary(
        responses,
        others.select(*POLL_KEYS).distinct(),
        POLL_KEYS,
        ["response_id"],
        "left_semi",
    )


def estimate_poll_partitions(responses: DataFrame) -> int:
    """How many ``tasks`` keep the memory of each one level when ``by_poll`` deals these responses out. Runs a job."""
    return estimate_num_partitions(responses, _RESPONSES_PER_TASK)


def repartition_by_poll(parsed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Bring the parsed, stacked responses of each poll together and drop their repeats there.

    Nothing that is grouped within a poll then shuffles again. A poll is one agent's requests for five minutes of one
    cluster, which does not grow with the table, and the polls of a dominant cluster spread over all tasks.
    """
    polls = (
        parsed.repartition(tasks, *POLL_KEYS)
        if tasks
        else parsed.repartition(*POLL_KEYS)
    )
    return polls.dropDuplicates(["response_id", *POLL_KEYS, "source"])


def parse_deliveries(responses: DataFrame, *formats: BodyFormat) -> DataFrame:
    """Parse every body once, where it is read. Also works on streams.

    ``body`` is replaced by an ``outcome`` (``failed``, ``malformed``, ``empty`` or ``usable``) and by the typed column
    of each format. Only a failed or malformed response keeps its text, as ``rejected_body``. For several formats the
    responses must be stacked. Responses that are parsed already pass through.
    """
    if "outcome" in responses.columns:
        return responses
    own = {
        form: f"source = {literal(form.source)}" if len(formats) > 1 else "true"
        for form in formats
    }
    sealed = with_columns_evaluated_once(responses, seal="xxhash64(body)")
    framed = with_columns_evaluated_once(
        sealed,
        **{form.column: _parse_with_sentinels(form, own[form]) for form in formats},
    )
    documents = {form: _extract_document(form.column) for form in formats}
    count = case_when(
        "source",
        {
            form.source: f"array_size({documents[form]}.{form.results})"
            for form in formats
        },
    )
    parsed = [
        f"CASE WHEN NOT status <=> 200 THEN 'failed' WHEN {count} IS NULL THEN 'malformed' "
        f"WHEN {count} = 0 THEN 'empty' ELSE 'usable' END AS outcome",
        f"IF({count} IS NULL, body, NULL) AS rejected_body",
        *(
            f"{bind('document', documents[form], form.content)} AS {form.column}"
            for form in formats
        ),
    ]
    header = [column for column in responses.columns if column != "body"]
    return framed.selectExpr(*header, f"inline(array(struct({', '.join(parsed)})))")


def parse_responses(responses: DataFrame, *formats: BodyFormat) -> DataFrame:
    """Like ``parse_deliveries``, but each response once. Responses that are parsed already pass through.

    Rows that share a ``response_id`` are copies. They are dropped after parsing, so no usable body is shuffled.
    """
    if "outcome" in responses.columns:
        return responses
    # With the whole header as the key, filters on it still reach the scan.
    header = [column for column in responses.columns if column != "body"]
    return parse_deliveries(responses, *formats).dropDuplicates(
        deduplicate_names("response_id", *header)
    )


def select_rejected_responses(parsed: DataFrame) -> DataFrame:
    """The parsed, stacked responses that failed or are malformed, as they landed and with their ``reason``."""
    return parsed.filter(IS_REJECTED).selectExpr(*REJECTED_COLUMNS)


def _parse_with_sentinels(form: BodyFormat, applies: str) -> str:
    """Parse a body between two seals.

    ``from_json`` stops at the end of the first value and would overlook anything after it. Both seals end up beside
    the body only if that is exactly one value, and no body can hold its own hash to forge them.
    """
    text = """concat('{"documents":[{"seal":', seal, '},', body, ',{"seal":', seal, '}]}')"""
    schema = f"documents array<struct<seal: string, {form.fields}>>, corrupt string"
    return f"from_json(IF(status = 200 AND {applies}, {text}, NULL), '{schema}', {_STRICT_JSON_OPTIONS})"


def _extract_document(frame: str) -> str:
    seals = " AND ".join(
        f"get({frame}.documents, {place}).seal = string(seal)" for place in (0, 2)
    )
    return f"IF({frame}.corrupt IS NULL AND size({frame}.documents) = 3 AND {seals}, get({frame}.documents, 1), NULL)"
