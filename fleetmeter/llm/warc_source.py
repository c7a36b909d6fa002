"""Spark data source ``warc`` for reading and writing web archives. See the ``warc`` module for the public API.

The reader plans partitions as file byte ranges, parses each record's header, evaluates pushed-down predicates on it
and decodes the block only for matching records. A file can be split only at known record boundaries, because a
payload may itself look like an archive. The writer stores these offsets in a sidecar index next to each large file;
files without an index are not split.

Options:
    path: A file, or a directory of ``.warc`` and ``.warc.gz`` files. Names starting with _ or . are ignored.
    partitionBytes: Target bytes per task when reading, or the interval between indexed offsets when writing.
    minPartitions: Minimum number of partitions for small inputs, provided the files can be split that far.
    payloads: If ``false``, blocks are not decoded, and ``http_head`` and ``payload`` are null.
    onError: ``fail``, or ``report`` to end a corrupt range with a row containing only ``file`` and ``error``.
    compression: Output compression, ``gzip`` or ``none``.
    fileBytes: Size at which the writer rolls over to a new file.
"""

import io
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetmeter.llm.storage import open_storage
from fleetmeter.llm.warc_records import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records,
    split_http,
)

SCHEMA = (
    "record_type string, record_id string, target_uri string, content_type string, payload_digest string, "
    "refers_to string, date timestamp, content_length bigint, headers map<string,string>, "
    "http_head binary, payload binary, file string, offset bigint, error string"
)
# Header fields exposed as top-level string columns. ``headers`` contains all fields, keyed by lowercase name.
TEXT_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}

_FILTER_OPERATORS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, values: value in values or (None if None in values else False),
}
_PUSHDOWN_COLUMNS = {
    (column,) for column in (*TEXT_FIELDS, "date", "content_length", "file", "offset")
}
_SUFFIXES = {"gzip": ".warc.gz", "none": ".warc"}
_OFFSET_INDEX_SUFFIX = ".starts"
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 2 << 10
_BUFFER_BYTES = 1 << 20


class WarcDataSource(ds.DataSource):
    """Data source with one row per WARC record. HTTP blocks are split into ``http_head`` and ``payload``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> ds.DataSourceReader:
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> ds.DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    """A file split covering the records that start in the byte range ``[start, end)``."""

    file: str
    start: int
    end: int


class WarcReader(ds.DataSourceReader):
    """Reads a partition's file ranges, filtering on record headers before decoding blocks."""

    def __init__(self, options: Mapping[str, str], schema: pa.Schema) -> None:
        self._path = options["path"]
        self._schema = schema
        self._filters = []
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._min_partitions = int(options.get("minPartitions", 1))
        self._payloads = (
            _get_choice_option(options, "payloads", "true", "false") == "true"
        )
        self._reports_errors = (
            _get_choice_option(options, "onError", "fail", "report") == "report"
        )

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down predicates on header columns and return the rest for Spark to evaluate."""
        self._filters = [predicate for predicate in filters if _is_pushable(predicate)]
        return [predicate for predicate in filters if not _is_pushable(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        """Split large files and combine small ones into partitions of roughly equal size."""
        filesystem, root = open_storage(self._path)
        sizes = _list_file_sizes(filesystem, root)
        archives = sorted(
            name
            for name in sizes
            if name == root or name.endswith(tuple(_SUFFIXES.values()))
        )
        target_bytes = min(
            self._partition_bytes,
            sum(map(sizes.get, archives)) // self._min_partitions + 1,
        )
        partitions, remaining_bytes = [[]], target_bytes
        for name in archives:
            split_offsets = []
            if sizes[name] > target_bytes and name + _OFFSET_INDEX_SUFFIX in sizes:
                with filesystem.open_input_stream(
                    name + _OFFSET_INDEX_SUFFIX
                ) as index_file:
                    split_offsets = list(map(int, index_file.read().split()))
            for start, end in pairwise([0, *split_offsets, sizes[name]]):
                if partitions[-1] and end - start > 2 * remaining_bytes:
                    partitions.append([])
                    remaining_bytes = target_bytes
                remaining_bytes -= end - start
                if partitions[-1] and partitions[-1][-1].file == name:
                    start = partitions[-1].pop().start
                partitions[-1].append(FileRange(name, start, end))
        return [ds.InputPartition(ranges) for ranges in partitions]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = open_storage(self._path)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, file_range) for file_range in partition.value
        ):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, file_range: FileRange) -> Iterator[dict]:
        try:
            with io.BufferedReader(
                filesystem.open_input_file(file_range.file), _BUFFER_BYTES
            ) as file:
                for record in read_records(file, file_range.start, file_range.end):
                    if self._wanted(row := _header_columns(record, file_range.file)):
                        yield row | _block_columns(record) if self._payloads else row
        except CorruptArchiveError as error:
            if not self._reports_errors:
                raise CorruptArchiveError(f"{file_range.file}: {error}") from error
            if self._wanted(row := {"file": file_range.file, "error": str(error)}):
                yield row

    def _wanted(self, row: dict) -> bool:
        return all(
            _evaluate_predicate(predicate, row.get) for predicate in self._filters
        )


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes rows matching ``SCHEMA``. Tasks write hidden files; commit renames only those from successful attempts."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self._path = options["path"]
        self._compression = _get_choice_option(options, "compression", *_SUFFIXES)
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._start_distance = int(options.get("partitionBytes", 4 << 20))

    def write(self, batches: Iterator[pa.RecordBatch]) -> ds.WriterCommitMessage:
        filesystem, root = open_storage(self._path)
        rows = (
            row
            for batch in batches
            for i in range(0, batch.num_rows, 64)
            for row in batch[i : i + 64].to_pylist()
        )
        records, names = map(self._encoded, rows), []
        for first_record in records:
            name = f"part-{uuid.uuid4().hex}{_SUFFIXES[self._compression]}"
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                f"{root}/_{name}", compression=None, buffer_size=_BUFFER_BYTES
            ) as file:
                split_offsets = self._fill(
                    file,
                    chain(
                        [self._encoded(_build_warcinfo_record(name)) + first_record],
                        records,
                    ),
                )
            if split_offsets:
                with filesystem.open_output_stream(
                    f"{root}/_{name}{_OFFSET_INDEX_SUFFIX}"
                ) as file:
                    file.write(
                        "".join(f"{offset}\n" for offset in split_offsets).encode()
                    )
                names.append(name + _OFFSET_INDEX_SUFFIX)
            names.append(name)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = open_storage(self._path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, root = open_storage(self._path)
        for name in (name for message in messages if message for name in message.names):
            with suppress(FileNotFoundError):
                filesystem.delete_file(f"{root}/_{name}")

    def _fill(self, file: pa.NativeFile, records: Iterator[bytes]) -> list[int]:
        """Write records until the file reaches its size limit, and return the offsets at which it can be split."""
        split_offsets, bytes_written = [0], 0
        for record in records:
            if bytes_written - split_offsets[-1] >= self._start_distance:
                split_offsets.append(bytes_written)
            bytes_written += file.write(record)
            if bytes_written >= self._file_bytes:
                break
        return split_offsets[1:]

    def _encoded(self, row: dict) -> bytes:
        headers = {
            field: row[column]
            for column, field in TEXT_FIELDS.items()
            if row.get(column) is not None
        }
        if row.get("date") is None or not headers.keys() >= {
            "WARC-Type",
            "WARC-Record-ID",
        }:
            raise ValueError("every record needs a record_type, a record_id and a date")
        headers["WARC-Date"] = (
            row["date"].astimezone(UTC).isoformat().replace("+00:00", "Z")
        )
        reserved_names = {*map(str.lower, headers), "content-length"}
        extra_headers = {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_names
        }
        headers |= {
            name: value for name, value in extra_headers.items() if value is not None
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return encode_record(headers, block, self._compression == "gzip")


def _get_choice_option(options: Mapping[str, str], name: str, *allowed: str) -> str:
    """Return an option's validated value, defaulting to the first allowed value."""
    if (value := options.get(name, allowed[0]).lower()) not in allowed:
        raise ValueError(f"{name} must be one of {', '.join(allowed)}, got {value}")
    return value


def _list_file_sizes(filesystem: fs.FileSystem, root: str) -> dict[str, int]:
    """Return sizes by path for the file at ``root``, or for all non-hidden files under it."""
    if (info := filesystem.get_file_info(root)).is_file:
        return {root: info.size}
    file_infos = (
        info
        for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if info.is_file
    )
    return {
        info.path: info.size
        for info in file_infos
        if not re.search("(^|/)[_.]", info.path.removeprefix(root))
    }


def _is_pushable(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_pushable(predicate.child)
    is_supported = type(predicate) in (
        *_FILTER_OPERATORS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    )
    return is_supported and predicate.attribute in _PUSHDOWN_COLUMNS


def _evaluate_predicate(
    predicate: ds.Filter, get_value: Callable[[str], object]
) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, get_value)
        return None if child_result is None else not child_result
    value = get_value(*predicate.attribute)
    match predicate:
        case ds.IsNull() | ds.IsNotNull():
            return (value is None) == isinstance(predicate, ds.IsNull)
        case ds.EqualNullSafe():
            return value == predicate.value
    return (
        None
        if value is None or predicate.value is None
        else _FILTER_OPERATORS[type(predicate)](value, predicate.value)
    )


def _header_columns(record: Record, file_path: str) -> dict:
    headers = record.headers
    row = {column: headers.get(field.lower()) for column, field in TEXT_FIELDS.items()}
    with suppress(ValueError):
        date = datetime.fromisoformat(headers.get("warc-date", ""))
        row["date"] = date if date.tzinfo else date.replace(tzinfo=UTC)
    length = int(headers["content-length"])
    return row | {
        "content_length": length,
        "headers": headers,
        "file": file_path,
        "offset": record.offset,
    }


def _block_columns(record: Record) -> dict:
    if (
        not record.headers.get("content-type", "")
        .lower()
        .startswith("application/http")
    ):
        return {"payload": record.read_block()}
    return dict(zip(("http_head", "payload"), split_http(record.read_block())))


def _build_warcinfo_record(filename: str) -> dict:
    return {
        "record_type": "warcinfo",
        "record_id": f"<{uuid.uuid4().urn}>",
        "date": datetime.now(UTC).replace(microsecond=0),
        "content_type": "application/warc-fields",
        "headers": [("WARC-Filename", filename)],
        "payload": b"software: fleetmeter\r\nformat: WARC File Format 1.1\r\n",
    }
