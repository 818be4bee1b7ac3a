"""A Spark data source for WARC files, registered as `warc`.

Files are opened through `pyarrow.fs`, so paths must be local or use a URI scheme that it supports.
"""

import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    Filter,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabcompass.files import Folder
from cabcompass.llm.arrays import slice_by_size
from cabcompass.llm.warc_records import (
    CorruptArchiveError,
    RecordReader,
    encode_record,
    encode_gzip_member,
    join_http,
    split_http,
)
from cabcompass.shipping import ship_library

# Standard headers that are exposed as dedicated columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
DAMAGED = "damaged"
_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
_PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 512

# Header predicates that can be pushed down and evaluated before a record's block is read.
_COMPARISONS = {
    datasource.EqualTo: str.__eq__,
    datasource.GreaterThan: str.__gt__,
    datasource.GreaterThanOrEqual: str.__ge__,
    datasource.LessThan: str.__lt__,
    datasource.LessThanOrEqual: str.__le__,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: str.__contains__,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_NULL_TESTS = {datasource.IsNull: True, datasource.IsNotNull: False}


def _evaluate_predicate(predicate: Filter, row: dict[str, str | None]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if type(predicate) in _NULL_TESTS:
        return (value is None) == _NULL_TESTS[type(predicate)]
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and the path within it, mapping Hadoop's `s3a` scheme to `s3`."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _get_bool_option(options: dict[str, str], name: str, default: bool = False) -> bool:
    return options.get(name, str(default)).lower() == "true"


def _header_columns(options: dict[str, str]) -> dict[str, str]:
    """Map column names to lowercase header names, including those listed in the `headers` option."""
    extra = [
        name.strip().lower()
        for name in options.get("headers", "").split(",")
        if name.strip()
    ]
    standard = {column: name.lower() for column, name in HEADER_COLUMNS.items()}
    return {name.replace("-", "_"): name for name in extra} | standard


@dataclass
class FileGroup(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict[str, str]):
        self._schema = to_arrow_schema(schema)
        self._path = options["path"]
        self._columns = _header_columns(options)
        self._partition_bytes = int(options.get("partition_bytes", _PARTITION_BYTES))
        self._tolerant = _get_bool_option(options, "tolerant")
        self._pushdown = _get_bool_option(options, "pushdown")
        self._predicates: list[Filter] = []

    def _can_decide(self, predicate: Filter) -> bool:
        if isinstance(predicate, datasource.Not):
            return self._can_decide(predicate.child)
        is_supported = self._pushdown and type(predicate) in _COMPARISONS | _NULL_TESTS
        return is_supported and predicate.attribute[0] in self._columns

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        self._predicates = [
            predicate for predicate in filters if self._can_decide(predicate)
        ]
        return [predicate for predicate in filters if not self._can_decide(predicate)]

    def partitions(self) -> Sequence[InputPartition]:
        """Group whole files into partitions. Files are not splittable, as a payload may itself contain an archive."""
        filesystem, root = _resolve_path(self._path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = sorted(
                filesystem.get_file_info(fs.FileSelector(root, recursive=True)),
                key=lambda file: file.path,
            )
            files = [
                file
                for file in entries
                if file.is_file and file.base_name.endswith(_SUFFIXES)
            ]
        groups = slice_by_size(
            np.array([file.size for file in files]), self._partition_bytes
        )
        return [
            FileGroup([file.path for file in files[group]]) for group in groups
        ] or [FileGroup([])]

    def _wanted(self, path: str, headers: dict[str, str]) -> dict | None:
        row = {column: headers.get(name) for column, name in self._columns.items()}
        if all(_evaluate_predicate(predicate, row) for predicate in self._predicates):
            return {"file": path, "headers": headers, **row}
        return None

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict]:
        needs_blocks = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with filesystem.open_input_file(path) as file:
            records = RecordReader(file)
            try:
                for row in filter(
                    None, (self._wanted(path, headers) for headers in records)
                ):
                    if needs_blocks:
                        is_http = (row["content_type"] or "").startswith(
                            "application/http"
                        )
                        block = records.block()
                        row["http_head"], row["payload"] = (
                            split_http(block) if is_http else (None, block)
                        )
                    yield row
            except (CorruptArchiveError, zlib.error) as error:
                if not self._tolerant:
                    raise CorruptArchiveError(f"{path}: {error}") from error
                yield from filter(
                    None,
                    [self._wanted(path, {"warc-type": DAMAGED, "error": str(error)})],
                )

    def read(self, partition: FileGroup) -> Iterator[pa.RecordBatch]:
        filesystem = _resolve_path(self._path)[0]
        rows = []
        batch_bytes = 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.paths
        ):
            rows.append(row)
            batch_bytes += _BYTES_PER_ROW + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)


@dataclass
class WarcCommitMessage(WriterCommitMessage):
    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes temporary files that readers ignore. On commit, only files of committed task attempts are renamed."""

    _UNFINISHED = ".open"

    def __init__(self, options: dict[str, str]):
        self._path = options["path"]
        self._file_bytes = int(options.get("file_bytes", 1 << 30))
        self._level = int(options.get("compression_level", 3))

    def _member(self, row: dict) -> bytes:
        if None in (row.get("record_type"), row.get("record_id"), row.get("date")):
            raise ValueError("every record needs record_type, record_id and date")
        standard = [(name, row.get(column)) for column, name in HEADER_COLUMNS.items()]
        reserved_names = {"content-length", *map(str.lower, HEADER_COLUMNS.values())}
        extra = [
            (name, value)
            for name, value in row.get("headers") or []
            if name.lower() not in reserved_names
        ]
        headers = {name: value for name, value in standard + extra if value is not None}
        return encode_gzip_member(
            encode_record(headers, join_http(row.get("http_head"), row.get("payload"))),
            self._level,
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        (filesystem, root), paths = _resolve_path(self._path), []
        members = (self._member(row) for batch in iterator for row in batch.to_pylist())
        for first_member in members:
            filesystem.create_dir(root)
            paths.append(
                posixpath.join(
                    root, f"part-{uuid.uuid4().hex}.warc.gz{self._UNFINISHED}"
                )
            )
            with filesystem.open_output_stream(
                paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcCommitMessage(paths)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = _resolve_path(self._path)
        filesystem.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path, path.removesuffix(self._UNFINISHED))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, _ = _resolve_path(self._path)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            filesystem.delete_file(path)


class WarcDataSource(DataSource):
    """One row per record: `file`, the header columns, all `headers` by lowercase name, `http_head` and `payload`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        columns = [
            "file string",
            *(f"`{name}` string" for name in _header_columns(self.options)),
        ]
        block_columns = (
            ["http_head string", "payload binary"]
            if _get_bool_option(self.options, "payloads", True)
            else []
        )
        return ", ".join([*columns, "headers map<string, string>", *block_columns])

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; write in append mode")
        return WarcWriter(self.options)


def register_warc(spark: SparkSession) -> None:
    """Register `format("warc")` with the session and enable filter pushdown for Python data sources."""
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    headers: Sequence[str] = (),
    include_payloads: bool = True,
    tolerant: bool = False,
) -> DataFrame:
    """Read WARC records from a file, or recursively from a directory. See `WarcDataSource` for the schema.

    Each name in `headers` adds a snake_case column. Predicates in `where` on header columns are pushed
    down and evaluated before a block is read. If `include_payloads` is false, no blocks are read. A corrupt
    file fails the job unless `tolerant` is set, in which case it yields its intact records and one row of
    type `damaged`.
    """
    register_warc(spark)
    location = Folder(spark, path)
    bytes_per_core = location.size_in_bytes() // spark.sparkContext.defaultParallelism
    reader = spark.read.format("warc").options(
        headers=",".join(headers), payloads=include_payloads, tolerant=tolerant
    )
    reader = reader.options(
        pushdown=True,
        partition_bytes=min(max(bytes_per_core, 1 << 20), _PARTITION_BYTES),
    )
    # Spark 4.1 keeps one set of pushed filters per loaded source, so queries with different filters would get
    # each other's rows. The `inline` generator blocks further pushdown, so all queries push the same filters.
    return (
        reader.load(location.qualified_uri())
        .where(where)
        .select(inline(array(struct("*"))))
    )


def write_warc(records: DataFrame, path: str) -> None:
    """Append rows with the `read_warc` schema to a directory, one gzip member each. Missing columns count as null."""
    register_warc(records.sparkSession)
    records.write.format("warc").mode("append").save(
        Folder(records.sparkSession, path).qualified_uri()
    )
