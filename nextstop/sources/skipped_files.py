"""A Python data source for text files that Spark's built-in readers skip because of their names.

It yields the same lines as Spark's text reader. Large files are read in multiple splits, and small
files are packed into shared partitions. Compression is detected from magic bytes, not file names.
Files are opened through Arrow, so their folder must be accessible to Arrow.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import math
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import quote
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from nextstop.sources.filesystem import Location, arrow_file_system

# Spark treats files with these names as incomplete, or cannot open them.
SKIPPED_NAME_PATTERN = re.compile(r"\A[_.]|\._COPYING_\Z|:")

# Checksum sidecar files written by Hadoop's local file system.
CHECKSUM_NAME_PATTERN = re.compile(r"\..+\.crc")

SPLIT_BYTES = 64 << 20
BLOCK_BYTES = 4 << 20

# Estimated cost of opening a file, as a fraction of reading a full split.
OPEN_COST_FRACTION = 1 / 256

# Maps magic-byte patterns to their decompressors.
COMPRESSION_SIGNATURES = {
    rb"\x1f\x8b": gzip.open,
    rb"BZh[1-9](1AY&SY|\x17rE8P\x90)": bz2.open,
}

_registered_sessions: WeakSet[SparkSession] = WeakSet()
_registration_lock = Lock()


def read_skipped_files(folder: Location, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read skipped files directly in `folder` as `encoded_name`, `split_start` and `line_text`.

    Each split is read by a single task, preserving line order.
    """
    with _registration_lock:
        if folder.spark not in _registered_sessions:
            _register_data_source(folder.spark)
    reader = folder.spark.read.format(SkippedFiles.name())
    lines_df = reader.options(folder=folder.uri, split_bytes=split_bytes).load()
    return lines_df.selectExpr(
        "encoded_name", "split_start", "string(line) AS line_text"
    )


def _register_data_source(spark: SparkSession) -> None:
    """Register the data source with `spark` temporarily set as the active session.

    Spark looks up the name in the thread's active session, which could otherwise be a different
    session that has already registered it.
    """
    session_cls = getattr(spark._jvm, "org.apache.spark.sql.classic.SparkSession")
    previous_session = session_cls.getActiveSession()
    session_cls.setActiveSession(spark._jsparkSession)
    try:
        spark.dataSource.register(SkippedFiles)
    finally:
        if previous_session.isDefined():
            session_cls.setActiveSession(previous_session.get())
        else:
            session_cls.clearActiveSession()
    _registered_sessions.add(spark)


class FileSplit(NamedTuple):
    """A file split covering the lines that begin in the byte range [`start`, `end`)."""

    name: str
    start: int
    end: float


class SkippedFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "nextstop_skipped_files"

    def schema(self) -> str:
        return "encoded_name string, split_start bigint, line binary"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SkippedFilesReader(
            self.options["folder"], int(self.options["split_bytes"])
        )


class _SkippedFilesReader(DataSourceReader):
    def __init__(self, folder_uri: str, split_bytes: int) -> None:
        self.folder_uri = folder_uri
        self.split_bytes = split_bytes

    def partitions(self) -> list[InputPartition]:
        split_groups, fill_ratio = [[]], 0.0
        for split, n_bytes in self._splits():
            if fill_ratio >= 1:
                split_groups.append([])
                fill_ratio = 0.0
            split_groups[-1].append(split)
            fill_ratio += n_bytes / self.split_bytes + OPEN_COST_FRACTION
        return list(map(InputPartition, split_groups))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for split in partition.value:
            for block in self._blocks(split):
                lines = pc.split_pattern(
                    pa.array([block.removesuffix(b"\n")]), b"\n"
                ).values
                metadata = {
                    "encoded_name": quote(split.name),
                    "split_start": split.start,
                }
                columns = {
                    name: pa.repeat(value, len(lines))
                    for name, value in metadata.items()
                }
                yield pa.record_batch({**columns, "line": lines})

    def _splits(self) -> Iterator[tuple[FileSplit, int]]:
        fs, folder = arrow_file_system(self.folder_uri)
        entries = fs.get_file_info(FileSelector(folder))
        sizes = {
            entry.base_name: entry.size
            for entry in entries
            if entry.type == FileType.File
        }
        for name, size in sorted(sizes.items()):
            if not SKIPPED_NAME_PATTERN.search(name) or CHECKSUM_NAME_PATTERN.fullmatch(
                name
            ):
                continue
            if size <= self.split_bytes or self._is_compressed(name):
                yield FileSplit(name, 0, math.inf), size
                continue
            for start in range(0, size, self.split_bytes):
                end = min(size, start + self.split_bytes)
                yield FileSplit(name, start, end), end - start

    def _blocks(self, split: FileSplit) -> Iterator[bytes]:
        """Yield the split's bytes in blocks aligned to line boundaries."""
        with self._open(split.name) as raw_stream:
            decompressor = _detect_decompressor(raw_stream)
            stream = decompressor(raw_stream) if decompressor else raw_stream
            if split.start:
                stream.seek(split.start - 1)
                stream.readline()
            while (offset := stream.tell()) < split.end:
                if not (block := stream.read(min(BLOCK_BYTES, split.end - offset))):
                    break
                block += b"" if block.endswith(b"\n") else stream.readline()
                yield block if offset else block.removeprefix(codecs.BOM_UTF8)

    def _is_compressed(self, name: str) -> bool:
        with self._open(name) as raw_stream:
            return _detect_decompressor(raw_stream) is not None

    def _open(self, name: str) -> io.BufferedReader:
        fs, folder = arrow_file_system(self.folder_uri)
        return io.BufferedReader(fs.open_input_file(f"{folder}/{name}"), 1 << 16)


def _detect_decompressor(raw_stream: io.BufferedReader) -> Callable | None:
    header = raw_stream.peek()
    return next(
        (
            opener
            for magic, opener in COMPRESSION_SIGNATURES.items()
            if re.match(magic, header)
        ),
        None,
    )
