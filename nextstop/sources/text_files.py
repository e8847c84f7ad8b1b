"""Write text files with exact names, and list files, on the executors.

Spark's writers generate their own file names, but consumers of daily files expect names like
`action_20240301.txt`. Lines are sorted, encoded and compressed in parallel regardless of file
size; only the final concatenation of each file's chunks runs in a single task.

This requires a file system accessible to Arrow. Otherwise, Spark writes each file from a single
task under a generated name, and the files are renamed afterwards.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    lit,
    repeat,
    sha2,
    substr,
    when,
)

from nextstop.functions.csv_text import format_field
from nextstop.operators.joins import union_tables
from nextstop.operators.ordering import OrderedGroups, max_before
from nextstop.session import create_local_df
from nextstop.sources.filesystem import Location, ManagedFolder, arrow_file_system

Batches = Iterator[pa.RecordBatch]

GZIP_SUFFIX = ".gz"

_CHUNK_SCHEMA = (
    "file_path string, part bigint, spool string, start bigint, length bigint"
)


def write_text_files(
    lines: DataFrame, folder: str, order: Sequence[str], header: str | None = None
) -> int:
    """Write `line_text` to each `file_path` relative to `folder` and return the file count.

    Each file is published atomically, overwriting any existing file. Paths ending in `.gz` are
    compressed. Each task attempt uses unique temporary file names, so retries are safe.
    """
    target = Location(lines.sparkSession, folder)
    temp_dir = ManagedFolder(target, "_writing")
    temp_dir.make_folder()
    try:
        if temp_dir.arrow_reaches():
            return _write_with_arrow(lines, order, header, temp_dir)
        return _write_and_rename(lines, order, header, temp_dir, target)
    finally:
        temp_dir.remove()


def write_csv_files(
    rows: DataFrame, folder: str, columns: Sequence[str], order: Sequence[str]
) -> int:
    """Write `columns` as CSV files with a header row, using `write_text_files`."""
    dtypes = dict(rows.dtypes)
    line = concat_ws(",", *[format_field(col(name), dtypes[name]) for name in columns])
    lines = rows.select("file_path", *order, line.alias("line_text"))
    return write_text_files(lines, folder, order, header=",".join(columns))


def unpack_lines(file_lines: DataFrame, folder: str) -> int:
    """Restore files from a line archive (`file_path`, `line_no`, `line_text`).

    Missing lines are written as blank lines to preserve line numbers.
    """
    missing_counts = file_lines.groupBy("file_path").agg(
        expr("max(line_no) - count(*) AS n")
    )
    if not missing_counts.filter("n > 0").isEmpty():
        file_groups = OrderedGroups(file_lines, ["file_path"], ["line_no"])
        with_previous = file_groups.annotate(
            file_lines, previous=max_before(col("line_no"))
        )
        padding = repeat(lit("\n"), expr("int(line_no - coalesce(previous, 0) - 1)"))
        file_lines = with_previous.withColumn("line_text", concat(padding, "line_text"))
    return write_text_files(file_lines, folder, ["line_no"])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative `path` of every file under `folder`.

    Empty and hidden files are included only if Arrow can access the folder.
    """
    root = Location(spark, folder)
    if not root.exists():
        return create_local_df(spark, [], "path string")
    if not root.arrow_reaches():
        files_df = spark.read.load(root.path, "binaryFile", recursiveFileLookup=True)
        return files_df.select(
            substr("path", lit(len(unquote(root.uri)) + 2)).alias("path")
        )
    expand = partial(_expand_folders, root.uri)
    schema = "path string, is_folder boolean"
    root_df = spark.range(1, numPartitions=1).selectExpr(
        "'' AS path", "true AS is_folder"
    )
    children = root_df.mapInArrow(partial(expand, False), schema)
    repartitioned = children.repartition(spark.sparkContext.defaultParallelism, "path")
    return (
        repartitioned.mapInArrow(partial(expand, True), schema)
        .filter("NOT is_folder")
        .select("path")
    )


def _write_with_arrow(
    lines: DataFrame, order: Sequence[str], header: str | None, temp_dir: Location
) -> int:
    chunks = (
        lines.orderBy("file_path", *order)
        .select(
            "file_path", concat("line_text", lit("\n")).cast("binary").alias("line")
        )
        .mapInArrow(partial(_spool, temp_dir.uri), _CHUNK_SCHEMA)
    )
    return (
        chunks.repartition(
            lines.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
        .sortWithinPartitions("file_path", "part", "start")
        .mapInArrow(partial(_assemble, temp_dir.uri, header), "file_path string")
        .count()
    )


def _write_and_rename(
    lines: DataFrame,
    order: Sequence[str],
    header: str | None,
    temp_dir: Location,
    target: Location,
) -> int:
    rows = lines.withColumns({"file": sha2("file_path", 256), "is_content": lit(True)})
    files_df = rows.select("file", "file_path").distinct()
    if header is not None:
        rows = union_tables(rows, files_df.withColumn("line_text", lit(header)))
    codec_col = when(col("file_path").endswith(GZIP_SUFFIX), "gzip").otherwise("none")
    for codec in ("none", "gzip"):
        repartitioned = rows.filter(codec_col == codec).repartition("file")
        sorted_df = repartitioned.sortWithinPartitions("file", "is_content", *order)
        writer = sorted_df.select("file", "line_text").write.partitionBy("file")
        writer.text((temp_dir / codec).path, compression=codec)

    n_files = 0
    for path_hash, file_path, codec in files_df.select(
        "*", codec_col
    ).toLocalIterator():
        partition_dir = temp_dir / f"{codec}/file={path_hash}"
        [part_file] = [
            name for name in partition_dir.names() if name.startswith("part-")
        ]
        (partition_dir / part_file).publish_as(
            target / _validate_relative_path(file_path)
        )
        n_files += 1
    return n_files


def _validate_relative_path(file_path: str) -> str:
    if {"", ".", ".."} & set(file_path.split("/")):
        raise ValueError(f"not a plain relative path: {file_path!r}")
    return file_path


def _encode_content(file_path: str, content: bytes) -> bytes:
    """Compress each chunk of a `.gz` file independently, as gzip members can be concatenated."""
    return (
        gzip.compress(content, mtime=0) if file_path.endswith(GZIP_SUFFIX) else content
    )


def _spool(temp_uri: str, batches: Batches) -> Batches:
    """Write a partition's lines to one spool file and yield the byte range of each chunk."""
    fs, temp_dir = arrow_file_system(temp_uri)
    spool_path = f"{temp_dir}/{uuid.uuid4().hex}"
    spool_info = {"part": TaskContext.get().partitionId(), "spool": spool_path}
    with fs.open_output_stream(spool_path) as output:
        for batch in batches:
            runs = pc.run_end_encode(batch["file_path"])
            run_ends = runs.run_ends.to_pylist()
            chunks = []
            for file_path, start, end in zip(
                runs.values.to_pylist(), [0, *run_ends], run_ends
            ):
                run = pa.ListArray.from_arrays([start, end], batch["line"])
                content = _encode_content(
                    file_path, pc.binary_join(run, b"")[0].as_py()
                )
                byte_range = {"start": output.tell(), "length": len(content)}
                chunks.append({"file_path": file_path, **spool_info, **byte_range})
                output.write(content)
            yield pa.RecordBatch.from_pylist(chunks)


def _assemble(temp_uri: str, header: str | None, batches: Batches) -> Batches:
    """Concatenate each file's chunks and move the result to its target path."""
    fs, temp_dir = arrow_file_system(temp_uri)
    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    for file_path, file_chunks in groupby(chunks, itemgetter("file_path")):
        temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
        target = f"{posixpath.dirname(temp_dir)}/{_validate_relative_path(file_path)}"
        with fs.open_output_stream(temp_path) as output:
            if header is not None:
                output.write(_encode_content(file_path, f"{header}\n".encode()))
            for spool_path, spool_chunks in groupby(file_chunks, itemgetter("spool")):
                with fs.open_input_file(spool_path) as source:
                    for chunk in spool_chunks:
                        output.write(source.read_at(chunk["length"], chunk["start"]))
        fs.create_dir(posixpath.dirname(target))
        fs.move(temp_path, target)
        yield pa.record_batch({"file_path": [file_path]})


def _expand_folders(root_uri: str, recursive: bool, batches: Batches) -> Batches:
    """Replace each folder entry with its contents."""
    fs, root = arrow_file_system(root_uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for path in batch["path"].filter(batch["is_folder"]).to_pylist():
            selector = FileSelector(f"{root}/{path}".rstrip("/"), recursive=recursive)
            entries = fs.get_file_info(selector)
            paths = [posixpath.relpath(entry.path, root) for entry in entries]
            is_folder = [entry.type == FileType.Directory for entry in entries]
            yield pa.record_batch([paths, is_folder], schema=batch.schema)
