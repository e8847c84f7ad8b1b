"""Store a tokenized corpus as flat binary files that a trainer can memory-map.

    <folder>/<shard>.ids   token IDs of the shard's documents: little-endian, 16 or 32 bits each
    <folder>/<shard>.idx   a header, then Elias-Fano encoded document boundaries and document IDs
    <folder>/manifest      Parquet, one row per shard: ID range, sizes and corpus offset (`start`)

Shards are written and read inside tasks, on any file system Arrow supports. Each task attempt uses
unique file names and the manifest is written last, so files from failed attempts are never read.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from nextstop.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_text_chunks,
    sanitize_text,
    bytes_to_texts,
)
from nextstop.llm.elias_fano import EliasFano
from nextstop.llm.tokenizing import ENCODE_CHUNK_BYTES, TOKEN_ID_DTYPE, Encoder
from nextstop.operators.ordering import annotate_groups, running_sum
from nextstop.sources.filesystem import Location, arrow_file_system

Batches = Iterator[pa.RecordBatch]

TOKENS_PER_SHARD = 1 << 27
DOCS_PER_SHARD = 1 << 18
READ_TOKENS = 1 << 20

MAGIC = b"TOKEF1"

# Magic bytes, bytes per token ID, and the first document ID (the others are stored relative to it).
_HEADER_FORMAT = "<6sHq"

_MANIFEST_SCHEMA = "shard string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, encoder: Encoder, folder: str, shard_tokens: int = TOKENS_PER_SHARD
) -> DataFrame:
    """Tokenize and write all documents in ascending `doc_id` order, and return the manifest.

    A null or empty text is encoded as just the end-of-document token. Documents are never split
    across shards. Rows with the same `doc_id` are all written, ordered by text hash. Rows with a
    null `doc_id` cannot be looked up and are dropped. Other columns are ignored. Empty input
    produces an empty manifest. Raises `FileExistsError` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    output_dir = Location(spark, folder)
    manifest = output_dir / "manifest"
    if manifest.exists():
        raise FileExistsError(f"{folder} already holds a tokenized corpus")
    output_dir.make_folder()
    limit_arrow_batch_size(spark)
    shards = (
        docs.select(
            col("doc_id").cast("long").alias("id"),
            sanitize_text(col("text")).alias("text"),
        )
        .filter("id IS NOT NULL")
        .orderBy("id", xxhash64("text"))
        .mapInArrow(
            partial(_write_shards, encoder, output_dir.uri, shard_tokens),
            _MANIFEST_SCHEMA,
        )
        .withColumn("corpus", lit(0))
    )
    manifest_df = annotate_groups(
        shards, ["corpus"], ["shard"], end=running_sum(col("n_tokens"))
    )
    manifest_df = manifest_df.withColumn("start", col("end") - col("n_tokens")).drop(
        "corpus", "end"
    )
    manifest_df.write.parquet(manifest.path)
    return spark.read.parquet(manifest.path)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's `doc_id`, corpus offset (`start`), `n_tokens` and `ids`.

    `ids` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
    """
    input_dir = Location(spark, folder)
    shards = spark.read.parquet((input_dir / "manifest").path).select("shard", "start")
    partitioned_shards = shards.repartitionByRange(max(1, shards.count()), "start")
    return partitioned_shards.mapInArrow(
        partial(_read_shards, input_dir.uri), _DOCUMENT_SCHEMA
    )


class ShardReader:
    """Random-access reader for one shard. Needs no SparkSession, so data loaders can use it too."""

    def __init__(self, folder_uri: str, name: str) -> None:
        self._files, folder = arrow_file_system(folder_uri)
        self._ids_path = f"{folder}/{name}.ids"
        with self._files.open_input_stream(f"{folder}/{name}.idx") as stream:
            index = stream.read()
        magic, id_bytes, self._first_doc_id = struct.unpack_from(_HEADER_FORMAT, index)
        if magic != MAGIC:
            raise ValueError(f"{name}.idx is no token index")
        self._id_type = np.dtype(f"<u{id_bytes}")
        self.boundaries, end = EliasFano.from_bytes(
            index, struct.calcsize(_HEADER_FORMAT)
        )
        self._doc_ids, _ = EliasFano.from_bytes(index, end)

    def __len__(self) -> int:
        return len(self._doc_ids)

    def doc_ids(self, first: int, end: int) -> np.ndarray:
        return self._doc_ids.values(first, end).view(np.int64) + self._first_doc_id

    def tokens(self, start: int, end: int) -> np.ndarray:
        id_bytes = self._id_type.itemsize
        with self._files.open_input_file(self._ids_path) as file:
            data = file.read_at((end - start) * id_bytes, start * id_bytes)
        if len(data) != (end - start) * id_bytes:
            raise ValueError(f"{self._ids_path} is shorter than its index says")
        return np.frombuffer(data, self._id_type)

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token IDs of the first document with this `doc_id`."""
        doc_idx = bisect_left(self._doc_ids, doc_id - self._first_doc_id)
        if (
            doc_idx == len(self)
            or self._doc_ids[doc_idx] != doc_id - self._first_doc_id
        ):
            raise KeyError(doc_id)
        return self.tokens(self.boundaries[doc_idx], self.boundaries[doc_idx + 1])


def _write_shards(
    encoder: Encoder, uri: str, shard_tokens: int, batches: Batches
) -> Batches:
    fs, folder = arrow_file_system(uri)
    id_dtype = np.dtype("<u2") if encoder.n_ids <= 1 << 16 else TOKEN_ID_DTYPE
    chunks = _iter_encoded_chunks(
        encoder, batches, min(ENCODE_CHUNK_BYTES, shard_tokens)
    )
    for shard_idx, first_chunk in enumerate(chunks):
        name = f"{TaskContext.get().partitionId():08d}-{shard_idx:06d}-{uuid.uuid4().hex[:12]}"
        doc_ids = sizes = np.zeros(0, np.int64)
        with fs.open_output_stream(f"{folder}/{name}.ids") as output:
            for chunk_doc_ids, token_ids, offsets in chain([first_chunk], chunks):
                output.write(token_ids.astype(id_dtype).tobytes())
                doc_ids, sizes = np.append(doc_ids, chunk_doc_ids), np.append(
                    sizes, np.diff(offsets)
                )
                if sizes.sum() >= shard_tokens or len(sizes) >= DOCS_PER_SHARD:
                    break
        with fs.open_output_stream(f"{folder}/{name}.idx") as output:
            output.write(
                struct.pack(_HEADER_FORMAT, MAGIC, id_dtype.itemsize, doc_ids[0])
            )
            output.write(EliasFano.encode(sizes_to_offsets(sizes)).to_bytes())
            output.write(
                EliasFano.encode((doc_ids - doc_ids[0]).view(np.uint64)).to_bytes()
            )
        doc_stats = {
            "first_doc_id": doc_ids[0],
            "last_doc_id": doc_ids[-1],
            "n_docs": len(sizes),
        }
        yield pa.RecordBatch.from_pylist(
            [{"shard": name, **doc_stats, "n_tokens": sizes.sum()}]
        )


def _iter_encoded_chunks(
    encoder: Encoder, batches: Batches, max_bytes: int
) -> Iterator[tuple]:
    for batch in batches:
        doc_ids = batch["id"].to_numpy()
        for texts in iter_text_chunks(batch["text"], max_bytes):
            yield doc_ids[: len(texts)], *encoder.encode(texts)
            doc_ids = doc_ids[len(texts) :]


def _read_shards(uri: str, batches: Batches) -> Batches:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = ShardReader(uri, manifest_row["shard"])
        first = 0
        while first < len(shard):
            limit = shard.boundaries[first] + READ_TOKENS
            end = bisect_left(shard.boundaries, limit, first + 1, len(shard))
            offsets = shard.boundaries.values(first, end + 1).astype(np.int64)
            token_ids = shard.tokens(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(first, end),
                    "start": manifest_row["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": bytes_to_texts(
                        token_ids, (offsets - offsets[0]) * token_ids.itemsize
                    ).view(pa.binary()),
                }
            )
            first = end
