"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

A token directory contains:

- ``vocabulary/``: Parquet with each ``token_id``, its ``count`` in the corpus and its ``rank``;
- ``shards/*.tok``: the documents, in files whose names sort in corpus order;
- ``index/``: Parquet with each shard's ``file``, ``n_docs``, ``n_tokens`` and ``first_token``.

A shard consists of a header, a table with one record per document, then all control bytes and all
data bytes of the ``varbyte`` encoding. Each document starts on a new control byte, so it can be
decoded independently. Tasks read and write shards directly through Arrow filesystems.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, lit, xxhash64

from crosspaths.llm import batches as arrow
from crosspaths.llm.columns import null_to_empty
from crosspaths.llm.offsets import with_offsets
from crosspaths.llm.tokenizing import SharedTokenizer
from crosspaths.llm.varbyte import (
    IDS_PER_CONTROL_BYTE,
    RankedVarByteCodec,
    data_offsets,
)
from crosspaths.session import shuffle_partitions
from crosspaths.sources import filesystem
from crosspaths.sources.scratch import materialize, release

_MAGIC = b"XPTOK001"

# Magic bytes, document count, and the CRC-32 of everything after the header.
_HEADER = struct.Struct("<8sII")
_RECORD = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4"), ("n_data", "<u4")]
)

_TOKENS_PER_BATCH = 1 << 18


def write_token_files(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    eos_id: int,
    folder: str,
    *,
    shard_bytes: int = 32 << 20,
) -> None:
    """Tokenize ``docs(doc_id, text)``, append ``eos_id`` to each, and write a new token directory.

    Token ids are ranked by corpus frequency, with ties broken by the smaller id. A null text is
    treated as empty and yields only the EOS token. Documents are never truncated or split across
    shards. Rows with the same ``doc_id`` are all written, ordered by content, and null ids sort
    last. Other columns are ignored, and empty input produces a directory with no shards.

    ``folder`` is published only once complete, and an error is raised if it already exists. Only
    shards listed in the index are read, so orphan files from failed task attempts are harmless.
    Shard I/O uses Arrow's filesystems and credentials; a URI scheme that Arrow does not support is
    rejected before any text is read.
    """
    spark = docs.sparkSession
    with filesystem.published(spark, folder) as staging_dir:
        _resolve_filesystem(staging_dir)
        tokens = materialize(
            _tokenize_docs(docs, tokenizer, eos_id), "tokens", compression="zstd"
        )
        counts = _count_tokens(tokens, tokenizer)
        ranked_ids = np.argsort(-counts, kind="stable")
        ranks = np.arange(len(counts))
        vocab = {"rank": ranks, "token_id": ranked_ids, "count": counts[ranked_ids]}
        spark.createDataFrame(pa.table(vocab)).coalesce(1).write.parquet(
            f"{staging_dir}/vocabulary"
        )

        codec = spark.sparkContext.broadcast(RankedVarByteCodec(ranked_ids))
        sort_keys = [asc_nulls_last("doc_id"), "n_tokens", xxhash64("control", "data")]
        shard_metadata = (
            _encode_docs(tokens, codec, tokenizer.dtype)
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(
                lambda batches: _write_shards(
                    batches, f"{staging_dir}/shards", shard_bytes
                ),
                "file string, n_docs long, n_tokens long",
            )
        )
        shards = materialize(shard_metadata, "shards")
        release(tokens)
        index = with_offsets(shards, ["file"], first_token=col("n_tokens"))
        index.write.parquet(f"{staging_dir}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token directory as ``doc_id, start, n_tokens, ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds its token ids as
    little-endian unsigned 32-bit integers. A corrupt shard raises an error.
    """
    vocab = spark.read.parquet(f"{folder}/vocabulary").toArrow().sort_by("rank")
    codec = spark.sparkContext.broadcast(
        RankedVarByteCodec(vocab["token_id"].to_numpy())
    )
    shards_dir = filesystem.qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: arrow.Batches) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            arrow_fs, path = _resolve_filesystem(shards_dir)
            with arrow_fs.open_input_stream(f"{path}/{entry['file']}") as stream:
                content = stream.read()
            yield from decode_shard(content, codec.value, entry["first_token"])

    arrow.prepare_workers(spark)
    index = spark.read.parquet(f"{folder}/index")
    return index.repartition(shuffle_partitions(index)).mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_shard(
    content: bytes, codec: RankedVarByteCodec, first_token: int = 0
) -> Iterator[pa.RecordBatch]:
    """Decode a shard into batches of documents. A training data loader can use this without Spark."""
    magic, n_docs, checksum = _HEADER.unpack_from(content.ljust(_HEADER.size))
    body = np.frombuffer(content, np.uint8)[_HEADER.size :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("this is not an intact token shard")
    records = body[: n_docs * _RECORD.itemsize].view(_RECORD)
    n_tokens = records["n_tokens"].astype(np.int64)
    token_starts = first_token + arrow.lengths_to_offsets(n_tokens)
    control_starts = (
        arrow.lengths_to_offsets(_n_control_bytes(n_tokens)) + records.nbytes
    )
    data_starts = arrow.lengths_to_offsets(records["n_data"]) + control_starts[-1]

    for chunk in arrow.iter_bounded_slices(n_tokens, _TOKENS_PER_BATCH):
        control, data = (
            body[offsets[chunk.start] : offsets[chunk.stop]]
            for offsets in (control_starts, data_starts)
        )
        ids = codec.decode(control, data)[_token_mask(n_tokens[chunk])]
        doc_ids = pa.array(
            records["doc_id"][chunk].copy(), mask=records["lacks_id"][chunk].copy()
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": token_starts[chunk],
                "n_tokens": n_tokens[chunk],
                "ids": arrow.to_binary_array(
                    ids, arrow.lengths_to_offsets(n_tokens[chunk])
                ),
            }
        )


def _tokenize_docs(
    docs: DataFrame, tokenizer: SharedTokenizer, eos_id: int
) -> DataFrame:
    def tokenize(block: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": block["doc_id"], "ids": tokenizer.encode(block["text"])}
        )

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return arrow.map_blocks(texts, tokenize, "doc_id long, ids binary").withColumn(
        "ids", concat("ids", lit(tokenizer.id_bytes(eos_id)))
    )


def _count_tokens(tokens: DataFrame, tokenizer: SharedTokenizer) -> np.ndarray:
    """Count the occurrences of each token id in the vocabulary."""
    vocab_size = tokenizer.vocabulary_size
    dtype = tokenizer.dtype

    def count_partition(batches: arrow.Batches) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for block in arrow.iter_blocks(batches):
            counts += np.bincount(
                arrow.flatten_values(block["ids"], dtype)[0], minlength=vocab_size
            )
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"token_id": seen_ids, "count": counts[seen_ids]})

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "token_id long, count long")
        .groupBy("token_id")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_docs(tokens: DataFrame, codec: Broadcast, dtype: np.dtype) -> DataFrame:
    """Encode each document as control and data bytes, so only the compressed form is sorted."""

    def encode(block: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = arrow.flatten_values(block["ids"], dtype)
        n_tokens = np.diff(offsets)
        is_token = _token_mask(n_tokens)
        padded_ids = np.full(len(is_token), codec.value.filler, np.intp)
        padded_ids[is_token] = ids
        control, data = codec.value.encode(padded_ids)
        control_starts = arrow.lengths_to_offsets(_n_control_bytes(n_tokens))
        return pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": n_tokens,
                "control": arrow.to_binary_array(control, control_starts),
                "data": arrow.to_binary_array(
                    data, data_offsets(control)[control_starts]
                ),
            }
        )

    schema = "doc_id long, n_tokens long, control binary, data binary"
    return arrow.map_blocks(tokens, encode, schema)


def _write_shards(
    batches: arrow.Batches, folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition as shards and yield their metadata. Names are unique per attempt."""
    arrow_fs, path = _resolve_filesystem(folder)
    for shard_no, shard in enumerate(_rebatch_by_size(batches, shard_bytes)):
        control, _ = arrow.flatten_values(shard["control"])
        data, data_starts = arrow.flatten_values(shard["data"])
        records = np.empty(len(shard), _RECORD)
        records["doc_id"] = shard["doc_id"].fill_null(0)
        records["lacks_id"] = shard["doc_id"].is_null()
        records["n_tokens"], records["n_data"] = shard["n_tokens"], np.diff(data_starts)
        body = b"".join([records.tobytes(), control, data])

        name = f"{TaskContext.get().partitionId():07d}-{shard_no:05d}-{uuid.uuid4().hex[:12]}.tok"
        arrow_fs.create_dir(path)
        with arrow_fs.open_output_stream(f"{path}/{name}") as stream:
            stream.write(_HEADER.pack(_MAGIC, len(shard), zlib.crc32(body)))
            stream.write(body)
        n_tokens = int(records["n_tokens"].sum(dtype=np.int64))
        yield pa.record_batch(
            {"file": [name], "n_docs": [len(shard)], "n_tokens": [n_tokens]}
        )


def _rebatch_by_size(
    batches: arrow.Batches, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of approximately ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for block in arrow.iter_blocks(batches, min(target_bytes, arrow.BLOCK_BYTES)):
        buffer.append(block)
        buffered_bytes += block.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _n_control_bytes(n_tokens: np.ndarray) -> np.ndarray:
    return -(-n_tokens // IDS_PER_CONTROL_BYTE)


def _token_mask(n_tokens: np.ndarray) -> np.ndarray:
    """Return a mask of non-padding positions, with each document padded to whole control bytes."""
    run_lengths = np.column_stack([n_tokens, -n_tokens % IDS_PER_CONTROL_BYTE])
    return np.repeat(np.tile([True, False], len(n_tokens)), run_lengths.ravel())


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
