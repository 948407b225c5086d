"""Token ids of a corpus in compact binary segments, in document order.

Ids are cut into blocks of 256. A block stores its smallest id, the rest as
differences packed at a width that fits 90% of them, and the high bits of the
others as exceptions beside their positions (patched frame of reference). Each
segment indexes where its blocks start, so one document can be read alone.

Segments are rows of a Parquet table, so any store that Spark writes to will
do: shard and segment give the order, doc_ids and doc_ends say which ids belong
to which document, and the block index and payload follow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.llm.encoding import Encoder
from vecframe.llm.words import text_slices
from vecframe.runtime import run_path

BLOCK = 256
#: Share of a block's differences that its packed width must hold.
PACKED_SHARE = 0.9

_SEGMENT = ("shard int, segment int, doc_ids array<long>, doc_ends array<long>, n_tokens long, "
            "minima binary, widths binary, exceptions binary, block_starts binary, payload binary")


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


def pack_ids(ids: np.ndarray) -> dict[str, bytes]:
    """Blocks of ids: minima, widths, exceptions (block, place, high bits), block starts and packed bits."""
    n_blocks = -(-len(ids) // BLOCK)
    full = np.zeros(n_blocks * BLOCK, dtype=np.uint32)
    full[:len(ids)] = ids
    full[len(ids):] = ids[-1] if len(ids) else 0
    full = full.reshape(n_blocks, BLOCK)
    minima = full.min(axis=1) if n_blocks else np.empty(0, np.uint32)
    rest = full - minima[:, None]
    typical = np.sort(rest, axis=1)[:, int(PACKED_SHARE * BLOCK)] if n_blocks else minima
    widths = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.int64) * (BLOCK // 8))]).astype(np.uint64)
    high = rest >> widths[:, None].astype(np.uint32) if n_blocks else rest
    block, place = np.nonzero(high)
    exceptions = np.stack([block.astype(np.uint32), place.astype(np.uint32), high[block, place]]) if n_blocks else np.empty((3, 0), np.uint32)
    payload = np.empty(int(starts[-1]), dtype=np.uint8)
    for width in np.unique(widths).tolist():
        if width:
            own = np.flatnonzero(widths == width)
            bits = ((rest[own][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)).astype(np.uint8)
            packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
            payload[starts[own].astype(np.int64)[:, None] + np.arange(packed.shape[1])] = packed
    return {"minima": minima.tobytes(), "widths": widths.tobytes(), "exceptions": exceptions.astype(np.uint32).tobytes(),
            "block_starts": starts.tobytes(), "payload": payload.tobytes()}


def unpack_ids(packed: dict[str, bytes], n_tokens: int, first_block: int = 0, end_block: int | None = None) -> np.ndarray:
    """The ids of a range of blocks (all by default)."""
    minima, widths = np.frombuffer(packed["minima"], np.uint32), np.frombuffer(packed["widths"], np.uint8)
    starts, payload = np.frombuffer(packed["block_starts"], np.uint64).astype(np.int64), np.frombuffer(packed["payload"], np.uint8)
    end_block = len(minima) if end_block is None else end_block
    out = np.zeros((end_block - first_block, BLOCK), dtype=np.uint32)
    for width in np.unique(widths[first_block:end_block]).tolist():
        if width:
            own = np.flatnonzero(widths[first_block:end_block] == width)
            raw = payload[starts[own + first_block][:, None] + np.arange(width * BLOCK // 8)]
            bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
            value = np.zeros((len(own), BLOCK), dtype=np.uint32)
            for b in range(width):
                value |= bits[:, :, b].astype(np.uint32) << np.uint32(b)
            out[own] = value
    block, place, high = np.frombuffer(packed["exceptions"], np.uint32).reshape(3, -1)
    here = (block >= first_block) & (block < end_block)
    block, place, high = block[here], place[here], high[here]
    out[block - first_block, place] |= high << widths[block].astype(np.uint32)
    out += minima[first_block:end_block, None]
    return out.ravel()[:n_tokens - first_block * BLOCK]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, text: str = "text",
                      doc_id: str = "doc_id") -> None:
    """Encode every whole text, end it with ``end_id`` and write the ids in ascending id order to ``path``.

    Null ids come first; rows with equal ids are ordered by text. Null and empty
    texts hold the end id alone. No rows give a table without segments. Other
    columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast(f.read())
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, segment = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column("text")
            for low, high in text_slices(texts):
                ids, bounds = encoder.encode(texts.slice(low, high - low))
                ends = bounds[1:] + np.arange(1, len(bounds))
                packed = pack_ids(np.insert(ids, bounds[1:], end_id))
                row = {"shard": shard, "segment": segment, "doc_ids": batch.column("doc_id")[low:high].to_pylist(),
                       "doc_ends": ends.tolist(), "n_tokens": int(ends[-1]), **packed}
                yield pa.RecordBatch.from_pylist([row], schema=_ARROW_SEGMENT)
                segment += 1

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    # the start of the text deals out rows that share an id
    (rows.repartitionByRange(tasks, "doc_id", F.substring("text", 1, 32)).sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, _SEGMENT).write.parquet(path))


_ARROW_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
    ("n_tokens", pa.int64()), ("minima", pa.binary()), ("widths", pa.binary()), ("exceptions", pa.binary()),
    ("block_starts", pa.binary()), ("payload", pa.binary())])


def read_token_files(files: DataFrame) -> DataFrame:
    """What the segments hold, document by document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before; the checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    inside = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (files.select("shard", "segment", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)).alias("inside"))
              .join(shards, "shard").select("shard", "segment", (F.col("inside") + F.col("shard_start")).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row, row["n_tokens"])
                ends = np.array(row["doc_ends"])
                first = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(first, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(first), pa.array(ends - first), pa.array(sums, pa.int64()),
                     pa.array(np.full(len(ends), row["shard"], np.int32)), pa.array(np.full(len(ends), row["segment"], np.int32))],
                    ["doc_id", "first", "n_tokens", "ids_crc32", "shard", "segment"])

    read = files.mapInArrow(decode, "doc_id long, first long, n_tokens long, ids_crc32 long, shard int, segment int")
    return (read.join(starts, ["shard", "segment"])
            .select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def encoded_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the corpus as token files in the shared folder and read them back, one row per document."""
    path = run_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(docs.sparkSession.read.parquet(path))
