"""Removal of passages that occur more than once anywhere in a corpus.

A passage is a window of ``width`` consecutive words. Its repeats are found
with a difference cover: residues modulo a period such that any two positions
can be moved on by the same number of words, less than the period, to land on
covered residues both. Short anchor windows are hashed only at the covered
positions, so two equal passages always share an aligned anchor. Anchors that
occur once are dropped; around the others every whole window is compared.

Both comparisons run the same exchange: each task packs its hashes by bucket,
a hash that one task holds many times travels once, and only hashes found
repeated go back to their documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import PLAIN, Words, find_words, text_slices

WIDTH = 35
#: Residues modulo the period whose differences take every value.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)

_PACKED = "bucket int, docs binary, hashes binary, settled boolean"
_FOUND = "bucket int, docs binary, hashes binary"


def _anchor_positions(words: Words, width: int) -> np.ndarray:
    starts = words.window_starts(width - PERIOD + 1)
    covered = np.zeros(PERIOD, dtype=bool)
    covered[list(COVER)] = True
    return starts[covered[(starts - words.bounds[words.text_of(starts)]) % PERIOD]]


def _pack(batch: pa.RecordBatch, buckets: int, hashes_of: Callable) -> Iterator[pa.RecordBatch]:
    """Rows of hashes for each bucket, from the texts of one batch.

    A hash seen once goes with its document. One seen in several places here is
    repeated for certain: it goes to its bucket once, without documents, so that
    partners elsewhere learn of it, and its own documents travel in a settled row,
    which any bucket can send home: the one of its first document spreads these rows.
    """
    keys = batch.column("doc_key").to_numpy(zero_copy_only=False)
    for low, high in text_slices(batch.column("text")):
        hashes, texts = hashes_of(batch.slice(low, high - low))
        if not len(hashes):
            continue
        docs = keys[low:high][texts]
        order = np.argsort(hashes, kind="stable")
        ranked = hashes[order]
        first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        size = np.diff(np.append(np.flatnonzero(first), len(ranked)))
        many = np.repeat(size > 1, size)
        lone = np.sort(order[~many])
        out = {"bucket": [], "docs": [], "hashes": [], "settled": []}

        def add(docs: np.ndarray | None, hashes: np.ndarray, bucket: int, settled: bool) -> None:
            out["bucket"].append(bucket)
            out["docs"].append(None if docs is None else docs.tobytes())
            out["hashes"].append(hashes.tobytes())
            out["settled"].append(settled)

        known = ranked[first][size > 1]
        for group_docs, group in ((docs[lone], hashes[lone]), (None, known)):
            bucket = (group % np.uint64(buckets)).astype(np.int64)
            order_by_bucket = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order_by_bucket], np.arange(buckets + 1))
            for b in np.flatnonzero(edges[1:] > edges[:-1]):
                take = order_by_bucket[edges[b]:edges[b + 1]]
                add(None if group_docs is None else group_docs[take], group[take], int(b), False)
        if len(known):
            here = np.sort(order[many])
            add(docs[here], hashes[here], int(docs[here[0]] % buckets), True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(out["bucket"], pa.int32()), pa.array(out["docs"], pa.binary()),
             pa.array(out["hashes"], pa.binary()), pa.array(out["settled"], pa.bool_())], list(out))


def _homeward(docs: np.ndarray, hashes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """Found hashes with their documents, packed by the bucket of the document."""
    bucket = docs % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(edges[1:] > edges[:-1])
    packs = [order[edges[b]:edges[b + 1]] for b in full]
    yield pa.RecordBatch.from_arrays(
        [pa.array(full, pa.int32()), pa.array([docs[p].tobytes() for p in packs], pa.binary()),
         pa.array([hashes[p].tobytes() for p in packs], pa.binary())], ["bucket", "docs", "hashes"])


def _match(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """From all rows of some buckets: the hashes that occur more than once, on their way to their documents."""
    docs, hashes, known = [], [], []
    for batch in batches:
        for d, h, settled in zip(*(batch.column(c) for c in ("docs", "hashes", "settled"))):
            own = np.frombuffer(h.as_buffer(), dtype=np.uint64)
            if settled.as_py():
                yield from _homeward(np.frombuffer(d.as_buffer(), dtype=np.int64), own, buckets)
            elif d.is_valid:
                docs.append(np.frombuffer(d.as_buffer(), dtype=np.int64))
                hashes.append(own)
            else:
                known.append(own)
    if not hashes:
        return
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    if known:
        repeated |= np.isin(ranked, np.concatenate(known))
    if repeated.any():
        yield from _homeward(docs[order[repeated]], ranked[repeated], buckets)


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of some buckets, with all hashes found for it."""
    docs, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for batch in batches:
        docs += [np.frombuffer(d.as_buffer(), dtype=np.int64) for d in batch.column("docs")]
        hashes += [np.frombuffer(h.as_buffer(), dtype=np.uint64) for h in batch.column("hashes")]
    docs, hashes = np.concatenate(docs), np.concatenate(hashes)
    order = np.argsort(docs, kind="stable")
    docs, hashes = docs[order], hashes[order]
    edges = np.append(np.flatnonzero(np.diff(docs, prepend=docs[:1] - 1)), len(docs))
    for at in range(0, len(edges) - 1, 1000):
        part = edges[at:at + 1001]
        packs = [np.unique(hashes[a:b]).tobytes() for a, b in zip(part[:-1], part[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(docs[part[:-1]], pa.int64()), pa.array(packs, pa.binary())],
                                         ["doc_key", "hashes"])


def _repeated(texts: DataFrame, hashes_of: Callable) -> DataFrame:
    """(doc_key, hashes): for each document with any, the hashes that also occur elsewhere."""
    buckets = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack(batch, buckets, hashes_of)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _match(batches, buckets)

    found = texts.mapInArrow(pack, _PACKED).repartitionById(buckets, F.col("bucket")).mapInArrow(match, _FOUND)
    return found.repartitionById(buckets, F.col("bucket")).mapInArrow(_by_document, "doc_key long, hashes binary")


def _is_found(packs: pa.Array, texts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes are in the pack of their own text."""
    found = np.zeros(len(hashes), dtype=bool)
    edges = np.searchsorted(texts, np.arange(len(packs) + 1))
    for i, own in enumerate(packs):
        if own.is_valid and edges[i] < edges[i + 1]:
            known = np.frombuffer(own.as_buffer(), dtype=np.uint64)
            found[edges[i]:edges[i + 1]] = np.isin(hashes[edges[i]:edges[i + 1]], known)
    return found


def _doc_key(doc_id: str, text: str) -> Column:
    """What a document's found hashes are kept under: its id, or without one a hash of its text."""
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text)).alias("doc_key")


def _keyed(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    """The columns that each step reads. Steps that join the same columns share one shuffle of the texts."""
    return docs.select(_doc_key(doc_id, text), F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = WIDTH) -> DataFrame:
    """(doc_key, found): the hashes of the windows of ``width`` words that start at more than one place in the corpus."""
    if width < PERIOD:
        raise ValueError(f"a passage has at least {PERIOD} words")
    anchor = width - PERIOD + 1
    texts = _keyed(docs, text, doc_id)

    def anchors(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(batch.column("text"), PLAIN)
        at = _anchor_positions(words, width)
        return words.windows(anchor)[at] if len(at) else np.empty(0, np.uint64), words.text_of(at)

    def windows(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = find_words(batch.column("text"), PLAIN)
        starts = words.window_starts(width)
        if not len(starts):
            return np.empty(0, np.uint64), starts
        at = _anchor_positions(words, width)
        known = _is_found(batch.column("found"), words.text_of(at), words.windows(anchor)[at])
        seen = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        seen[at[known] + 1] = 1
        seen = np.cumsum(seen)
        starts = starts[seen[starts + PERIOD] > seen[starts]]
        return words.windows(width, 1)[starts], words.text_of(starts)

    shared = _repeated(texts, anchors).withColumnRenamed("hashes", "found")
    return _repeated(texts.join(shared, "doc_key"), windows).withColumnRenamed("hashes", "found")


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                             width: int = WIDTH) -> DataFrame:
    """Every document with its repeated passages removed: doc_id, n_words, n_removed, kept_text.

    A word goes if any window of ``width`` words around it also starts elsewhere,
    in this document or another; all copies lose it. Kept words are joined by one
    space. Words are runs without ASCII white space. Null and empty texts have no
    words and give an empty text; repeated rows are copies of each other; a null
    id stays null. Each input row gives one row; other columns are not read.
    """
    found = repeated_passages(docs, text, doc_id, width)
    rows = _keyed(docs, text, doc_id)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                words = find_words(part.column("text"), PLAIN)
                removed = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                starts = words.window_starts(width)
                if len(starts):
                    hit = starts[_is_found(part.column("found"), words.text_of(starts), words.windows(width, 1)[starts])]
                    np.add.at(removed, hit, 1)
                    np.add.at(removed, hit + width, -1)
                removed = np.cumsum(removed[:-1]) > 0
                yield _kept(part.column("doc_id"), words, removed)

    return (rows.join(found, "doc_key", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))


def _kept(doc_ids: pa.Array, words: Words, removed: np.ndarray) -> pa.RecordBatch:
    texts, gone = [], np.concatenate([[0], np.cumsum(removed)])
    for a, b, low, high in zip(words.bounds[:-1], words.bounds[1:], words.offsets[:-1], words.offsets[1:]):
        own = b" ".join(words.data[low:high].tobytes().split())
        if gone[b] > gone[a]:
            own = b" ".join([w for w, r in zip(own.split(b" "), removed[a:b].tolist()) if not r])
        texts.append(own)
    kept = pa.array(texts, pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [doc_ids, pa.array(np.diff(words.bounds), pa.int64()),
         pa.array(gone[words.bounds[1:]] - gone[words.bounds[:-1]], pa.int64()), kept],
        ["doc_id", "n_words", "n_removed", "kept_text"])


def passage_dedup_digest(docs: DataFrame) -> DataFrame:
    """One row per document: word counts and the SHA-256 of the text that is left."""
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed",
                                                 F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
