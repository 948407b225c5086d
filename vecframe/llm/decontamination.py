"""Benchmark passages inside training documents, by a prefix-filtered containment join.

A benchmark item is cut into windows of ten words (a shorter item is one
window). Words are ordered by how rare they are in the corpus; a document can
only contain a window if it contains the window's rarest word, so that word is
all that is joined. Each meeting fixes where the window would start; it must
fit between the document's first and last word, and then every word of the
window is compared in place.

The benchmark is a stated query set: it is read in blocks of bounded size, each
sent to all tasks in turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import ALNUM, Words, find_words, text_slices
from vecframe.runtime import saved

WINDOW = 10
#: Bytes of benchmark text in one block.
BLOCK_BYTES = 16 << 20
#: Stands for an item without an id.
_NAMELESS = np.iinfo(np.int64).min


@dataclass
class WindowIndex:
    """Windows of one block of items, in the order of their rarest word.

    Window w covers ``words[first[w]:first[w] + length[w]]``; ``anchor[w]`` is its
    rarest word, ``place[w]`` words from its start, and ``item[w]`` its item.
    """

    words: np.ndarray
    first: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    place: np.ndarray
    item: np.ndarray
    maybe: np.ndarray

    @staticmethod
    def build(found: Words, items: np.ndarray, counts: dict[int, int]) -> WindowIndex:
        """``counts``: how often each benchmark word occurs in the corpus."""
        first, length, item = [], [], []
        for i, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
            n = min(WINDOW, b - a)
            starts = range(a, b - n + 1) if n else ()
            first += starts
            length += [n] * len(starts)
            item += [items[i]] * len(starts)
        common = np.array([counts.get(h, 0) for h in found.hashes.view(np.int64).tolist()], dtype=np.int64)
        place = np.array([int(np.argmin(common[f:f + n])) for f, n in zip(first, length)], dtype=np.int64)
        first, length = np.array(first, dtype=np.int64), np.array(length, dtype=np.int64)
        anchor = found.hashes[first + place]
        order = np.argsort(anchor, kind="stable")
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[(anchor >> np.uint64(44)).astype(np.int64)] = True
        return WindowIndex(found.hashes, first[order], length[order], anchor[order], place[order],
                           np.array(item, dtype=np.int64)[order], maybe)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(start, window) of every window inside one of the texts."""
        at = np.flatnonzero(self.maybe[(words.hashes >> np.uint64(44)).astype(np.int64)])
        low = np.searchsorted(self.anchor, words.hashes[at], side="left")
        count = np.searchsorted(self.anchor, words.hashes[at], side="right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        window = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        text = np.repeat(words.text_of(at), count)
        start = np.repeat(at, count) - self.place[window]
        fits = (start >= words.bounds[text]) & (start + self.length[window] <= words.bounds[text + 1])
        start, window = start[fits], window[fits]
        for step in range(WINDOW):
            within = np.minimum(step, self.length[window] - 1)
            same = words.hashes[start + within] == self.words[self.first[window] + within]
            start, window = start[same], window[same]
        return start, window


def _corpus_counts(docs: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """Occurrences in all documents of each wanted word."""
    wanted = np.unique(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), dtype=np.int64)
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                hashes = find_words(batch.column("text").slice(low, high - low), ALNUM).hashes
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                total += np.bincount(at[wanted[at] == hashes], minlength=len(wanted))
        seen = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(wanted[seen].view(np.int64)), pa.array(total[seen])], ["word", "n"])

    if not len(wanted):
        return {}
    counted = docs.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word: r.n for r in counted.collect()}


def _blocks(docs: DataFrame, benchmark: DataFrame) -> Iterator[WindowIndex]:
    """The benchmark's windows, in blocks of bounded size; at least one."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + total // BLOCK_BYTES
    for b in range(n_blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == b).distinct().collect()
        found = find_words(pa.array([r.text for r in rows], pa.string()), ALNUM)
        yield WindowIndex.build(found, np.array([_NAMELESS if r.item_id is None else r.item_id for r in rows], dtype=np.int64), _corpus_counts(docs, found.hashes))


def _hits(batch: pa.RecordBatch, index: WindowIndex, place: int) -> Iterator[pa.RecordBatch]:
    """The batch with the hit windows of this block added to those of earlier ones; texts are field ``place`` of the rows."""
    texts = pc.struct_field(batch.column("row"), [place])
    for low, high in text_slices(texts):
        part = batch.slice(low, high - low)
        words = find_words(texts.slice(low, high - low), ALNUM)
        start, window = index.find(words)
        text = words.text_of(start)
        order = np.argsort(text, kind="stable")
        edges = np.searchsorted(text[order], np.arange(len(part) + 1))
        spans = np.stack([start - words.bounds[text], index.length[window], index.item[window]], axis=1)[order]
        new = [spans[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])]
        old = part.column("spans").to_pylist()
        columns = {name: part.column(name) for name in part.schema.names}
        columns["spans"] = pa.array([(o or b"") + n for o, n in zip(old, new)], pa.binary())
        columns["n_words"] = pa.array(np.diff(words.bounds), pa.int64())
        yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                    item_text: str = "text") -> DataFrame:
    """(row, n_words, spans): every document as a struct, with the benchmark windows it contains.

    ``spans`` packs three 64-bit integers for each: first word, number of words, item.
    """
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    items = items.where("text is not null")
    texts = docs.select(F.col(text).alias("text"))
    place = docs.columns.index(text)
    rows = docs.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"),
                       F.lit(None).cast("binary").alias("spans"))
    for n, index in enumerate(_blocks(texts, items)):
        if n:
            rows = saved(rows, "benchmark-spans")
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _hits(batch, shared.value, place)

        rows = rows.mapInArrow(find, rows.schema)
    return rows


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every document.

    A word is hit if it lies in an occurrence of any item's window. Words are runs
    of ASCII letters and digits and non-ASCII characters, A-Z folded. A null or
    wordless text has no hits. Items without words match nothing, those without an
    id are not counted or listed, and repeated items count once. Each input row gives one row.
    """
    ids = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = benchmark_spans(ids, benchmark).select("row.doc_id", "n_words", "spans")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_hit, n_items, items = [], [], []
            for packed, n in zip(batch.column("spans").to_pylist(), batch.column("n_words").to_pylist()):
                first, length, item = np.frombuffer(packed, np.int64).reshape(-1, 3).T
                change = np.zeros(n + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + length, -1)
                n_hit.append(int((np.cumsum(change) > 0).sum()))
                own = sorted(map(str, np.unique(item[item != _NAMELESS]).tolist()))
                n_items.append(len(own))
                items.append(hashlib.sha256(",".join(own).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(n_hit, pa.int64()), pa.array(n_items, pa.int64()),
                 pa.array(items, pa.string()), pc.greater(pa.array(n_hit, pa.int64()), 0)],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return spans.mapInArrow(digest, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                                    "contaminated boolean")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark window, all columns kept."""
    return benchmark_spans(docs, benchmark, text).where(F.octet_length("spans") == 0).select("row.*")
