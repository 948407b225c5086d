"""Which tokens of one tokenizer stand for which tokens of another, over a whole corpus.

Both tokenizers read each text whole, with a space before it. A group is the
shortest run of tokens on both sides that covers the same bytes. Where both sides
end a token and a new one that starts with a space follows, the text is cut into
windows; most windows are single words seen before, so their groups are remembered
under their token ids. Everywhere, A is the byte-level tokenizer, B the one with pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.encoding import BYTE_LETTERS, Encoder, KeyTable, Memory, ranges, run_hashes, text_bytes
from vecframe.llm.words import mix, text_slices
from vecframe.runtime import saved

#: Pieces of text and windows that a Python worker remembers.
REMEMBERED = 1 << 19
#: A pair of ids is common from this share of all links on, so there are at most as many common pairs.
COMMON_PAIRS = 1 << 20
#: Bytes of links that a task counts or looks up at once; each link takes 8.
LINK_BYTES = 1 << 22

_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, links binary"


class _Spelling:
    """The bytes that each number stands for."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def text(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


class Aligner:
    """Groups of tokens that cover the same bytes under both tokenizers."""

    def __init__(self, bpe_json: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.encoder = Encoder(bpe_json, plain_specials=True, remembered=REMEMBERED)
        tokens = self.encoder.tokenizer.get_vocab(with_added_tokens=True)
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        spelled = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            spelled[i] = token.translate(letters).encode("latin-1", "replace")
        self.a = _Spelling(spelled)
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        ids = range(self.pieces.get_piece_size())
        pieces = [bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i)
                  else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.b = _Spelling(pieces)
        self.spaced = [np.array([t[:1] == b" " for t in side]) for side in (spelled, pieces)]
        self.n_ids = max(len(spelled), len(pieces))
        self.numbers = _Spelling([b"%d%b" % (i, mark) for mark in (b",", b"|", b";") for i in range(self.n_ids)])
        self.memory = Memory(np.uint8, REMEMBERED)

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """n_a, n_b, n_groups, groups and links of each text; all empty where a side does not give the text back."""
        plain = [t or "" for t in texts.to_pylist()]
        spaced = pa.array([" " + t if t else "" for t in plain], pa.large_string())
        data, offsets = text_bytes(spaced)
        data = data.tobytes()
        a_ids, a_bounds = self.encoder.encode(spaced)
        encoded = self.pieces.encode(plain, num_threads=1)
        b_bounds = np.concatenate([[0], np.cumsum([len(e) for e in encoded])])
        b_ids = np.fromiter(chain.from_iterable(encoded), np.uint32, int(b_bounds[-1]))
        whole = np.diff(offsets) > 0
        for side, ids, bounds in ((self.a, a_ids, a_bounds), (self.b, b_ids, b_bounds)):
            joined = side.text(ids).tobytes()
            if joined != data:
                ends = np.concatenate([[0], np.cumsum(side.sizes[ids])])[bounds].tolist()
                same = [joined[p:q] == data[r:s] for p, q, r, s in zip(ends, ends[1:], offsets.tolist(), offsets[1:].tolist())]
                whole &= np.array(same, dtype=bool)
        n_a, n_b = np.diff(a_bounds) * whole, np.diff(b_bounds) * whole
        a_ids, b_ids = a_ids[np.repeat(whole, np.diff(a_bounds))], b_ids[np.repeat(whole, np.diff(b_bounds))]
        text_ends = np.cumsum(np.diff(offsets) * whole)
        groups, links, n_groups = self._grouped(a_ids, b_ids, text_ends)
        return pa.RecordBatch.from_arrays(
            [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(groups, pa.string()), pa.array(links, pa.binary())],
            ["n_a", "n_b", "n_groups", "groups", "links"])

    def _shared(self, a_ids: np.ndarray, b_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How many bytes, tokens of A and tokens of B lie before each place where both sides end a token."""
        a_ends, b_ends = np.cumsum(self.a.sizes[a_ids]), np.cumsum(self.b.sizes[b_ids])
        in_a, in_b = np.zeros((2, int(a_ends[-1]) + 1 if len(a_ends) else 1), dtype=bool)
        in_a[a_ends], in_b[b_ends] = True, True
        a_shared, b_shared = np.flatnonzero(in_b[a_ends]) + 1, np.flatnonzero(in_a[b_ends]) + 1
        return a_ends[a_shared - 1], a_shared, b_shared

    def _spelled(self, a_ids: np.ndarray, b_ids: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The groups of new windows as text, each group with a semicolon after it, and the length of each window's text."""
        _, a_shared, b_shared = self._shared(a_ids, b_ids)
        a_counts, b_counts = np.diff(a_shared, prepend=0), np.diff(b_shared, prepend=0)
        number = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        # A's tokens of a group come after B's of the groups before, B's after A's of the same group
        number[np.arange(len(a_ids)) + np.repeat(b_shared - b_counts, a_counts)] = a_ids
        number[np.arange(len(b_ids)) + np.repeat(a_shared, b_counts)] = b_ids
        number[a_shared + b_shared - b_counts - 1] += self.n_ids
        number[a_shared + b_shared - 1] += 2 * self.n_ids
        ends = np.cumsum(self.numbers.sizes[number])
        return self.numbers.text(number), np.diff(ends[np.cumsum(a_sizes + b_sizes) - 1], prepend=0)

    def _grouped(self, a_ids: np.ndarray, b_ids: np.ndarray, text_ends: np.ndarray) -> tuple[list[str], list[bytes], np.ndarray]:
        """Groups and links of each text, and their number, from ids that cover the same bytes."""
        if not len(a_ids):
            return [""] * len(text_ends), [b""] * len(text_ends), np.zeros(len(text_ends), np.int64)
        shared, a_shared, b_shared = self._shared(a_ids, b_ids)
        # an anchor: both sides go on with a token that starts with a space, as the next text does, or end
        anchor = np.append(self.spaced[0][a_ids], True)[a_shared] & np.append(self.spaced[1][b_ids], True)[b_shared]
        runs = []
        for ids, ends in ((a_ids, a_shared[anchor]), (b_ids, b_shared[anchor])):
            sizes = np.diff(ends, prepend=0)
            runs.append((ids, ends - sizes, sizes, run_hashes(mix(ids.astype(np.uint64) + np.uint64(1)), ends - sizes, sizes)))
        keys = mix(runs[0][3] + mix(runs[1][3]))
        place = self.memory.find(keys)
        new = np.flatnonzero(place < 0)
        if len(new):
            distinct, first = np.unique(keys[new], return_index=True)
            own = new[first]
            tokens = [ids[ranges(starts[own], sizes[own])] for ids, starts, sizes, _ in runs]
            self.memory.add(distinct, *self._spelled(*tokens, runs[0][2][own], runs[1][2][own]))
            place[new] = self.memory.find(keys[new])
        spelled, ends = self.memory.read(place)
        spelled = spelled.tobytes()
        cuts = [0, *ends[np.searchsorted(shared[anchor], text_ends, side="right")].tolist()]
        links = np.stack([a_ids[a_shared - 1], b_ids[b_shared - 1]], axis=1).tobytes()
        last = [0, *np.searchsorted(shared, text_ends, side="right").tolist()]
        return ([spelled[p:q - 1].decode() if q > p else "" for p, q in zip(cuts, cuts[1:])],
                [links[8 * p:8 * q] for p, q in zip(last, last[1:])], np.diff(last))


@lru_cache(maxsize=1)
def _aligner(bpe_json: str, piece_model: bytes) -> Aligner:
    return Aligner(bpe_json, piece_model)


def align_tokens(docs: DataFrame, bpe_file: str, piece_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: doc_id, n_a, n_b, n_groups, groups and links.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: ids of A and B in order, one group after
    another. ``links`` holds the last ids of each group, A then B, as 32-bit integers.
    Special tokens' strings are plain text. Null and empty texts, and texts that the
    tokens of either side do not give back byte for byte, have no tokens. Every row
    gives a row, repeated and null ids included; other columns are not read.
    """
    sc = docs.sparkSession.sparkContext
    with open(bpe_file, encoding="utf-8") as bpe, open(piece_file, "rb") as pieces:
        models = sc.broadcast((bpe.read(), pieces.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                found = aligner.align(batch.column("text").slice(low, high - low))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(low, high - low), *found.columns],
                                                 ["doc_id", *found.schema.names])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(aligned, _ALIGNED)


def _pairs(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All linked pairs as 64-bit integers, A's id above B's, and the bounds of each document's."""
    data, offsets = text_bytes(links)
    ids = data.view(np.uint32).astype(np.int64)
    return (ids[::2] << 32) | ids[1::2], offsets // 8


def _link_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``LINK_BYTES`` of links."""
    for batch in batches:
        for low, high in text_slices(batch.column("links"), LINK_BYTES):
            yield batch.slice(low, high - low)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _link_slices(batches):
        pairs, n = np.unique(_pairs(batch.column("links"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold each pair of ids, and whether its B id has no more frequent pair."""
    counts = saved(aligned.select("links").mapInArrow(_counted, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")),
                   "link-counts")
    b = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(b.alias("b")).agg(F.max("n").alias("most"))
    return counts.join(most, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def alignment_report(docs: DataFrame, bpe_file: str, piece_file: str) -> DataFrame:
    """Per document: n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    count_sum adds up how often each link's pair of ids is linked in the corpus, n_best
    counts the links that no other A id beats for their B id. Documents without
    tokens have zeros and an empty groups_sha256. Rows are handled as in ``align_tokens``.
    """
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = saved(align_tokens(docs, bpe_file, piece_file).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"),
        "aligned-tokens")
    counts = saved(link_counts(aligned), "ranked-links")
    least = F.lit((counts.agg(F.sum("n")).first()[0] or 0) / COMMON_PAIRS)
    # at most COMMON_PAIRS rows
    common = docs.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in counts.where(F.col("n") >= least).toArrow().columns])

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = common.value
        table = KeyTable()
        table.add(mix(pairs.view(np.uint64)))
        n, best = np.append(n, 0), np.append(best, False)
        for batch in _link_slices(batches):
            found, bounds = _pairs(batch.column("links"))
            place = table.find(mix(found.view(np.uint64)))
            sums = [np.concatenate([[0], np.cumsum(x[place])]) for x in (n, best.astype(np.int64))]
            rare = np.flatnonzero(place < 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(np.diff(s[bounds])) for s in sums),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds).astype(np.int32)), pa.array(found[rare]))],
                ["row", "count_sum", "n_best", "rare"])

    known = saved(aligned.select("row", "links").mapInArrow(looked_up, "row long, count_sum long, n_best long, rare array<long>"),
                  "common-links")
    rare = (known.select("row", F.explode("rare").alias("pair")).join(counts.where(F.col("n") < least), "pair")
            .select("row", F.col("n").alias("count_sum"), F.col("best").cast("long").alias("n_best")))
    sums = (known.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                                            "n_best", "count_sum", "groups_sha256")
