"""The trie of conversation prefixes: which conversations begin alike, for how long, and what sharing them saves.

Every sequence of first turns is a node, named by a 128-bit digest chained turn by
turn. Sums over subtrees are taken in flat NumPy arrays: a minimal perfect hash
gives each node of a shard its slot, checked against the whole digest, and values
move to the parents' slots from the deepest turn up.

Shards are whole subtrees. With R turns in all, a node is busy when more than
sqrt(R) conversations pass it, so there are at most sqrt(R) busy nodes, and each
subtree below them has at most sqrt(R) conversations. The subtrees are summed first,
in parallel, and then the busy nodes above them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecframe.llm.words import mix, text_slices
from vecframe.runtime import saved

#: Nodes of one shard on average.
SHARD = 1 << 18
#: Conversation ids that are joined to one piece of text at a time.
_JOINED = 1 << 13
_ROOT = b"\0" * 16

_ENTRY = "conv_id long, depth long, high long, low long, parent_high long, parent_low long, n_chars long, ends boolean"
_NODE = ("high long, low long, parent_high long, parent_low long, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long")


class Slots:
    """A minimal perfect hash of distinct 128-bit keys: each has its own slot from 0 to their number less one.

    On each level, keys that land alone on a position take it, the others go on
    to the next level. Keys that are not in the table are recognised by their digest.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = keys, 0
        while len(left):
            place = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slots = np.full(2 * len(left), -1, dtype=np.int64)
            slots[alone] = taken + np.arange(alone.sum())
            taken += int(alone.sum())
            self.levels.append(slots)
            left = left[~alone[place]]
        self.keys = np.zeros_like(keys)
        self.keys[self._slot(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] ^ mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        slot = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, slots in enumerate(self.levels):
            slot[left] = slots[self._place(keys[left], level, len(slots))]
            left = left[slot[left] < 0]
        return slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys that are not in the table."""
        slot = self._slot(keys)
        known = slot >= 0
        known[known] = (self.keys[slot[known]] == keys[known]).all(axis=1)
        return np.where(known, slot, -1)


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each turn as an entry of its conversation's path, from turns in order of conversation."""
    conv, digest, depth = None, _ROOT, 0
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            depths, digests, parents = [], [], []
            for c, role, text in zip(*(part.column(i).to_pylist() for i in ("conv_id", "role", "text"))):
                if c != conv:
                    conv, digest, depth = c, _ROOT, 0
                role, text = role.encode(), text.encode()
                parents.append(digest)
                digest = blake2b(b"%b%d %b%b" % (digest, len(role), role, text), digest_size=16).digest()
                digests.append(digest)
                depth += 1
                depths.append(depth)
            own, above = (np.frombuffer(b"".join(x), np.int64).reshape(-1, 2) for x in (digests, parents))
            yield pa.RecordBatch.from_arrays(
                [part.column("conv_id"), pa.array(depths, pa.int64()), *map(pa.array, (own[:, 0], own[:, 1], above[:, 0], above[:, 1])),
                 part.column("n_chars"), part.column("ends")],
                ["conv_id", "depth", "high", "low", "parent_high", "parent_low", "n_chars", "ends"])


def _entries(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each turn of each conversation, and one at depth 0 for each conversation."""
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.select("conv_id", "role", "text", F.length("text").cast("long").alias("n_chars"),
                        F.lead("conv_id").over(in_order).isNull().alias("ends"))
    chained = saved(rows.mapInArrow(_chained, _ENTRY), "turn-digests")
    started = chained.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        started = started.unionByName(ids.join(started, "conv_id", "left_anti").select("conv_id", F.lit(True).alias("ends")))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    return chained.unionByName(started.select(
        "conv_id", zero.alias("depth"), zero.alias("high"), zero.alias("low"), none.alias("parent_high"), none.alias("parent_low"),
        zero.alias("n_chars"), "ends"))


def _keys(table: pa.Table, high: str, low: str) -> np.ndarray:
    return np.stack([table.column(c).fill_null(-1).to_numpy().astype(np.int64).view(np.uint64) for c in (high, low)], axis=1)


def _summed(table: pa.Table) -> pa.Table:
    """Nodes of whole subtrees with the sums over everything below each."""
    own = _keys(table, "high", "low")
    slots = Slots(own)
    slot, parent_slot = slots.find(own), slots.find(_keys(table, "parent_high", "parent_low"))
    columns = ("depth", "conv_id", "n_convs", "n_chars", "n_children", "n_leaves", "saved_tokens")
    depth, conv, convs, chars, children, leaves, saving = flat = np.zeros((len(columns), len(own)), dtype=np.int64)
    for array, name in zip(flat, columns):
        array[slot] = table.column(name).to_numpy()
    parent = np.empty(len(own), dtype=np.int64)
    parent[slot] = parent_slot
    inside = parent >= 0
    np.add.at(children, parent[inside], 1)
    leaves[children == 0] = 1
    saving += (convs - 1) * chars
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[inside[level]]
        np.add.at(leaves, parent[level], leaves[level])
        np.add.at(saving, parent[level], saving[level])
    above = table.column("parent_conv_id")
    known = parent_slot >= 0
    above = pa.array(np.where(known, conv[parent_slot], above.fill_null(0).to_numpy()), mask=~known & above.is_null().to_numpy())
    return pa.table({**{c: table.column(c) for c in ("high", "low", "parent_high", "parent_low", "conv_id", "depth")},
                     "parent_conv_id": above, "n_convs": table.column("n_convs"), "n_children": children[slot],
                     "n_leaves": leaves[slot], "saved_tokens": saving[slot]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of (conv_id, turn, role, text), and which conversation ends at which node.

    Nodes, one for each distinct sequence of first turns and one for the empty
    sequence: high, low (the digest), parent_high, parent_low, conv_id (smallest of
    the conversations that begin so), depth, parent_conv_id, n_convs, n_children,
    n_leaves, and saved_tokens: characters of turns that need not be read again, over
    the whole subtree. Ends: high, low, conv_id.

    Turns without a number come first, those with equal numbers go by role and text,
    repeated rows are turns of their own, and a null role or text is empty. Rows
    without a conv_id belong to no conversation. ``conversations`` may name further
    conv_ids; those without turns end at the root. No conversations give no nodes.
    Other columns are not read. The turns of one conversation are read by one task,
    in batches.
    """
    entries = saved(_entries(turns, conversations), "path-entries")
    nodes = saved(entries.groupBy("high", "low").agg(
        F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("conv_id", "depth", "parent_high", "parent_low", "n_chars"))),
        "trie-nodes")
    n_entries, n_nodes = entries.count(), nodes.count()
    busy = (F.col("depth") == 0) | (F.col("n_convs") > isqrt(n_entries))
    # at most sqrt(n_entries) nodes
    above = F.broadcast(nodes.where(busy).select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"),
                                                 F.col("conv_id").alias("parent_conv_id")))
    below = nodes.where(~busy)
    tops = below.join(above, ["parent_high", "parent_low"], "left_semi").select(
        F.col("high").alias("top_high"), F.col("low").alias("top_low"))
    # each conversation passes one top at most, and its smallest member leads there from every node below
    passed = (entries.join(tops, (F.col("high") == F.col("top_high")) & (F.col("low") == F.col("top_low")))
              .select("conv_id", "top_high", "top_low"))
    shard = F.pmod(F.xxhash64("top_high", "top_low"), F.lit(-(-n_nodes // SHARD) or 1))
    zeros = [F.lit(0).cast("long").alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]
    below = (below.join(passed, "conv_id").join(above, ["parent_high", "parent_low"], "left")
             .select("*", *zeros, shard.alias("shard")))
    below = saved(below.groupBy("shard").applyInArrow(_summed, _NODE), "subtrees")

    held = (below.join(above, ["parent_high", "parent_low"], "left_semi").groupBy("parent_high", "parent_low")
            .agg(F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
            .withColumnsRenamed({"parent_high": "high", "parent_low": "low"}))
    upper = (nodes.where(busy).join(held, ["high", "low"], "left").na.fill(0, ["n_children", "n_leaves", "saved_tokens"])
             .select("*", F.lit(None).cast("long").alias("parent_conv_id"), F.lit(0).alias("shard")))
    upper = upper.groupBy("shard").applyInArrow(_summed, _NODE)
    return below.unionByName(upper), entries.where("ends").select("high", "low", "conv_id")


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of the same node that follow each other, as comma-joined text."""
    for batch in batches:
        high, low, conv = (batch.column(c).to_numpy() for c in ("high", "low", "conv_id"))
        new = np.ones(len(high), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        starts = np.flatnonzero(new | (np.arange(len(high)) % _JOINED == 0))
        ids = conv.tolist()
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)])]
        yield pa.RecordBatch.from_arrays([*(pa.array(x[starts]) for x in (high, low, conv)), pa.array(texts, pa.string())],
                                         ["high", "low", "conv_id", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each node, joined by commas, from rows in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for high, low, ids in zip(*(batch.column(c).to_pylist() for c in ("high", "low", "ids"))):
            if node == (high, low):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (high, low), sha256()
            digest.update(ids.encode())
        if done:
            yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    high, low, digest = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(digest, pa.string())],
                                      ["high", "low", "ends_sha256"])


def trie_digest(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie without their digests, and the SHA-256 of the ids of the conversations that end at each.

    Ids are in ascending order, joined by commas; rows and gaps are handled as in ``prefix_trie``.
    """
    nodes, ends = prefix_trie(turns, conversations)
    texts = (ends.repartitionByRange("high", "low", "conv_id").sortWithinPartitions("high", "low", "conv_id")
             .mapInArrow(_joined_ids, "high long, low long, conv_id long, ids string"))
    digests = (texts.repartition("high", "low").sortWithinPartitions("high", "low", "conv_id")
               .mapInArrow(_hashed, "high long, low long, ends_sha256 string"))
    return nodes.join(digests, ["high", "low"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
