"""Groups of near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

Two permutations make the whole signature: one scrambles the shingles, the
other is shifted by one place for each further coordinate. Coordinates are cut
into bands; sets that agree on a band meet in a bucket. With 32 bands of 4,
a pair at similarity 0.75 misses every band with odds of 5 in a million.

Inside a bucket not all pairs are formed. Texts with equal sets count as one from
the start. Then every member is compared with its bucket's hub, the set that shares
most buckets, and links are merged into components, which settles groups of
copies. Where a bucket still holds several components, its members meet in blocks of
bounded size; a task compares a block's whole sets at once and returns only the
links that join components. So every two sets of a bucket end up compared or connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import FOLDED, Words, find_words, mix, text_slices
from vecframe.operators.components import connected_components
from vecframe.runtime import saved

SHINGLE = 5
BANDS, ROWS = 32, 4
#: Similarity from which documents are linked, in percent.
SIMILAR = 75
#: Agreeing sketch bytes below which a pair is not confirmed; a pair at 75% has fewer with odds under 1e-10.
MIN_AGREEING = BANDS * ROWS // 2
#: Members of a bucket in one part; two parts meet in a block.
BLOCK = 512
#: Bytes of text in one part, unless one text is longer.
BLOCK_BYTES = 8 << 20


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, text after text, and their bounds; short texts have one shingle."""
    found, sizes = [], []
    n_words = np.diff(words.bounds)
    runs = {k: words.windows(k) for k in range(1, SHINGLE + 1) if k == SHINGLE or (n_words == k).any()}
    for first, n in zip(words.bounds[:-1].tolist(), n_words.tolist()):
        own = runs[min(n, SHINGLE)][first:first + max(1, n - SHINGLE + 1)] if n else np.empty(0, np.uint64)
        own = np.unique(own)
        found.append(own)
        sizes.append(len(own))
    return np.concatenate(found), np.concatenate([[0], np.cumsum(sizes)])


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def _signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of minima per non-empty set: coordinate k uses the second permutation shifted by k places."""
    scrambled = _permuted((shingles >> np.uint64(32)).astype(np.uint32) ^ np.uint32(0x5BD1E995))
    out = np.empty((len(bounds) - 1, BANDS * ROWS), dtype=np.uint32)
    for k in range(BANDS * ROWS):
        out[:, k] = np.minimum.reduceat(_permuted(scrambled + np.uint32(k)), bounds[:-1])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            shingles, bounds = _shingles(find_words(part.column("text"), FOLDED))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            set_id = np.zeros(len(part), dtype=np.int64)
            keys = np.empty((0, BANDS), dtype=np.int64)
            sketch = np.empty((0, BANDS * ROWS), dtype=np.uint8)
            if len(full):
                starts = np.append(bounds[:-1][full], len(shingles))
                set_id[full] = mix(np.add.reduceat(mix(shingles), starts[:-1]) + sizes[full].astype(np.uint64)).view(np.int64)
                signature = _signatures(shingles, starts)
                sketch = (signature & np.uint32(255)).astype(np.uint8)
                key = np.arange(BANDS, dtype=np.uint64)[None, :]
                for r in range(ROWS):
                    key = mix(key ^ signature[:, r::ROWS].astype(np.uint64))
                keys = key.view(np.int64)
            at = np.zeros(len(part), dtype=np.int64)
            at[full] = 1
            bands = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(at * BANDS)]), pa.int32()),
                                             pa.array(keys.ravel(), pa.int64()))
            sketches = np.full(len(part), None, dtype=object)
            sketches[full] = [row.tobytes() for row in sketch]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(set_id, mask=sizes == 0), pa.array(sizes, pa.int64()),
                 pc.binary_length(part.column("text")).cast(pa.int64()), bands, pa.array(sketches, pa.binary())],
                ["doc_id", "text_key", "set_id", "n_shingles", "n_bytes", "bands", "sketch"])


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sketches agree often enough to be worth a comparison of the texts."""
    for batch in batches:
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), BANDS * ROWS)
                       for c in ("sketch_a", "sketch_b"))
        yield batch.select(["a", "b"]).filter(pa.array((left == right).sum(axis=1) >= MIN_AGREEING))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose whole shingle sets are similar enough."""
    for batch in batches:
        for low, high in text_slices(batch.column("text_a")):
            part = batch.slice(low, high - low)
            left, right = (_shingles(find_words(part.column(c), FOLDED)) for c in ("text_a", "text_b"))
            linked = []
            for i in range(len(part)):
                a, b = (s[e[i]:e[i + 1]] for s, e in (left, right))
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= SIMILAR * (len(a) + len(b) - both))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _set_texts(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, text) for each wanted set, from one of the documents that have it."""
    keys = sets.join(wanted, "set_id", "left_semi").select("text_key")
    texts = docs.join(keys, "text_key", "left_semi").select("text")
    return texts.mapInArrow(_named, "set_id long, text string").dropDuplicates(["set_id"])


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            part = batch.slice(low, high - low)
            shingles, bounds = _shingles(find_words(part.column("text"), FOLDED))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            if len(full):
                sums = np.add.reduceat(mix(shingles), bounds[:-1][full]) + sizes[full].astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(mix(sums).view(np.int64)),
                                                  part.column("text").take(pa.array(full))], ["set_id", "text"])


def _confirmed(docs: DataFrame, pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar, by size, then sketch, then whole text."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("sketch").alias(f"sketch_{side}"),
                                       F.col("n_shingles").alias(f"n_{side}")), side)
    close = pairs.where(100 * F.least("n_a", "n_b") >= SIMILAR * F.greatest("n_a", "n_b"))
    close = saved(close.select("a", "b", "sketch_a", "sketch_b").mapInArrow(_agreeing, "a long, b long"), "close-pairs")
    texts = saved(_set_texts(docs, sets, close.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()), "pair-texts")
    for side in ("a", "b"):
        close = close.join(texts.select(F.col("set_id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return close.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _blocks(members: DataFrame) -> DataFrame:
    """Members of each bucket in blocks: a large bucket is split into parts, and each two parts meet in one block.

    Adds ``block``, which holds at most about twice BLOCK members and BLOCK_BYTES of text
    (n_bytes), and ``side``: members of side 0 are compared with those of side 1, or with
    each other if all are on side 0.
    """
    parts = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_bytes") / BLOCK_BYTES))
    sizes = members.groupBy("bucket").agg(F.least(parts, F.count("*")).alias("parts"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    placed = members.join(sizes, "bucket").withColumn("part", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    block = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    return placed.withColumn("block", block).withColumn("side", (F.col("part") > F.col("other")).cast("int")).drop(
        "parts", "part", "other")


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one block at a time, from batches sorted by block."""
    open_rows: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
        for low, high in zip(edges[:-1], edges[1:]):
            if open_rows and high > low and open_rows[-1].column("block")[0].as_py() != block[low]:
                yield pa.concat_batches(open_rows)
                open_rows = []
            if high > low:
                open_rows.append(batch.slice(low, high - low))
    if open_rows:
        yield pa.concat_batches(open_rows)


def _sides(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    side = block.column("side").to_numpy(zero_copy_only=False)
    every = np.arange(len(side))
    return (every[side == 0], every[side == 1]) if side.any() and not side.all() else (every, every)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members with a partner in another component whose size and sketch are close enough."""
    for block in _by_block(batches):
        component, size = (block.column(c).to_numpy(zero_copy_only=False) for c in ("component", "n_shingles"))
        sketch = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint8).reshape(len(block), BANDS * ROWS)
        wanted = np.zeros(len(block), dtype=bool)
        left, right = _sides(block)
        for i in left.tolist():
            near = right[(component[right] != component[i]) & (100 * np.minimum(size[right], size[i])
                                                              >= SIMILAR * np.maximum(size[right], size[i]))]
            near = near[(sketch[near] == sketch[i]).sum(axis=1) >= MIN_AGREEING]
            wanted[near] = True
            wanted[i] |= len(near) > 0
        yield block.select(["bucket", "set_id"]).filter(pa.array(wanted))


def _common(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many shingles each two sets share."""
    n = len(bounds) - 1
    _, column, count = np.unique(shingles, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), np.diff(bounds))
    shared = count[column] > 1
    place = np.cumsum(count > 1) - 1
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), dtype=np.float32)
    for first in range(0, int((count > 1).sum()), 4096):
        low, high = np.searchsorted(column, (first, first + 4096))
        present = np.zeros((n, 4096), dtype=np.float32)
        present[row[low:high], column[low:high] - first] = 1
        common += present @ present.T
    return common


def _links_in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Enough confirmed links to join all members of a block that are linked across components."""
    for block in _by_block(batches):
        shingles, bounds = _shingles(find_words(block.column("text"), FOLDED))
        size, common = np.diff(bounds), _common(shingles, bounds)
        near = 100 * common >= SIMILAR * (size[:, None] + size[None, :] - common)
        component = block.column("component").to_numpy(zero_copy_only=False)
        ids = block.column("set_id").to_numpy(zero_copy_only=False)
        left, right = _sides(block)
        group, links = component.copy(), []
        for i in left.tolist():
            for j in right[near[i, right] & (group[right] != group[i])].tolist():
                if group[i] != group[j]:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _in_blocks(members: DataFrame) -> DataFrame:
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return members.repartition(tasks, "block").sortWithinPartitions("block")


def _linked_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that are linked with any other."""
    members = sets.select(F.explode("bands").alias("bucket"), "set_id")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, "bucket"), "buckets")
    central = members.groupBy("set_id").agg(F.sum("n").alias("weight"))
    hubs = members.join(central, "set_id").groupBy("bucket").agg(F.max_by("set_id", F.struct("weight", "set_id")).alias("hub"))
    others = saved(members.join(hubs, "bucket").where("set_id <> hub").select("bucket", "set_id", "hub"), "bucket-members")

    pairs = others.select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    links = saved(_confirmed(docs, pairs, sets), "hub-links")
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    others = (others.select("bucket", "set_id").join(groups, "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    unsettled = (others.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                              F.count("*").alias("n"), F.expr("bit_xor(xxhash64(set_id))").alias("held"))
                 .where("low < high").dropDuplicates(["held", "n"]).select("bucket"))
    others = saved(others.join(unsettled, "bucket").join(sets.select("set_id", "n_shingles", "n_bytes", "sketch"), "set_id"), "unsettled")
    sketches = _blocks(others.withColumn("n_bytes", F.lit(0)))
    close = _in_blocks(sketches).select("block", "side", "bucket", "set_id", "component", "n_shingles", "sketch")
    close = saved(close.mapInArrow(_promising, "bucket long, set_id long").distinct(), "close-members")
    close = close.join(others.select("bucket", "set_id", "component", "n_bytes"), ["bucket", "set_id"])
    texts = _set_texts(docs, sets, close.select("set_id").distinct())
    close = _in_blocks(_blocks(close).join(texts, "set_id")).select("block", "side", "set_id", "component", "text")
    more = saved(close.mapInArrow(_links_in_blocks, "a long, b long"), "block-links")
    return connected_components(links.unionByName(more), "a", "b")


def _grouped_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, n_shingles, component) for each row of (doc_id, text, text_key); blank texts have no component."""
    described = saved(docs.mapInArrow(
        _describe, "doc_id long, text_key long, set_id long, n_shingles long, n_bytes long, bands array<long>, sketch binary"), "shingle-sets")
    sets = described.where("set_id is not null").dropDuplicates(["set_id"])
    sets = saved(sets, "distinct-sets")
    groups = _linked_sets(docs, sets).withColumnRenamed("node", "set_id")
    return (described.select("doc_id", "text_key", "n_shingles", "set_id").join(groups, "set_id", "left")
            .select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_id").alias("component")))


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of near-duplicates that each document belongs to.

    A document's set holds its distinct 5-word shingles (words are runs without
    ASCII white space, A-Z folded); with fewer words, all of them form one
    shingle. Documents are linked when the sets' intersection has at least 75% of
    the union's size; component_id is the smallest id reachable over links, and the
    document that has it is kept. Null, empty and blank texts have no shingles, are
    linked with nothing and are kept. Repeated rows are copies of each other; a null
    id never leads a group that has another id. Each input row gives one row.
    """
    rows = _grouped_rows(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                                     F.xxhash64(text).alias("text_key")))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    component = F.coalesce("least", "doc_id")
    return (rows.join(least, "component", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents with one row of each group of near-duplicates, all columns kept.

    The row with the smallest id stays, one without an id only where no other has
    one. Texts that are linked with nothing stay whatever their id, null and
    repeated ids included, and so does every row with a null, empty or blank text.
    """
    keys = (F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"))
    grouped = _grouped_rows(docs.select(keys[0], F.col(text).alias("text"), keys[1])).where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    kept = grouped.groupBy("component").agg(first).select(F.col("first.doc_id").alias("kept_id"),
                                                          F.col("first.text_key").alias("kept_key"))
    blank = ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(*keys, blank.alias("blank"), F.struct("*").alias("row"))
    one_each = (rows.where("not blank").join(kept, F.expr("text_key = kept_key and doc_id <=> kept_id"), "left_semi")
                .dropDuplicates(["doc_id", "text_key"]))
    return one_each.unionByName(rows.where("blank")).select("row.*")
