"""Exact Jaccard join of documents on their n-grams, by a blocked sparse product of the document by n-gram incidence.

Two sets at the threshold share one of their rarest n-grams: of n n-grams, the
n - ceil(threshold * n) + 1 rarest suffice. Sets of about the same size that share one
of these meet in a bucket. Counts of n-grams by part of the hash space bound how much
two sets can share, so most chance meetings end before texts are read. There, rows of the incidence are multiplied block by block of n-grams; the
overlaps add up, and pairs that can no longer reach the overlap that their sizes
ask for are given up.

Documents with equal sets count as one. In a bucket each set first meets the hub, the
set with most company; sets that this connects need no further comparison. The others
meet all sets of the bucket that they are not yet connected with, so no link between
different texts is missed, and copies are not compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import FOLDED, find_words, mix, text_slices
from vecframe.operators.components import connected_components
from vecframe.runtime import saved

N = 3
#: Intersection over union from which documents are linked, in percent.
SIMILAR = 90
#: Counters of n-gram frequency; n-grams that share one count as equally frequent.
COUNTERS = 1 << 16
#: Sets of one bucket that are compared in one block, on each side, and their n-grams.
BLOCK_SETS, BLOCK_NGRAMS = 512, 1 << 20
#: Parts of the n-gram space in which a set's n-grams are counted, to bound overlaps.
CELLS = 128
#: Slots of text keys that are looked up before texts are shuffled.
SLOTS = 1 << 20
#: Columns of the incidence that are multiplied at a time.
_COLUMNS = 4096

_DESCRIBED = "doc_id long, text_key long, set_id long, n_ngrams long, rare array<long>, cells binary"


def _ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text in ascending order, text after text, and their bounds."""
    words = find_words(texts, FOLDED)
    starts = words.window_starts(N)
    found, owner = [words.windows(N)[starts]], [words.text_of(starts)]
    n_words = np.diff(words.bounds)
    for n in range(1, N):
        short = np.flatnonzero(n_words == n)
        if len(short):
            found.append(words.windows(n)[words.bounds[short]])
            owner.append(short)
    ngrams, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((ngrams, owner))
    ngrams, owner = ngrams[order], owner[order]
    first = np.ones(len(ngrams), dtype=bool)
    first[1:] = (ngrams[1:] != ngrams[:-1]) | (owner[1:] != owner[:-1])
    return ngrams[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _set_ids(ngrams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set that is not empty."""
    sizes = np.diff(bounds)
    full = sizes > 0
    return mix(np.add.reduceat(mix(ngrams), bounds[:-1][full]) + sizes[full].astype(np.uint64)).view(np.int64)


def _counter(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & np.uint64(COUNTERS - 1)).astype(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How often the n-grams of each counter occur in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                words = find_words(batch.column("text").slice(low, high - low), FOLDED)
                if len(words.hashes) >= N:
                    total += np.bincount(_counter(words.windows(N)[words.window_starts(N)]), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["counter", "n"])

    # at most COUNTERS rows
    rows = docs.select("text").mapInArrow(count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(COUNTERS, dtype=np.int64)
    total[rows.column("counter").to_numpy()] = rows.column("n").to_numpy()
    return total


def _needed(n: np.ndarray) -> np.ndarray:
    """The least overlap of a set of n n-grams with one that it is linked with."""
    return -(-SIMILAR * n // 100)


def _described(docs: DataFrame) -> DataFrame:
    """Each row's set: its id, its size and its rarest n-grams, one of which each linked set shares."""
    frequency = docs.sparkSession.sparkContext.broadcast(_frequencies(docs))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in text_slices(batch.column("text")):
                part = batch.slice(low, high - low)
                ngrams, bounds = _ngram_sets(part.column("text"))
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(part)), sizes)
                order = np.lexsort((ngrams, frequency.value[_counter(ngrams)], owner))
                wanted = np.where(sizes, sizes - _needed(sizes) + 1, 0)
                rare = ngrams[order][np.arange(len(ngrams)) - bounds[:-1][owner] < wanted[owner]].view(np.int64)
                cell = owner * CELLS + (ngrams >> np.uint64(57)).astype(np.int64)
                cells = np.minimum(np.bincount(cell, minlength=len(part) * CELLS), 255).astype(np.uint8).tobytes()
                ids = np.zeros(len(part), dtype=np.int64)
                ids[sizes > 0] = _set_ids(ngrams, bounds)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_key"), pa.array(ids, mask=sizes == 0), pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(wanted)]).astype(np.int32)), pa.array(rare)),
                     pa.array([cells[i:i + CELLS] for i in range(0, len(cells), CELLS)], pa.binary())],
                    ["doc_id", "text_key", "set_id", "n_ngrams", "rare", "cells"])

    return saved(docs.mapInArrow(describe, _DESCRIBED), "ngram-sets")


def _incidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The whole set of each text."""
    for batch in batches:
        for low, high in text_slices(batch.column("text")):
            ngrams, bounds = _ngram_sets(batch.column("text").slice(low, high - low))
            rows = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ngrams.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(ngrams, bounds)), rows], ["set_id", "ngrams"])


def _rows_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """(set_id, ngrams) of the wanted sets, each from one of its texts."""
    keys = saved(sets.join(wanted, "set_id", "left_semi").select("text_key"), "wanted-texts")
    # at most SLOTS rows, which spare most other texts the shuffle
    slot = F.pmod("text_key", F.lit(SLOTS)).alias("slot")
    near = docs.select("text_key", "text", slot).join(F.broadcast(keys.select(slot).distinct()), "slot", "left_semi")
    texts = near.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"])
    return saved(texts.select("text").mapInArrow(_incidence, "set_id long, ngrams array<long>"), "incidence")


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one block at a time, from batches sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        block = batch.column("block").to_numpy()
        if held and len(block) and held[-1].column("block")[-1].as_py() != block[0]:
            yield pa.Table.from_batches(held)
            held = []
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist()]
        for low, high in zip(edges, edges[1:]):
            yield pa.Table.from_batches([*held, batch.slice(low, high - low)])
            held = []
        if len(block):
            held.append(batch.slice(edges[-1]))
    if held:
        yield pa.Table.from_batches(held)


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Rows of side 0 and of side 1; all rows twice if there is only one side."""
    side = block.column("side").to_numpy()
    every = np.arange(len(side))
    return (every[side == 0], every[side == 1]) if side.min() != side.max() else (every, every)


def _enough(overlap: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes are linked if they share so many n-grams."""
    return 100 * overlap >= SIMILAR * (left[:, None] + right[None, :] - overlap)


def _cells(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, CELLS)


def _most_shared(a: np.ndarray, b: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """An upper bound of how many n-grams sets share, by their counts in cells; full cells tell nothing."""
    full = ((a == 255) & (b == 255)).any(axis=1)
    return np.where(full, smaller, np.minimum(np.minimum(a, b).sum(axis=1, dtype=np.int64), smaller))


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a set and its hub that may share enough."""
    for batch in batches:
        size, hub_size = (batch.column(c).to_numpy() for c in ("n_ngrams", "n_hub"))
        most = _most_shared(_cells(batch.column("cells")), _cells(batch.column("hub_cells")), np.minimum(size, hub_size))
        yield batch.select(["hub", "set_id", "n_ngrams"]).filter(pa.array(100 * most >= SIMILAR * (size + hub_size - most)))


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets of each block that may share enough with one they are not connected with and that they meet here first."""
    for block in _by_block(batches):
        own = block.column("own").combine_chunks()
        holder, own = np.repeat(np.arange(len(block)), own.value_lengths().to_numpy()), own.flatten().to_numpy()
        before = own < block.column("bucket")[0].as_py()
        holder, own = holder[before], own[before]
        component, size, cells = (*(block.column(c).to_numpy() for c in ("component", "n_ngrams")), _cells(block.column("cells")))
        left, right = _sides(block)
        wanted = np.zeros(len(block), dtype=bool)
        for i in left.tolist():
            near = right[component[right] != component[i]]
            most = _most_shared(cells[near], cells[i:i + 1], np.minimum(size[near], size[i]))
            near = near[100 * most >= SIMILAR * (size[near] + size[i] - most)]
            if len(near) and len(own):
                met = np.zeros(len(block), dtype=bool)
                met[holder[np.isin(own, own[holder == i])]] = True
                near = near[~met[near]]
            wanted[near] = True
            wanted[i] |= len(near) > 0
        if wanted.any():
            yield from block.select(["bucket", "set_id"]).filter(pa.array(wanted)).to_batches()


def _similar(ngrams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which sets on the left are linked with which on the right: the product of their rows, given up where it can't suffice."""
    size = np.diff(bounds)
    _, column, count = np.unique(ngrams, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    shared = count[column] > 1
    row, column = row[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    still = np.bincount(row, minlength=len(size))
    overlap = np.zeros((len(left), len(right)), dtype=np.int64)
    open_left, open_right = np.arange(len(left)), np.arange(len(right))
    for first in range(0, int((count > 1).sum()), _COLUMNS):
        low, high = np.searchsorted(column, (first, first + _COLUMNS))
        here = np.zeros((len(size), _COLUMNS), dtype=np.float32)
        here[row[low:high], column[low:high] - first] = 1
        still -= np.bincount(row[low:high], minlength=len(size))
        part = here[left[open_left]] @ here[right[open_right]].T
        overlap[np.ix_(open_left, open_right)] += part.astype(np.int64)
        most = overlap[np.ix_(open_left, open_right)] + np.minimum(still[left[open_left]][:, None], still[right[open_right]][None, :])
        alive = _enough(most, size[left[open_left]], size[right[open_right]])
        open_left, open_right = open_left[alive.any(axis=1)], open_right[alive.any(axis=0)]
        if not len(open_left):
            break
    return _enough(overlap, size[left], size[right])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each block that connect sets not connected before, enough to connect all that are linked."""
    for block in _by_block(batches):
        ids, component = (block.column(c).to_numpy() for c in ("set_id", "component"))
        ngrams = block.column("ngrams").combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(ngrams.value_lengths().to_numpy())])
        left, right = _sides(block)
        near = _similar(ngrams.flatten().to_numpy(), bounds, left, right)
        group, found = component.copy(), []
        for i, row in zip(left.tolist(), near):
            for j in right[row & (group[right] != group[i])].tolist():
                if group[i] != group[j]:
                    found.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _sorted_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("block").sortWithinPartitions("block")


def _parts(rows: DataFrame, key: str) -> DataFrame:
    """(key, parts): into how many parts the sets of each key are dealt so that a block stays small."""
    return rows.groupBy(key).agg(F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_ngrams") / BLOCK_NGRAMS)).alias("parts"))


def _paired_parts(members: DataFrame) -> DataFrame:
    """The sets of each bucket in blocks in which every two parts of the bucket meet."""
    placed = members.join(_parts(members, "bucket"), "bucket").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return (placed.withColumn("block", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")))
            .withColumn("side", (F.col("part") > F.col("other")).cast("int")).drop("parts", "part", "other"))


def _hub_links(docs: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """Links between sets and the hubs of their buckets."""
    pairs = members.where(100 * F.least("n_ngrams", "n_hub") >= SIMILAR * F.greatest("n_ngrams", "n_hub"))
    pairs = (pairs.select("hub", "set_id", "n_ngrams", "n_hub").distinct().join(sets.select("set_id", "cells"), "set_id")
             .join(sets.select(F.col("set_id").alias("hub"), F.col("cells").alias("hub_cells")), "hub"))
    pairs = saved(pairs.mapInArrow(_close, "hub long, set_id long, n_ngrams long"), "hub-pairs")
    dealt = pairs.join(_parts(pairs, "hub"), "hub")
    block = F.xxhash64("hub", "part")
    own = dealt.withColumn("part", F.pmod(F.xxhash64("set_id"), "parts")).select(block.alias("block"), F.lit(1).alias("side"), "set_id")
    hubs = (dealt.select("hub", "parts").distinct().withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .select(block.alias("block"), F.lit(0).alias("side"), F.col("hub").alias("set_id")))
    rows = own.unionByName(hubs)
    rows = rows.join(_rows_of(docs, sets, rows.select("set_id").distinct()), "set_id")
    return saved(_sorted_blocks(rows.select("block", "side", "set_id", F.col("set_id").alias("component"), "ngrams"))
                 .mapInArrow(_links, "a long, b long"), "hub-links")


def _buckets(sets: DataFrame) -> DataFrame:
    """(bucket, set_id, n_ngrams, company): sets that share a rare n-gram and are about as large, company being their number."""
    rare = sets.select(F.explode("rare").alias("ngram"), "set_id", "n_ngrams")
    shared = rare.groupBy("ngram").agg(F.count("*").alias("n")).where("n > 1").select("ngram")
    # sizes of linked sets are at most one class apart; each set joins its own and the next
    size_class = F.floor(F.log("n_ngrams") / F.log(F.lit(100.01 / SIMILAR)))
    members = rare.join(shared, "ngram").withColumn("size_class", F.explode(F.array(size_class, size_class + 1)))
    members = saved(members.select(F.xxhash64("ngram", "size_class").alias("bucket"), "set_id", "n_ngrams"), "rare-ngrams")
    return members.join(members.groupBy("bucket").agg(F.count("*").alias("company")).where("company > 1"), "bucket")


def _connected_sets(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, component) of the sets that are linked with any other."""
    members = saved(_buckets(sets), "buckets")
    company = members.groupBy("set_id").agg(F.sum("company").alias("met"))
    hubs = (members.join(company, "set_id").groupBy("bucket").agg(F.max(F.struct("met", "set_id", "n_ngrams")).alias("top"))
            .select("bucket", F.col("top.set_id").alias("hub"), F.col("top.n_ngrams").alias("n_hub")))
    members = saved(members.drop("company").join(hubs, "bucket").where("set_id <> hub"), "bucket-members")
    links = _hub_links(docs, sets, members)
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")

    members = (members.select("bucket", "set_id", "n_ngrams").join(groups, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    # buckets with the same sets need one comparison
    unsettled = (members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                                               F.expr("bit_xor(xxhash64(set_id))").alias("held"))
                 .where("low < high").groupBy("held", "n").agg(F.min("bucket").alias("bucket")).select("bucket"))
    members = saved(members.join(unsettled, "bucket"), "unsettled")
    # a set has no more buckets than twice its rare n-grams
    own = members.groupBy("set_id").agg(F.collect_list("bucket").alias("own")).join(sets.select("set_id", "cells"), "set_id")
    blocks = _sorted_blocks(_paired_parts(members).join(own, "set_id"))
    promising = saved(blocks.select("block", "side", "bucket", "set_id", "component", "n_ngrams", "cells", "own")
                      .mapInArrow(_promising, "bucket long, set_id long").distinct(), "promising")
    blocks = _paired_parts(members.join(promising, ["bucket", "set_id"], "left_semi"))
    blocks = blocks.join(_rows_of(docs, sets, promising.select("set_id").distinct()), "set_id")
    more = saved(_sorted_blocks(blocks.select("block", "side", "set_id", "component", "ngrams")).mapInArrow(_links, "a long, b long"),
                 "block-links")
    return connected_components(links.unionByName(more), "a", "b")


def similar_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, n_shingles, component_id): documents connected by links of 90% similarity and more.

    A document's set holds its distinct 3-word shingles (words are runs without ASCII
    white space, A-Z folded); with fewer words, all of them form one shingle. Documents
    are linked when the sets' intersection has at least 90% of the union's size;
    component_id is the smallest id reachable over links. Null, empty and blank texts
    have no shingles and are linked with nothing. Repeated rows are copies of each
    other; a null id never names a group that has another id. Each row gives one row;
    no rows give none. Other columns are not read.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    described = _described(docs)
    sets = saved(described.where("set_id is not null").dropDuplicates(["set_id"]).select("set_id", "n_ngrams", "rare", "cells", "text_key"),
                 "distinct-sets")
    groups = _connected_sets(docs, sets).withColumnRenamed("node", "set_id")
    rows = (described.select("doc_id", "n_ngrams", "set_id").join(groups, "set_id", "left")
            .select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.coalesce("component", "set_id").alias("component")))
    least = rows.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
