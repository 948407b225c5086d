"""Quality verdicts from rules and a classifier trained on labelled documents.

The classifier is a logistic regression over hashed n-grams: single words and
word pairs, and runs of three and four bytes. Each kind is averaged over the
text, so long texts score like short ones. It is trained by Spark on labelled
documents, and a second regression on documents it has not seen turns its
scores into probabilities, which are held against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecframe.llm.words import PLAIN, Words, WordRule, find_words, mix, text_slices
from vecframe.runtime import saved

#: log2 of the number of weights.
HASH_BITS = 16
#: Labelled documents used for training at most, chosen by a hash of their ids.
MAX_LABELLED = 4000
#: Probability of good quality from which a document is kept.
KEEP_FROM = 0.5
#: Factor on averages, so that weights of moderate size decide.
SCALE = 100.0
#: Tasks that train on the labelled documents; each sends a gradient of all weights in every iteration.
TRAINING_TASKS = 8
REPEAT_WINDOW, MIN_WORDS, MAX_REPEATED_PERCENT = 5, 10, 20

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_NEWLINE = np.zeros(256, dtype=bool)
_NEWLINE[0x0A] = True
_LINES = WordRule(_NEWLINE, None)


def _grams(words: Words) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of n-gram: the weight that each one uses, and where each text's begin and end."""
    low, high = words.bounds[:-1], words.bounds[1:]
    shift = np.uint64(64 - HASH_BITS)
    kinds = [(words.hashes >> shift, low, high), (words.windows(2) >> shift, low, np.maximum(low, high - 1))]
    data = words.data.astype(np.uint32)
    for n, factor in ((3, 0x9E3779B1), (4, 0x85EBCA77)):
        size = max(0, len(data) - n + 1)
        run = np.zeros(size, dtype=np.uint32)
        for k in range(n):
            run |= data[k:k + size] << np.uint32(8 * k)
        run ^= run >> np.uint32(15)
        run *= np.uint32(factor)
        low = words.offsets[:-1]
        kinds.append((run >> np.uint32(32 - HASH_BITS), low, np.maximum(low, words.offsets[1:] - n + 1)))
    return [(index.astype(np.int32), low, high) for index, low, high in kinds]


def _scores(words: Words, weights: np.ndarray, intercept: float) -> np.ndarray:
    score = np.full(len(words.bounds) - 1, intercept)
    for index, low, high in _grams(words):
        total = np.concatenate([[0.0], np.cumsum(weights[index], dtype=np.float64)])
        low, high = np.minimum(low, len(index)), np.minimum(high, len(index))
        score += SCALE * (total[high] - total[low]) / np.maximum(high - low, 1)
    return score


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Averaged n-gram counts of each text, as sorted indices and values."""
    for batch in batches:
        for at, end in text_slices(batch.column("text")):
            part = batch.slice(at, end - at)
            kinds = _grams(find_words(part.column("text"), PLAIN))
            indices, values = [], []
            for i in range(len(part)):
                own = [index[low[i]:high[i]] for index, low, high in kinds]
                share = np.concatenate([np.full(len(x), SCALE / max(1, len(x))) for x in own])
                index, place = np.unique(np.concatenate(own), return_inverse=True)
                indices.append(index)
                values.append(np.bincount(place, share, len(index)))
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), part.column("fold"), pa.array(indices, pa.list_(pa.int32())),
                 pa.array(values, pa.list_(pa.float64()))], ["label", "fold", "indices", "values"])


def train_quality_model(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id",
                        label: str = "quality", max_labelled: int = MAX_LABELLED) -> tuple[np.ndarray, float]:
    """Weights and intercept whose logistic function is the probability that a text is good (label 1).

    Uses at most ``max_labelled`` labelled ids, chosen by a hash of the id; an id
    with labels of both kinds, without a label or without a document is left
    out. With only one kind of label there is nothing to learn, and all texts count as good.
    """
    named = (labels.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(label).cast("double").alias("label"))
             .where("doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"), F.max("label").alias("most"))
             .where("label = most and label in (0, 1)").select("doc_id", "label"))
    chosen = named.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    vector = F.udf(lambda i, v: SparseVector(1 << HASH_BITS, i, v), VectorUDT())
    rows = (texts.join(F.broadcast(chosen), "doc_id")
            .select("label", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(4)).alias("fold"), "text")
            .mapInArrow(_features, "label double, fold long, indices array<int>, values array<double>"))
    rows = (saved(rows, "labelled-features").coalesce(TRAINING_TASKS)
            .select("label", "fold", vector("indices", "values").alias("features")).persist())
    kinds = {(r.held, r.label) for r in rows.select((F.col("fold") == 0).alias("held"), "label").distinct().collect()}
    if len({k for held, k in kinds if not held}) < 2:
        rows.unpersist()
        return np.zeros(1 << HASH_BITS, dtype=np.float32), 20.0
    model = LogisticRegression(maxIter=60, regParam=1e-4, standardization=False).fit(rows.where("fold <> 0"))
    weights, intercept = model.coefficients.toArray(), float(model.intercept)
    if len({k for held, k in kinds if held}) == 2:
        margin = F.udf(lambda x: float(x.dot(weights) + intercept), "double")
        held = rows.where("fold = 0").select("label", array_to_vector(F.array(margin("features"))).alias("features"))
        scale = LogisticRegression(maxIter=60, regParam=1e-2).fit(held)
        factor = float(scale.coefficients[0])
        weights, intercept = weights * factor, intercept * factor + float(scale.intercept)
    rows.unpersist()
    return weights.astype(np.float32), intercept


def _repeat_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a window of five found there twice or more."""
    starts = words.window_starts(REPEAT_WINDOW)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    if len(starts):
        text = words.text_of(starts)
        key = words.windows(REPEAT_WINDOW)[starts] ^ mix(text.astype(np.uint64))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = starts[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + REPEAT_WINDOW, -1)
    total = np.concatenate([[0], np.cumsum(np.cumsum(covered[:-1]) > 0)])
    return total[words.bounds[1:]] - total[words.bounds[:-1]]


def _duplicate_lines(texts: pa.Array, words: Words) -> np.ndarray:
    """Lines of each text that hold a word and equal an earlier line of it."""
    lines = find_words(texts, _LINES)
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = lines.text_of(np.arange(len(lines.hashes)))[worded]
    distinct = np.unique(np.stack([text.astype(np.uint64), lines.hashes[worded]]), axis=1)[0].astype(np.int64)
    n = len(words.bounds) - 1
    return np.bincount(text, minlength=n) - np.bincount(distinct, minlength=n)


def _measures(texts: pa.Array) -> tuple[Words, dict[str, np.ndarray]]:
    words = find_words(texts, PLAIN)
    chars = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    inside = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])
    return words, {
        "n_words": np.diff(words.bounds), "word_chars": np.diff(inside[words.bounds]),
        "n_symbols": np.diff(symbols[words.offsets]), "n_dup_lines": _duplicate_lines(texts, words),
        "n_repeat_words": _repeat_words(words)}


def judge_quality(docs: DataFrame, model: tuple[np.ndarray, float], text: str = "text") -> DataFrame:
    """Every document as the struct ``row``, with its measures and the verdict ``kept``.

    n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words are counted over
    the whole text. Fewer than 10 words, or more than 20% of the words in repeated
    windows of five, fail the base rules; other documents are kept if the trained
    probability of good quality reaches the threshold. Null, empty and blank texts
    count nothing and fail. Repeated rows are judged alike; each input row gives one row.
    ``model`` is what train_quality_model returns.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    threshold = float(np.log(KEEP_FROM / (1 - KEEP_FROM)))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    place = docs.columns.index(text)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch.column("row"), [place])
            for low, high in text_slices(texts):
                words, found = _measures(texts.slice(low, high - low))
                failed = ((found["n_words"] < MIN_WORDS)
                          | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]))
                kept = ~failed & (_scores(words, *shared.value) >= threshold)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(low, high - low), *[pa.array(found[c], pa.int64()) for c in counts],
                     pa.array(failed), pa.array(kept)], ["row", *counts, "base_failed", "kept"])

    rows = docs.select(F.struct("*").alias("row"))
    schema = rows.select("row").schema
    for c in counts:
        schema = schema.add(c, "long")
    return rows.mapInArrow(judge, schema.add("base_failed", "boolean").add("kept", "boolean"))


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept for every document."""
    return (judge_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels))
            .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are kept, with all their columns."""
    return judge_quality(docs, train_quality_model(docs, labels)).where("kept").select("row.*")
