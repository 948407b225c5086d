"""Mixing sources to target weights by entropy balancing, in Spark expressions only.

Among all ways to repeat or leave out documents that give each source its target
number of words, the one closest to the corpus in relative entropy is taken. Its dual
is convex with one multiplier per source: the odds of a document's rate are tilted by
exp(multiplier * x), where x grows with the square root of its length. That lies between
counting documents, which would drop long texts first, and counting words, which would
treat all alike. Newton's method finds the multipliers; each step is one
aggregation over the documents, grouped by source and length.

Rates become whole copies by a draw that depends on the document alone. What a
source then has too much or too little is made up by the documents whose draws came
closest to the other outcome, found by counting words in fine steps; what is left
after that, by shorter ones, and so on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecframe.runtime import saved

#: Weights of the sources in code point order, repeating; a missing source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of the corpus.
TOTAL = 1.5
#: Most copies of a document, and so of a source.
MOST = 2
#: Relative error of a source's expected words at which Newton's method ends, and its most steps.
TOLERANCE, NEWTON_STEPS = 1e-6, 60
#: Steps into which draws are cut to count words, twice.
_STEPS = 4096
#: How often the rest is made up for by documents that are no longer than it.
_CORRECTIONS = 5


def word_count(text: Column) -> Column:
    """Runs without ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """(source, source_size, target): words each source gives to the mix.

    Targets share ``total`` times all words by weight; none is above MOST times its
    source's size, and what is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limits = sources.withColumn("weight", weight).withColumn("most", F.lit(float(MOST)) * F.col("source_size"))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)

    def level(most: Column, weight: Column) -> Column:
        rest = F.sum("weight").over(every) - F.coalesce(weight, F.lit(0.0))
        return (total * F.sum("source_size").over(every) - F.coalesce(most, F.lit(0.0))) / F.nullif(rest, F.lit(0.0))

    limits = limits.withColumn("full", F.col("most") <= F.col("weight") * level(F.sum("most").over(before),
                                                                                F.sum("weight").over(before)))
    share = level(F.sum(F.when(F.col("full"), F.col("most"))).over(every),
                  F.sum(F.when(F.col("full"), F.col("weight"))).over(every))
    return limits.select("source", "source_size",
                         F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * share).alias("target"))


def _length(size: Column, source_size: Column, n_docs: Column) -> Column:
    """The length of a document as the multiplier sees it: the square root of its size over its source's mean."""
    return F.sqrt(size * n_docs / source_size)


def _rate(tilt: Column, length: Column) -> Column:
    return MOST / (1 + F.exp(-tilt * length))


def _balanced(sizes: DataFrame) -> DataFrame:
    """(of, source_size, target, n_docs, tilt) for each source with words; ``tilt`` is null where all of it is taken MOST times."""
    targets = source_targets(sizes).withColumn("of", _source_key(F.col("source"))).drop("source")
    lengths = saved(sizes.where("size > 0").groupBy(_source_key(F.col("source")).alias("of"), "size").agg(F.count("*").alias("n")), "lengths")
    sources = lengths.groupBy("of").agg(F.sum("n").alias("n_docs")).join(targets, "of")
    share = F.col("target") / (MOST * F.col("source_size"))
    all_taken = share > 1 - 1e-9
    limit = F.lit(1e6)
    state = saved(sources.select("*", F.when(~all_taken, F.log(share / (1 - share))).alias("tilt"), (-limit).alias("low"), limit.alias("high")),
                  "multipliers")
    for _ in range(NEWTON_STEPS):
        length = _length(F.col("size"), F.col("source_size"), F.col("n_docs"))
        rate, words = _rate(F.col("tilt"), length), F.col("n") * F.col("size")
        sums = (lengths.join(state, "of").groupBy(*state.columns)
                .agg(F.sum(words * rate).alias("taken"), F.sum(words * rate * (1 - rate / MOST) * length).alias("slope")))
        error = F.col("taken") - F.col("target")
        low, high = F.when(error < 0, F.col("tilt")).otherwise(F.col("low")), F.when(error > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - error / F.nullif(F.col("slope"), F.lit(0.0))
        # a step that leaves the range that holds the solution is replaced by the middle of it
        sums = sums.select(*[c for c in state.columns if c not in ("tilt", "low", "high")], F.abs(error / F.col("target")).alias("error"),
                           low.alias("low"), high.alias("high"), F.col("tilt").alias("before"),
                           F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("next"))
        sums = saved(sums, "newton-step")
        done = F.coalesce(F.col("error") <= TOLERANCE, F.lit(True))
        state = sums.select(*[c for c in state.columns if c not in ("tilt", "low", "high")],
                            F.when(done, F.col("before")).otherwise(F.col("next")).alias("tilt"), "low", "high").select(*state.columns)
        if sums.where(~done).isEmpty():
            break
    # sums of doubles differ in their last digits from run to run
    return saved(state.select("of", "n_docs", "source_size", "target", F.round("tilt", 6).alias("tilt")), "balanced-sources")


def _source_key(source: Column) -> Column:
    """A source as a text that is never null."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _edge(rows: DataFrame, step: str) -> DataFrame:
    """(of, edge, before): the first step at which the words of a source exceed ``owed``, and the words of the steps before it."""
    words = rows.groupBy("of", "owed", step).agg(F.sum("size").alias("words"))
    words = words.withColumn("so_far", F.sum("words").over(Window.partitionBy("of").orderBy(step)))
    over = F.col("so_far") > F.col("owed")
    return words.groupBy("of").agg(F.coalesce(F.min(F.when(over, F.col(step))), F.lit(_STEPS)).alias("edge"),
                                   F.coalesce(F.max(F.when(~over, F.col("so_far"))), F.lit(0)).alias("before"))


def _corrected(rows: DataFrame) -> DataFrame:
    """The rows with one copy more or less of some documents, which brings each source nearer to its target."""
    owed = rows.groupBy("of").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing"))
    part, more = F.col("drawn") - F.floor("drawn"), F.col("missing") > 0
    place = F.when(more, 1 - part).otherwise(part) * _STEPS
    able = ~F.col("changed") & F.when(more, F.col("copies") < MOST).otherwise(F.col("copies") > 0) & (F.col("size") <= F.abs("missing"))
    placed = (rows.join(owed, "of").withColumn("owed", F.abs("missing")).withColumn("able", able)
              .withColumn("step", F.least(F.floor(place), F.lit(_STEPS - 1)))
              .withColumn("fine", F.least(F.floor((place - F.floor(place)) * _STEPS), F.lit(_STEPS - 1))))
    coarse = saved(_edge(placed.where("able"), "step"), "coarse-edges")
    inside = placed.where("able").join(coarse, "of").where("step = edge").withColumn("owed", F.col("owed") - F.col("before"))
    fine = saved(_edge(inside.drop("edge", "before"), "fine").select("of", F.col("edge").alias("fine_edge")), "fine-edges")
    before_edge = (F.col("step") < F.col("edge")) | ((F.col("step") == F.col("edge")) & (F.col("fine") < F.col("fine_edge")))
    changed = F.coalesce(F.col("able") & before_edge, F.lit(False))
    copies = F.col("copies") + F.when(~changed, 0).when(more, 1).otherwise(-1)
    return (placed.join(coarse, "of", "left").join(fine, "of", "left")
            .select(*[c for c in rows.columns if c not in ("copies", "changed")], copies.cast("long").alias("copies"),
                    (F.col("changed") | changed).alias("changed")))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """(doc_id, text_key, size, source, source_size, target, copies) for every document.

    ``size`` counts words and ``copies`` is 0, 1 or 2. Null ids and sources are
    values of their own; null and empty texts have size 0 and are not taken;
    repeated rows are documents of their own, drawn alike. The same input gives the same mix.
    """
    sizes = saved(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), F.xxhash64(F.col(text)).alias("text_key")), "document-sizes")
    sources = _balanced(sizes)
    unit = float(1 << 40)
    drawn = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("copies")), F.lit(1 << 40)) / unit
    rate = F.when(F.col("tilt").isNull(), F.lit(float(MOST))).otherwise(
        _rate(F.col("tilt"), _length(F.col("size"), F.col("source_size"), F.col("n_docs"))))
    rows = (sizes.where("size > 0").withColumn("of", _source_key(F.col("source"))).join(sources, "of")
            .withColumn("drawn", F.when(F.col("tilt").isNull(), F.lit(float(MOST))).otherwise(rate + drawn)))
    rows = saved(rows.select("of", "doc_id", "text_key", "size", "source", "source_size", "target", "drawn",
                             F.least(F.floor("drawn"), F.lit(MOST)).cast("long").alias("copies"), F.lit(False).alias("changed")), "drawn-copies")

    for _ in range(_CORRECTIONS):
        rows = saved(_corrected(rows), "corrected-copies")
    columns = ("doc_id", "text_key", "size", "source", "source_size", "target", "copies")
    targets = source_targets(sizes).withColumn("of", _source_key(F.col("source"))).drop("source")
    empty = sizes.where("size = 0").withColumn("of", _source_key(F.col("source"))).join(targets, "of")
    return rows.select(*columns).unionByName(empty.withColumn("copies", F.lit(0).cast("long")).select(*columns))


def mixture_report(docs: DataFrame) -> DataFrame:
    """Each document's size, its source's size and target, and the words that the mix takes from it."""
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with all their columns.

    Null and empty texts are left out. Rows equal in id, text and source count as one
    document that is taken as often as all of them together.
    """
    copies = (mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                                                           F.col("source").alias("of")).agg(F.sum("copies").alias("copies")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source"),
                       F.xxhash64("text").alias("text_key"))
    once = rows.dropDuplicates(["doc_id", "text_key", "source"])
    return (once.join(copies, F.expr("doc_id <=> id and text_key = key and source <=> of"))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*"))
