"""URL verdicts from a rule list, extended by rules mined from URLs that are already judged.

The longest listed rule decides a URL. Judged URLs, by the quality of their pages
say, are labelled token sets: host suffixes and path folders. Frequent-pattern
growth finds the token combinations that go with a verdict; rules with enough
support and confidence decide the URLs that no listed rule fits. A mined rule is
looked up through an inverted index from its tokens, and applies where all of them
are found; as in the list, the longest host wins.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecframe.runtime import saved

#: Listed rules: host and its subdomains, path prefix, verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.8
#: Verdict where nothing applies.
DEFAULT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_VERDICT = "verdict="


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits, as (length, rule, verdict); null if none does."""
    fits = []
    for rule, verdict in rules:
        name, _, start = rule.partition("/")
        inside = (host == name) | host.endswith("." + name)
        fits.append(F.when(inside & path.startswith("/" + start), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def _tokens(host: Column, path: Column) -> Column:
    """Distinct host suffixes and parts of the path."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda n: F.concat(F.lit("host="), F.array_join(F.slice(labels, -n, n), ".")))
    folders = F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("path="), p))
    return F.array_sort(F.array_distinct(F.filter(F.concat(suffixes, folders), lambda t: ~t.endswith("="))))


def _keep_tokens(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows whose tokens are cut down to those in ``kept``, a table (token) whose size minimum support bounds."""
    one = kept.agg(F.collect_set("token").alias("kept_tokens"))
    return rows.crossJoin(F.broadcast(one)).withColumn("tokens", F.array_intersect("tokens", "kept_tokens")).drop("kept_tokens")


def _telling_tokens(judged: DataFrame, min_support: float) -> DataFrame:
    """(token): the frequent tokens, without those that always come with a longer one.

    The suffixes of a host that is alone in its domain are all on the same URLs;
    each further one would double the combinations and say nothing new.
    """
    rows = judged.select("tokens", F.xxhash64(F.monotonically_increasing_id()).alias("row_hash"))
    seen = (rows.select("row_hash", F.explode("tokens").alias("token")).groupBy("token")
            .agg(F.count("*").alias("n"), F.bit_xor("row_hash").alias("held")).where(F.col("n") >= min_support * judged.count()))
    kind = F.substring_index("token", "=", 1).alias("kind")
    return seen.groupBy("n", "held", kind).agg(F.max_by("token", F.struct(F.length("token"), "token")).alias("token")).select("token")


def mine_rules(judged: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(rule_id, tokens, verdict, confidence, support) from rows of (tokens, verdict)."""
    telling = saved(_telling_tokens(judged, min_support), "url-tokens-kept")
    baskets = _keep_tokens(judged, telling).select(F.concat("tokens", F.array(F.concat(F.lit(_VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    verdict = F.element_at("consequent", 1)
    rules = (model.associationRules.where(verdict.startswith(_VERDICT))
             .where(~F.exists("antecedent", lambda t: t.startswith(_VERDICT))))
    return rules.select(F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"),
                        F.array_sort("antecedent").alias("tokens"),
                        F.substring(verdict, F.lit(len(_VERDICT) + 1), F.length(verdict)).alias("verdict"), "confidence", "support")


def _mined_verdicts(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """(tokens, mined): for each token set the verdict of the rule with the longest host, then most tokens, then surest."""
    hosts = F.transform(F.filter("tokens", lambda t: t.startswith("host=")), F.length)
    rules = rules.withColumn("host_length", F.coalesce(F.array_max(hosts), F.lit(0))).withColumn("n_tokens", F.size("tokens"))
    order = ["host_length", "n_tokens", "confidence", "support", "rule_id"]
    index = rules.select(F.explode("tokens").alias("token"), *order, "verdict")
    found = (token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
             .groupBy("tokens", *order, "verdict").count().where("count = n_tokens"))
    return found.groupBy("tokens").agg(F.max_by("verdict", F.struct(*order)).alias("mined"))


def judge_urls(pages: DataFrame, judged: DataFrame | None = None, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``rule`` is the listed rule that decided, or null. Rules for the other URLs are
    mined from ``judged``, rows of (url, verdict); without it from the pages that the
    list decides. A null URL or one without ``://`` has an empty host and path and gets
    the default verdict, as do URLs that no rule fits, and all of them when nothing is
    judged. Judged rows without a URL or verdict are left out; repeated ones count as
    often as they come. Each row of ``pages`` gives one row.
    """
    host, path = host_of(F.col(url)), path_of(F.col(url))
    parts = pages.select(F.col(page_id).alias("page_id"), host.alias("host"), path.alias("path"), _tokens(host, path).alias("tokens"))
    rows = saved(parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"))), "url-tokens")
    if judged is None:
        known = rows.where("listed is not null").select("tokens", F.col("listed.verdict").alias("verdict"))
    else:
        known = judged.select(_tokens(host_of(F.col("url")), path_of(F.col("url"))).alias("tokens"), "verdict")
        known = saved(known.where("verdict is not null and size(tokens) > 0"), "judged-urls")
    columns = ["page_id", "host", "path", F.col("listed.rule").alias("rule")]
    if known.isEmpty():
        return rows.select(*columns, F.coalesce("listed.verdict", F.lit(DEFAULT)).alias("verdict"))
    rules = saved(mine_rules(known), "url-rules")
    # without the tokens that no rule has, many URLs share a token set
    rows = _keep_tokens(rows, rules.select(F.explode("tokens").alias("token")))
    mined = _mined_verdicts(rows.where("listed is null").select("tokens").distinct(), rules)
    return (rows.join(mined, "tokens", "left")
            .select(*columns, F.coalesce("listed.verdict", "mined", F.lit(DEFAULT)).alias("verdict")))


def page_text(html: Column) -> Column:
    """The text of a page: no scripts, styles, comments or tags; null stays null."""
    hidden = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>"
    return F.regexp_replace(html, hidden, " ")
