"""URL filtering by rules, and by gradient-boosted trees where no rule fits.

Rules name a host, with all its subdomains, and a path prefix.  URLs that a
rule covers are the labelled examples from which the trees learn what blocked
URLs look like: lengths, depth, digits, entropy, parameters and how often
their host's suffix is blocked, where the rules both allow and block it.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskflow.operators._common import join_small
from caskflow.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Labelled URLs read for training at most, on average.
TRAINING_URLS = 20_000
# Weight of the overall rate in a suffix's own, and folds of hosts for rates that leave out the URL's own host.
SHRINK, FOLDS = 10, 5
TREES, DEPTH, LEAF, GAIN = 12, 4, 20, 0.02
# The rules say nothing about how common unwanted URLs are, so both kinds weigh the same
# in training, and a URL is blocked only if it clearly looks like the blocked ones.
BLOCK_FROM = 0.75
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "labels", "digit_share", "hyphens", "entropy", "parameters",
    "fragment", "suffix_rate",
)


class Rule(NamedTuple):
    """Allow or block a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def with_parts(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a URL that is NULL or has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return pages.withColumn("host", F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER)).withColumn(
        "path", F.regexp_extract(url, parts, 2)
    )


def matching_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits ``host`` and ``path``, or NULL."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name = F.when(fits, F.lit(rule.host + rule.path)).otherwise(name)
        verdict = F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return name, verdict


def _count(column: Column, pattern: str) -> Column:
    return F.regexp_count(column, F.lit(pattern)).cast("double")


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, ``host`` and ``path``, and the host's ``suffix``."""
    url = F.coalesce("url", F.lit(""))
    entropy = """aggregate(array_distinct(split(coalesce(url, ''), '')), 0D, (a, c) -> a -
        (length(url) - length(replace(url, c, ''))) / length(url) * ln(greatest(length(url) - length(replace(url, c, '')), 1) / length(url)))"""
    return (
        urls.withColumn("suffix", F.substring_index("host", ".", -1))
        .withColumn("url_length", F.length(url).cast("double"))
        .withColumn("host_length", F.length("host").cast("double"))
        .withColumn("path_length", F.length("path").cast("double"))
        .withColumn("depth", _count(F.col("path"), "/[^/]"))
        .withColumn("labels", _count(F.col("host"), r"[^.]+"))
        .withColumn("digit_share", _count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)))
        .withColumn("hyphens", _count(url, "[-_]"))
        .withColumn("entropy", F.coalesce(F.when(F.length(url) > 0, F.expr(entropy)), F.lit(0.0)))
        .withColumn("parameters", _count(url, r"[?&][^=&#]+="))
        .withColumn("fragment", F.contains(url, F.lit("#")).cast("double"))
    )


def _suffix_rates(labelled: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """How often each suffix is blocked: by suffix, and by suffix and fold of hosts without that fold.

    A suffix that is always blocked or never may only show where the rules
    apply, so it gets no rate.
    """
    folds = labelled.groupBy("suffix", "fold").agg(F.count("*").alias("n"), F.sum("label").alias("blocked"))
    whole = folds.groupBy("suffix").agg(F.sum("n").alias("n_all"), F.sum("blocked").alias("blocked_all")).where("blocked_all > 0 and blocked_all < n_all")

    def rate(blocked: Column, n: Column) -> Column:
        # Rounded to eighths, so that a rate does not give away which hosts it leaves out.
        return (F.round((blocked + SHRINK * share) / (n + SHRINK) * 8) / 8).alias("suffix_rate")

    both = folds.join(whole, "suffix")
    return whole.select("suffix", "n_all", rate(F.col("blocked_all"), F.col("n_all"))), both.select(
        "suffix", "fold", rate(F.col("blocked_all") - F.col("blocked"), F.col("n_all") - F.col("n"))
    )


def fit_trees(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> Callable[[DataFrame], DataFrame]:
    """Learn from URLs with a ``label`` (1: blocked).  Returns a function that adds ``block_chance``.

    If all labels are alike, every URL gets that chance.
    """
    counts = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    total, share = counts["n"], (counts["blocked"] or 0.0) / max(1, counts["n"])
    if share in (0.0, 1.0):
        return lambda urls: urls.withColumn("block_chance", F.lit(share))
    by_suffix, by_fold = (materialize(rates) for rates in _suffix_rates(labelled, share))
    # URLs without a rate draw one from the labelled URLs' rates, so that lacking one tells nothing.
    steps = ", ".join(str(i / 16) for i in range(17))
    usual = by_suffix.agg(F.expr(f"transform(percentile(suffix_rate, array({steps}), n_all), rate -> round(rate * 8) / 8)")).first()[0] or [share]
    drawn = F.element_at(F.array(*map(F.lit, usual)), (F.pmod(F.xxhash64("url"), F.lit(len(usual))) + 1).cast("int"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")

    def rated(rows: DataFrame, rates: DataFrame, keys: list[str]) -> DataFrame:
        return assembler.transform(join_small(rows, rates, keys, "left").withColumn("suffix_rate", F.coalesce("suffix_rate", drawn)))

    chosen = F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 30)) * F.lit(total / (1 << 30)) < training_urls
    sample = rated(labelled.where(chosen), by_fold, ["suffix", "fold"])
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, minInstancesPerNode=LEAF, minInfoGain=GAIN, seed=7, weightCol="weight")
    weight = F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)).alias("weight")
    trees = trees.fit(materialize(sample.select("features", "label", weight).repartition(8)))

    def judge(urls: DataFrame) -> DataFrame:
        scored = trees.transform(rated(urls, by_suffix.drop("n_all"), ["suffix"]))
        return scored.withColumn("block_chance", vector_to_array("probability")[1])

    return judge


def _read_urls(pages: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """The URLs with their features and rules, and those that a rule labels."""
    name, verdict = matching_rule(rules)
    urls = with_features(with_parts(pages.select("page_id", "url"))).withColumn("rule", name).withColumn("by_rule", verdict)
    urls = urls.withColumn("fold", F.pmod(F.xxhash64("host"), F.lit(FOLDS)))
    return urls, urls.where("by_rule is not null").withColumn("label", (F.col("by_rule") == "block").cast("double"))


def held_out_accuracy(pages: DataFrame, rules: Sequence[Rule], training_urls: int = TRAINING_URLS) -> tuple[float, float]:
    """Of the allowed and of the blocked URLs on hosts that the trees have not seen, the shares that they judge right."""
    _, labelled = _read_urls(pages, rules)
    judged = fit_trees(labelled.where("fold > 0"), training_urls)(labelled.where("fold = 0"))
    blocked = (F.col("block_chance") >= BLOCK_FROM).cast("double")
    return tuple(judged.agg(F.avg(F.when(F.col("label") == 0, 1 - blocked)), F.avg(F.when(F.col("label") == 1, blocked))).first())


def judge_urls(pages: DataFrame, rules: Sequence[Rule], training_urls: int = TRAINING_URLS) -> DataFrame:
    """Allow or block the ``url`` of every row.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that
    fits, else NULL), ``verdict`` and ``block_chance`` (the trees' estimate).
    A URL that is NULL or not absolute has no host and is judged by the trees.
    If the rules label no URL, or all alike, the rest gets that verdict, or
    ``allow``.  Repeated rows repeat their result.
    """
    urls, labelled = _read_urls(pages, rules)
    judge = fit_trees(labelled, training_urls)
    judged = F.coalesce("by_rule", F.when(F.col("block_chance") >= BLOCK_FROM, "block").otherwise("allow"))
    return judge(urls).select("page_id", "host", "path", "rule", judged.alias("verdict"), "block_chance")
