"""Mixing documents to target shares of domains they belong to only in part.

A naive Bayes classifier, learnt from a labelled table, gives every document a
probability for each domain. Each document then gets a rate, how often it should
appear, so that the expected words of all domains come close to their targets.
The rates solve a least squares problem with bounds by projected gradient steps.
A step changes a document's rate only through its probabilities and one residual
per domain, so the residuals of all steps (a few numbers) are all there is to
carry from step to step; every step is one aggregate over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path
from .components import stored
from .samples import labelled_texts

SAMPLE_PER_DOMAIN = 1000
SAMPLE_MAX_CHARS = 20_000
VOCABULARY = 400
LEAST_SHARE = 0.03
LEAST_RATIO = 4.0
STEPS = 12
HEADROOM = 1.02
TARGETS = {"clean": 0.94, "noisy": 0.05, "toxic": 0.01}


def _words(text: Column) -> Column:
    """The text's lower-case words, with empty strings between neighbouring separators."""
    plain = F.lower(text)
    for separator in "\n.,":
        plain = F.replace(plain, F.lit(separator), F.lit(" "))
    return F.split(plain, " ")


def _signs(words: Column, text: Column) -> Column:
    """The words with marks for runs of symbols and capitals."""
    marks = F.array(
        F.when(text.rlike(r"[#*$%&|<>]{3}|\|[ \n]"), "<symbols>").otherwise(""),
        F.when(text.rlike(r"\p{Lu}{5}"), "<capitals>").otherwise(""),
    )
    return F.concat(words, marks)


def fit_domains(sample: DataFrame) -> tuple[dict[str, float], dict[str, dict[str, float]]]:
    """Constant and weights per word of each domain, from ``text`` and ``label``.

    Only words that some domain's documents hold several times as often as another's
    are used; differences that come from the lengths of texts alone are smaller.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().orderBy("label").collect()}
    if not sizes:
        return {}, {}
    words = sample.select("label", F.explode(F.array_distinct(_signs(_words(F.col("text")), F.col("text")))).alias("word")).filter("word <> ''")
    counts = words.groupBy("word").agg(*[F.count_if(F.col("label") == d).alias(f"n{i}") for i, d in enumerate(sizes)])
    shares = [(F.col(f"n{i}") + 0.5) / (n + 1.0) for i, n in enumerate(sizes.values())]
    most = F.greatest(*shares, F.lit(0.0))
    ratio = most / F.least(*shares, F.lit(1.0))
    telling = counts.filter((most >= LEAST_SHARE) & (ratio >= LEAST_RATIO))
    top = telling.orderBy(F.desc(ratio), "word").limit(VOCABULARY).collect()
    constant, weights = {}, {}
    for i, (domain, n) in enumerate(sizes.items()):
        share = {r["word"]: (r[f"n{i}"] + 0.5) / (n + 1.0) for r in top}
        weights[domain] = {w: math.log(p / (1 - p)) for w, p in share.items()}
        constant[domain] = math.log(n / sum(sizes.values())) + sum(math.log(1 - p) for p in share.values())
    return constant, weights


def domain_chances(docs: DataFrame, constant: dict[str, float], weights: dict[str, dict[str, float]]) -> DataFrame:
    """``doc_id``, ``words`` and ``chances``, one probability for each domain in the order of ``constant``."""
    vocabulary = sorted({w for per_word in weights.values() for w in per_word})
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("all", _words(F.col("text")))
    rows = rows.select(
        "doc_id",
        F.size(F.array_remove("all", "")).cast("long").alias("words"),
        F.array_intersect(_signs(F.col("all"), F.col("text")), F.array(*map(F.lit, vocabulary)).cast("array<string>")).alias("known"),
    )
    places = F.transform("known", lambda w: F.array_position(F.array(*map(F.lit, vocabulary)).cast("array<string>"), w).cast("int"))
    rows = rows.select("doc_id", "words", places.alias("known"))

    def score(domain: str) -> Column:
        weight = F.array(*[F.lit(weights[domain][w]) for w in vocabulary]).cast("array<double>")
        return F.aggregate("known", F.lit(constant[domain]), lambda total, at: total + F.get(weight, at - 1))

    rows = rows.select("doc_id", "words", F.array(*map(score, constant)).cast("array<double>").alias("scores"))
    powers = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    rows = rows.select("doc_id", "words", powers.alias("powers"))
    total = F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)
    return rows.select("doc_id", "words", F.transform("powers", lambda p: p / total).alias("chances"))


def _rate(steps: list[list[float]], most: float) -> Column:
    """A document's rate after these steps, each a change per domain, kept between 0 and ``most``."""
    changes = F.array(*[F.array(*map(F.lit, step)) for step in steps]).cast("array<array<double>>")

    def move(rate: Column, step: Column) -> Column:
        change = F.aggregate(F.zip_with("chances", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
        return F.greatest(F.lit(0.0), F.least(F.lit(most), rate - change))

    return F.aggregate(changes, F.lit(1.0), move)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = 1.0) -> DataFrame:
    """How often every row of ``docs`` should appear so that domains get their ``targets`` (shares of words).

    ``labelled`` holds ``doc_id`` and ``label``, the domain; at most ``SAMPLE_PER_DOMAIN``
    documents of each teach the classifier. Domains without a target get 0. The total is
    what the domain with the largest target allows without repeats (of several, the one with
    the fewest words), so that domain is kept whole and others are thinned out, however large
    they are. No rate exceeds ``most``, so with 1 no document is repeated. Returns ``doc_id``, ``words``, ``chances`` (by domain), ``rate``
    and ``copies``: the rate rounded up or down by the document's id, so that the expected
    number is the rate. Without labels every rate is 1; null texts have no words.
    """
    known = labelled.filter(F.col("label").isin(*targets))
    constant, weights = fit_domains(labelled_texts(docs, known, SAMPLE_PER_DOMAIN, SAMPLE_MAX_CHARS))
    domains = list(constant)
    rows = stored(domain_chances(docs, constant, weights), "chances")
    steps: list[list[float]] = []
    if domains:
        goal = start = None
        for _ in range(STEPS):
            rate = _rate(steps, most)
            sums = [F.sum(rate * F.col("words") * F.get("chances", F.lit(i))) for i in range(len(domains))]
            now = [float(v or 0) for v in rows.agg(*sums).first()]
            if goal is None:
                start = [max(v, 1e-9 * sum(now), 1e-9) for v in now]
                main = max(range(len(domains)), key=lambda i: (targets[domains[i]], -start[i]))
                total = HEADROOM * start[main] / max(targets[domains[main]], 1e-9)
                goal = [total * targets[d] for d in domains]
            steps.append([(v - g) / s for v, g, s in zip(now, goal, start, strict=True)])
    rate = _rate(steps, most)
    named = F.map_from_arrays(F.array(*map(F.lit, domains)).cast("array<string>"), F.col("chances"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    copies = (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("int")).cast("int")
    return rows.withColumn("rate", rate).select("doc_id", "words", named.alias("chances"), "rate", copies.alias("copies"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and its domain: toxic, clean or noisy; rows without both labels are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "clean").when(F.col("quality") == 0, "noisy")
    return labels.filter("toxic IS NOT NULL AND quality IS NOT NULL").select("doc_id", domain.alias("label"))


def document_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring all stored documents to the default shares of clean, noisy and toxic text."""
    docs, labels = (spark.read.parquet(table_path(folder, name, spark)) for name in ("documents", "labels"))
    return mixing_rates(docs, labelled_domains(labels), TARGETS)
