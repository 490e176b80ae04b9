"""Mixing a corpus to target weights of domains when documents belong to domains only in part.

A word classifier, learnt from labelled documents, gives every document its probabilities of the domains. Each document
then gets a rate, how often it should occur, so that the expected words per domain match the targets. The rates start
at 1 and follow a projected gradient of the squared relative errors; they never become negative. A step needs only one
sum per domain over all documents, and a document's rate follows from its own probabilities and the steps so far.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.tables import stored

#: About this many labelled documents, chosen by a hash of the key, teach the classifier its most frequent words.
TRAINING_ROWS, VOCABULARY = 4000, 1000
#: A text counts as at most this many known words of evidence, so long texts keep soft probabilities.
EVIDENCE_WORDS = 16
STEPS, CLOSE_ENOUGH = 40, 1e-3
LANGUAGE_WEIGHTS = {"de": 0.2, "en": 0.5, "es": 0.1, "fr": 0.2}


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def learn_words(labelled: DataFrame, domains: list[str], key: str = "doc_id", text: str = "text", label: str = "lang") -> DataFrame:
    """A table of the most frequent words with their log probability in each domain, as columns ``w0``, ``w1`` ..."""
    rows = labelled.where(F.col(label).isin(domains) & F.col(text).isNotNull())
    share = min(1.0, TRAINING_ROWS / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 20)) < share * (1 << 20))
    counts = chosen.select(F.col(label).alias("domain"), F.explode(words_of(F.col(text))).alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)]
    )
    top = stored(counts.orderBy(F.desc("n"), "word").limit(VOCABULARY), "vocabulary")
    totals = top.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()
    logs = [F.log((F.col(f"n{i}") + 0.5) / ((totals[i] or 0) + 0.5 * VOCABULARY)).alias(f"w{i}") for i in range(len(domains))]
    return stored(top.select("word", *logs), "word_weights")


def domain_shares(df: DataFrame, weights: DataFrame, n_domains: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``n_words`` and the probabilities ``shares`` of each document; without a known word they are equal."""
    rows = df.select(F.col(key).alias("id"), words_of(F.coalesce(text, F.lit(""))).alias("words"))
    rows = rows.select("id", F.size("words").alias("n"), F.explode_outer("words").alias("word"))
    # the vocabulary has a fixed size; a document's words are summed before anything is shuffled
    known = rows.join(F.broadcast(weights), "word", "left")
    sums = known.groupBy("id").agg(F.max("n").cast("long").alias("n_words"), F.count("w0").alias("known"), *[F.sum(f"w{i}").alias(f"s{i}") for i in range(n_domains)])
    part = F.least(F.lit(1.0), EVIDENCE_WORDS / F.greatest(F.col("known"), F.lit(1)))
    scores = F.array(*[F.coalesce(F.col(f"s{i}") * part, F.lit(0.0)) for i in range(n_domains)])
    odds = F.transform("scores", lambda s: F.exp(s - F.array_max("scores")))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return (
        sums.select("id", "n_words", scores.alias("scores"))
        .select("id", "n_words", odds.alias("odds"))
        .select("id", "n_words", F.transform("odds", lambda x: x / total).alias("shares"))
    )


def _rate(steps: list[list[float]]) -> Column:
    """The rate after the given steps, each projected onto the rates that aren't negative."""
    if not steps:
        return F.lit(1.0)
    held = F.from_json(F.lit(str(steps)), "array<array<double>>")

    def move(step: Column) -> Column:
        return F.aggregate(F.zip_with("shares", step, lambda p, g: p * g), F.lit(0.0), lambda a, x: a + x)

    return F.aggregate(held, F.lit(1.0), lambda rate, step: F.greatest(F.lit(0.0), rate - move(step)))


def fit_rates(shares: DataFrame, weights: list[float], keep_all: bool = True) -> DataFrame:
    """Add ``rate`` to a table of domain shares.

    With ``keep_all`` the targets are as large as it takes for no domain to shrink, so the mix is reached by repeating
    documents; else they add up to the words at hand. A domain without words, or with weight 0, is left as it is.
    """
    n = len(weights)

    def of_domain(i: int, rate: Column) -> Column:
        return F.coalesce(F.sum(rate * F.col("n_words") * F.col("shares")[i]), F.lit(0.0))

    have = list(shares.agg(*[of_domain(i, F.lit(1.0)) for i in range(n)]).first())
    usable = [i for i in range(n) if have[i] > 0 and weights[i] > 0]
    if not usable:
        return shares.withColumn("rate", F.lit(1.0))
    portion = sum(weights[i] for i in usable)
    total = max(have[i] * portion / weights[i] for i in usable) if keep_all else sum(have[i] for i in usable)
    target = [total * weights[i] / portion if i in usable else have[i] for i in range(n)]
    steps: list[list[float]] = []
    for _ in range(STEPS):
        now = shares.agg(*[of_domain(i, _rate(steps)) for i in range(n)]).first() if steps else have
        error = [(now[i] - target[i]) / have[i] if have[i] > 0 else 0.0 for i in range(n)]
        if math.sqrt(sum(e * e for e in error)) < CLOSE_ENOUGH:
            break
        steps.append(error)
    return shares.withColumn("rate", _rate(steps))


def mixing_rates(df: DataFrame, weights: Mapping[str, float], key: str = "doc_id", text: str = "text", label: str = "lang", keep_all: bool = True) -> DataFrame:
    """``id``, ``n_words``, ``shares`` (by domain name in order), ``rate`` and ``copies`` for each document of ``df``.

    ``copies`` is the rate rounded up or down by a hash of the key, so that the rates hold on average. Rows that share
    a key count as one document. A missing text has no words and shares no domain more than another.
    """
    domains = sorted(weights)
    words = learn_words(df, domains, key, text, label)
    shares = stored(domain_shares(df, words, len(domains), key, text), "domain_shares")
    chance = F.pmod(F.xxhash64(F.lit("copies"), "id"), F.lit(1 << 20)) / (1 << 20)
    least = 1 if keep_all else 0
    copies = F.greatest(F.lit(least), F.floor(F.col("rate") + chance)).cast("int")
    return fit_rates(shares, [weights[d] for d in domains], keep_all).withColumn("copies", copies)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document should occur for the corpus to have the wanted shares of languages."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    return mixing_rates(docs, LANGUAGE_WEIGHTS).withColumnRenamed("id", "doc_id")
