"""Document quality from heuristics that vote, a model of how far to trust them, and a linear scorer.

Simple heuristics call a text good or bad or abstain. Expectation-maximisation estimates how often each of them is
right, without any labels, from how often each pattern of votes occurs. The resulting probabilities are the labels that
a logistic scorer over hashed byte pairs is trained with; the scorer then rates every text.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.llm.tables import stored

FEATURE_BITS = 11
#: About this many texts, chosen by a hash of the key, train the scorer.
TRAINING_ROWS = 6000
EPOCHS, LEARNING_RATE = 300, 0.5
GOOD, BAD, ABSTAIN = 1, -1, 0
#: Insults that make a text unfit however well it is written.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: A text is as varied as its least varied run of so many words.
VARIETY_WORDS = 200
MARKS = "#$%&*<>{}=\\|"


def judge(value: float, good: float, bad: float) -> int:
    return GOOD if value <= good else BAD if value >= bad else ABSTAIN


def least_variety(words: list[str], run: int = VARIETY_WORDS) -> float:
    """The share of different words in that run of neighbouring words which repeats itself most."""
    counts = Counter(words[:run])
    least = different = len(counts)
    for gone, new in zip(words, words[run:], strict=False):
        if gone != new:
            different += not counts[new]
            counts[new] += 1
            counts[gone] -= 1
            different -= not counts[gone]
            least = min(least, different)
    return least / min(len(words), run)


def votes(text: str) -> tuple[int, ...]:
    """What each heuristic says about a text; a text without a word is bad to all of them."""
    words = text.split()
    n = len(words)
    if not n:
        return (BAD,) * 6
    marks = sum(map(text.count, MARKS)) / n
    shouts = sum(map(str.isupper, words)) / n
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False)) / n
    short = sum(len(w) < 4 for w in words) / n
    variety = least_variety(words)
    exclaims = text.count("!") / n
    return (
        judge(marks, 0.02, 0.15),
        judge(shouts, 0.1, 0.3),
        judge(repeats, 0.05, 0.2),
        judge(-short, -0.2, -0.1) if n >= 20 else ABSTAIN,
        judge(-variety, -0.5, -0.25) if n >= 20 else ABSTAIN,
        judge(exclaims, 0.05, 0.2),
    )


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability that a text with each pattern of votes is good, by expectation-maximisation.

    Heuristics are taken to err independently given the true class. The start doubts a text that any of them calls bad,
    as a text usually has one fault, not all.
    """
    good = np.where((patterns == BAD).any(axis=1), 0.2, 0.9)
    for _ in range(rounds):
        sides = []
        for belief in (good, 1 - good):
            weight = counts * belief
            shares = np.stack([((patterns == v) * weight[:, None]).sum(axis=0) + 1.0 for v in (BAD, ABSTAIN, GOOD)])
            rates = np.log(shares / shares.sum(axis=0))
            sides.append(np.log(weight.sum() + 1) + rates[patterns + 1, np.arange(patterns.shape[1])].sum(axis=1))
        good = 1 / (1 + np.exp(np.clip(sides[1] - sides[0], -50, 50)))
    return good


def features(text: str) -> np.ndarray:
    """Hashed counts of neighbouring bytes, damped and scaled to length 1, and a constant."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    pairs = ((data[:-1] * np.uint32(256) + data[1:]) * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
    found = np.sqrt(np.bincount(pairs, minlength=1 << FEATURE_BITS))
    return np.append(found / max(1.0, np.linalg.norm(found)), 1.0).astype(np.float32)


def train_scorer(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression on soft labels, with steps scaled by each weight's past gradients."""
    weights, seen = np.zeros(rows.shape[1], dtype=np.float32), np.full(rows.shape[1], 1e-8, dtype=np.float32)
    for _ in range(EPOCHS):
        slope = rows.T @ (1 / (1 + np.exp(-(rows @ weights))) - labels) / len(rows) + 1e-6 * weights
        seen += slope * slope
        weights -= LEARNING_RATE * slope / np.sqrt(seen)
    return weights


@lru_cache(maxsize=1)
def _insult():
    return re.compile(r"\b(?:" + "|".join(INSULTS) + r")\b", re.IGNORECASE)


def _votes(texts: pd.Series) -> pd.Series:
    return pd.Series([list(votes(t or "")) for t in texts])


def _features(texts: pd.Series) -> pd.Series:
    return pd.Series([features(t or "").tobytes() for t in texts])


def learn_quality(df: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """The scorer's weights, learnt from the votes on all texts and the content of a bounded share of them."""
    cast = stored(df.select(F.col(key).alias("id"), F.pandas_udf(_votes, "array<int>")(F.col(text)).alias("votes")), "votes")
    patterns = cast.groupBy("votes").count().collect()  # at most three to the power of the number of heuristics
    if not patterns:
        return np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
    counts = np.array([r["count"] for r in patterns])
    good = fit_votes(np.array([r["votes"] for r in patterns]), counts)
    belief = {tuple(r["votes"]): g for r, g in zip(patterns, good, strict=True)}
    share = min(1.0, TRAINING_ROWS / counts.sum())
    chosen = df.where(F.pmod(F.xxhash64(F.lit("quality"), F.col(key)), F.lit(1 << 20)) < share * (1 << 20))
    rows = chosen.select(F.pandas_udf(_votes, "array<int>")(F.col(text)).alias("votes"), F.pandas_udf(_features, "binary")(F.col(text)).alias("x")).collect()
    if not rows:
        return np.zeros((1 << FEATURE_BITS) + 1, dtype=np.float32)
    return train_scorer(np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in rows]), np.array([belief[tuple(r["votes"])] for r in rows], dtype=np.float32))


def quality_of(text: Column, weights: np.ndarray) -> Column:
    """A struct of the scorer's probability that a text is good, and whether it insults."""

    def rate(texts: pd.Series) -> pd.DataFrame:
        scores = [float(1 / (1 + np.exp(-(features(t or "") @ weights)))) if t else 0.0 for t in texts]
        return pd.DataFrame({"score": scores, "toxic": [bool(t and _insult().search(t)) for t in texts]})

    return F.pandas_udf(rate, "score double, toxic boolean")(text)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, whether it insults, and whether it should be kept.

    Missing and empty texts score 0 and aren't kept.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    rated = docs.select("doc_id", quality_of(F.col("text"), learn_quality(docs)).alias("quality")).select("doc_id", "quality.*")
    return rated.withColumn("kept", (F.col("score") >= 0.5) & ~F.col("toxic"))
