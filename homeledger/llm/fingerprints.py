"""Fingerprints of whole texts by consistent weighted sampling.

The terms of a text are its five-word shingles, weighted by how often they occur. For each of the fingerprint's places
every term draws a step ``r`` and a cost ``c`` from a gamma distribution of shape 2, and a shift ``b`` between 0 and 1;
the draws depend on the term and the place alone. The logarithm of the weight is rounded down to a grid with that step
and shift, and the term whose cost is least for its rounded weight wins. The place holds a hash of the winner and its
grid line. Two texts agree in a place with a probability equal to their generalised Jaccard similarity, the sum of the
smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from homeledger.llm.words import mix, shingles

PLACES = 64
TERMS_AT_ONCE = 256


@lru_cache(maxsize=1)
def _salts() -> np.ndarray:
    return mix(np.arange(1, PLACES + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))[:, None]


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Numbers above 0 and below 1 from the lower 32 bits of each value."""
    return (bits.astype(np.uint32) >> np.uint32(9)).astype(np.float32) * np.float32(2**-23) + np.float32(2**-24)


def _gamma(bits: np.ndarray) -> np.ndarray:
    """Draws from the gamma distribution of shape 2: the sum of two exponential ones."""
    return -np.log(_uniform(bits) * _uniform(bits >> np.uint64(32)))


def sample(terms: np.ndarray) -> np.ndarray:
    """The 16-bit samples of a text, given the hashes of its terms with repeats."""
    terms, weights = np.unique(terms, return_counts=True)
    logs, place = np.log(weights).astype(np.float32), np.arange(PLACES)
    least, winner, line = np.full(PLACES, np.inf, np.float32), np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.float32)
    for first in range(0, len(terms), TERMS_AT_ONCE):
        some = terms[first : first + TERMS_AT_ONCE]
        bits = mix(some ^ _salts())
        r = _gamma(bits)
        bits *= np.uint64(0x9E3779B97F4A7C15)
        bits ^= bits >> np.uint64(29)
        bits *= np.uint64(0xBF58476D1CE4E5B9)
        c = _gamma(bits ^ (bits >> np.uint64(32)))
        b = _uniform((bits * np.uint64(0x94D049BB133111EB)) >> np.uint64(32))
        lines = np.floor(logs[first : first + TERMS_AT_ONCE] / r + b)
        cost = np.log(c) - r * (lines - b + np.float32(1))
        best = cost.argmin(axis=1)
        won = cost[place, best] < least
        least[won], winner[won], line[won] = cost[place, best][won], some[best][won], lines[place, best][won]
    drawn = winner + line.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (mix(drawn + place.astype(np.uint64)) >> np.uint64(48)).astype(">u2")


def _fingerprints(texts: pd.Series) -> pd.Series:
    return pd.Series([sample(terms).tobytes().hex() if len(terms) else "" for terms in shingles(texts)], dtype=object)


def _likenesses(left: pd.Series, right: pd.Series) -> pd.Series:
    found = []
    for a, b in zip(left, right, strict=True):
        if a and b:
            places = [np.frombuffer(bytes.fromhex(x), dtype=">u2") for x in (a, b)]
            found.append(float((places[0] == places[1]).mean()))
        else:
            found.append(float(a == b))
    return pd.Series(found, dtype=float)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as hexadecimal digits, four for each place.

    Equal texts have equal fingerprints. A text of fewer than five words has its whole word sequence as its only term.
    A missing text and one without words have the empty fingerprint.
    """
    return F.pandas_udf(_fingerprints, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of places in which two fingerprints agree, from 0 to 1.

    An empty fingerprint is like another empty one and unlike all others; a missing one counts as empty.
    """
    return F.pandas_udf(_likenesses, "double")(F.coalesce(left, F.lit("")), F.coalesce(right, F.lit("")))
