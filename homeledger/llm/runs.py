"""Stretches of a text that repeat one phrase over and over, found in one pass over its words.

A run of period ``q`` is a stretch in which words ``q`` apart are the same. The search follows diagonals: the lag from a
word to an earlier occurrence of it is a diagonal, whose match length grows by one with every further word that repeats
the one ``lag`` words before. When a diagonal ends, its run is reported if it is long enough.

Frequent words have very many earlier occurrences, nearly all of which lead nowhere. A reportable run always holds a
place where the last ``c`` words are repeated, ``c`` being the power of two from its period up, and the nearest earlier
occurrence of those ``c`` words is then exactly one period away. So only the nearest occurrence of each such context
counts, for contexts of 16, 32, 64 and more words, and work grows with the text times its logarithm.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.tables import carried

#: A run has at least so many words and so many periods.
MIN_WORDS = 24
MIN_PERIODS = 3
#: The shortest context. Runs of ``MIN_WORDS`` words with a period of up to half of it hold one repeated context.
CONTEXT = 16

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def repeated_contexts(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """``(word, lag, context)`` wherever the ``context`` words up to ``word`` stand ``lag`` words earlier too.

    Contexts get numbers, equal ones the same; two neighbouring numbers make the number of a context twice as long.
    """
    numbers: dict[str, int] = {}
    names = np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64)
    found, context = [], 1
    while len(names) > context:
        _, names = np.unique(names[:-context] * (len(words) + 1) + names[context:], return_inverse=True)
        context *= 2
        order = np.argsort(names, kind="stable")
        same = names[order[1:]] == names[order[:-1]]
        if not same.any():
            break
        if context >= CONTEXT:
            at, lag = order[1:][same], (order[1:] - order[:-1])[same]
            wanted = (lag <= context) & ((lag > context // 2) | (context == CONTEXT))
            found += [(int(i) + context - 1, int(q), context) for i, q in zip(at[wanted], lag[wanted], strict=True)]
    return sorted(found)


def find_runs(words: Sequence[str]) -> list[tuple[int, int, int]]:
    """All ``(start, length, period)`` of the longest possible runs, by start and period; words count from 0."""
    runs = []
    active: dict[int, int] = {}  # the match length of each diagonal that reached the last word

    def end(lags: dict[int, int], last: int) -> None:
        for lag, matched in lags.items():
            if matched + lag >= max(MIN_WORDS, MIN_PERIODS * lag):
                runs.append((last - matched - lag + 1, matched + lag, lag))

    last = -1
    for word, matches in groupby(repeated_contexts(words), key=itemgetter(0)):
        if word > last + 1:
            end(active, last)
            active = {}
        grown = {lag: active.pop(lag, context - 1) + 1 for _, lag, context in matches}
        end(active, word - 1)
        active, last = grown, word
    end(active, last)
    return sorted(runs, key=itemgetter(0, 2))


def _collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return " ".join(words)


def _runs_of(texts: pd.Series) -> pd.DataFrame:
    found = []
    for text in texts:
        words = WORD.findall(text or "")
        runs = find_runs(words) if len(words) >= MIN_WORDS else []
        found.append([*([r[i] for r in runs] for i in range(3)), _collapse(words, runs)])
    return pd.DataFrame(found, columns=["starts", "lengths", "periods", "text"])


def periodic_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the periodic runs of a text, and ``collapsed``, the text with one period left of each.

    ``runs`` holds ``start``, ``length`` and ``period`` in words, by start and period; runs may overlap. ``collapsed``
    joins the words that are left with single spaces. A missing text and one without words have no runs and an empty
    ``collapsed``. Columns of these names are replaced, all others and repeated rows stay.
    """
    search = F.pandas_udf(_runs_of, "starts array<long>, lengths array<long>, periods array<long>, text string")
    found = carried(df, *{"runs", "collapsed"} - {text.lower()}).withColumn("runs of text", search(F.col(f"`{text}`")))
    run = "transform(`runs of text`.starts, (s, i) -> named_struct('start', s, 'length', `runs of text`.lengths[i], 'period', `runs of text`.periods[i]))"
    return found.withColumn("runs", F.expr(run)).withColumn("collapsed", F.col("`runs of text`.text")).drop("runs of text")
