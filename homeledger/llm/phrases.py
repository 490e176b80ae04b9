"""Collocations: phrases whose words stand together more often than their parts would suggest.

Phrases are counted in suffix trees cut at four words. Every word starts a suffix, which ends with the fourth word or at
the end of its piece of text. A suffix is sent on once, not once for each phrase that it starts with. Suffixes are
dealt to groups by their first word, and by more of their words where a prefix alone would exceed a group's memory. Each
group builds its part of the tree by itself: it sorts its suffixes and adds up the leaves below every node.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.tables import stored
from homeledger.llm.words import mix

MOST_WORDS = 4
#: A phrase of fewer occurrences is no candidate.
MIN_COUNT = 30
#: A longer phrase with this share of a phrase's occurrences, in percent, replaces it.
COVERED_PCT = 80
#: How much text a group's suffixes may come from, and how many words a task holds before it sends their suffixes on.
GROUP_BYTES = 16 << 20
WORDS_HELD = 4_000_000
#: Texts are split into words in blocks of about this many bytes.
BLOCK_BYTES = 1 << 22
#: Words per group in the sample that shows which prefixes are too frequent for one group.
SAMPLED_WORDS = 1000

#: Ends of pieces become line feeds, tabs become spaces and A-Z lower case.
_BYTES = bytearray(range(256))
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
for _end in b".,;:!?\x0a\x0b\x0c\x0d":
    _BYTES[_end] = ord("\n")
_BYTES[ord("\t")] = ord(" ")


class Suffixes:
    """The word sequence of many texts as numbers, 0 for the end of a piece, and the suffixes in it."""

    def __init__(self) -> None:
        self.numbers = {b"\n": 0, b"": -1}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, texts: list[bytes]) -> None:
        words = b"\n".join([*texts, b""]).translate(_BYTES).replace(b"\n", b" \n ").split(b" ")
        numbers = self.numbers
        ids = np.fromiter((numbers.setdefault(w, len(numbers) - 1) for w in words), dtype=np.int32, count=len(words))
        self.parts.append(ids[ids >= 0])
        self.size += len(self.parts[-1])

    def table(self) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """The words by number, the distinct suffixes as rows of numbers filled up with 0, and their counts."""
        ids = np.concatenate([*self.parts, np.zeros(MOST_WORDS - 1, dtype=np.int32)])
        rows = np.lib.stride_tricks.sliding_window_view(ids, MOST_WORDS)
        rows = rows[rows[:, 0] != 0]
        for i in range(2, MOST_WORDS):
            rows[:, i] *= rows[:, i - 1] != 0
        words = [b"", *list(self.numbers)[2:]]
        return words, *merged(rows, np.ones(len(rows), dtype=np.int64))


def merged(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort rows of four numbers and add up the counts of equal ones."""
    if not len(rows):
        return rows, counts
    pairs = [rows[:, i].astype(np.int64) << 32 | rows[:, i + 1] for i in (0, 2)]
    order = np.lexsort(pairs[::-1])
    left, right = pairs[0][order], pairs[1][order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return rows[order[first]], np.add.reduceat(counts[order], first)


def prefix_hashes(words: list[bytes], rows: np.ndarray) -> np.ndarray:
    """A hash of the first word, of the first two words and so on, of every row."""
    of_word = np.fromiter((zlib.crc32(w) for w in words), dtype=np.uint64, count=len(words))
    hashes, last = np.zeros(rows.shape, dtype=np.uint64), np.uint64(1)
    for i in range(rows.shape[1]):
        last = hashes[:, i] = mix(last * np.uint64(0x9E3779B97F4A7C15) + of_word[rows[:, i]])
    return hashes


def _suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    held: dict[str, Suffixes] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            block, size = [], 0
            for text in texts:
                block.append(text.encode("utf-8", "replace"))
                size += len(block[-1])
                if size >= BLOCK_BYTES:
                    held.setdefault(lang, Suffixes()).add(block)
                    block, size = [], 0
            held.setdefault(lang, Suffixes()).add(block)
            if sum(s.size for s in held.values()) >= WORDS_HELD:
                for name in list(held):
                    yield name, *held.pop(name).table()
    for name in list(held):
        yield name, *held.pop(name).table()


def _prefix_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, words, rows, counts in _suffixes(batches):
        hashes = prefix_hashes(words, rows)[:, :-1]
        found, at = np.unique(hashes[rows[:, :-1] != 0], return_inverse=True)
        total = np.bincount(at, np.broadcast_to(counts[:, None], hashes.shape)[rows[:, :-1] != 0], minlength=len(found))
        yield pd.DataFrame({"prefix": found.view(np.int64), "count": total.astype(np.int64)})


def _dealt(split: np.ndarray, groups: int):
    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for lang, words, rows, counts in _suffixes(batches):
            hashes = prefix_hashes(words, rows)
            key = hashes[:, 0]
            going = np.ones(len(rows), dtype=bool)
            for i in range(1, MOST_WORDS):
                going &= np.isin(hashes[:, i - 1], split) & (rows[:, i] != 0)
                key = np.where(going, hashes[:, i], key)
            group = (key % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            starts = np.flatnonzero(np.diff(group[order], prepend=-1))
            for at in np.split(order, starts[1:]) if len(order) else []:
                used, local = np.unique(rows[at], return_inverse=True)
                table = local.reshape(-1, MOST_WORDS).T.astype("<i4")
                row = (lang, group[at[0]], b"\n".join(words[i] for i in used), table.tobytes(), counts[at].tobytes())
                yield pd.DataFrame([row], columns=["lang", "group", "words", "suffixes", "counts"])

    return deal


def _subtree(split: np.ndarray, min_count: int):
    def build(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        numbers, tables = {b"": 0}, []
        for names, suffixes in zip(parts["words"], parts["suffixes"], strict=True):
            ids = np.array([numbers.setdefault(w, len(numbers)) for w in names.split(b"\n")], dtype=np.int32)
            tables.append(ids[np.frombuffer(suffixes, dtype="<i4").reshape(MOST_WORDS, -1).T])
        rows, counts = merged(np.concatenate(tables), np.concatenate([np.frombuffer(c, dtype=np.int64) for c in parts["counts"]]))
        words = list(numbers)
        hashes = prefix_hashes(words, rows)
        found = [("", int(counts.sum()))]
        new = np.zeros(len(rows), dtype=bool)
        new[0] = True
        for i in range(MOST_WORDS):
            new[1:] |= rows[1:, i] != rows[:-1, i]
            nodes = np.flatnonzero(new)
            totals = np.add.reduceat(counts, nodes)
            wanted = (rows[nodes, i] != 0) & ((totals >= min_count) | np.isin(hashes[nodes, i], split))
            for node, total in zip(nodes[wanted], totals[wanted], strict=True):
                found.append((b" ".join(words[w] for w in rows[node, : i + 1]).decode(), int(total)))
        return pd.DataFrame([(key[0], *x) for x in found], columns=["lang", "phrase", "count"])

    return build


def phrase_counts(df: DataFrame, lang: str = "lang", text: str = "text", min_count: int = MIN_COUNT, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(lang, phrase, count)`` of all phrases of up to four words that occur ``min_count`` times in a language.

    A-Z count as lower case. Phrases don't reach across ``.,;:!?`` and line ends. Occurrences may overlap. The empty
    phrase stands for all words of a language. A missing language is ``und``; missing texts have no words.
    """
    texts = df.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // group_bytes) or 1
    split = np.zeros(0, dtype=np.uint64)
    if groups > 1:
        # Prefixes that would fill a group, as found in a sample; they only decide where suffixes go. There are at most
        # three times as many as groups, at 8 bytes each.
        sample = texts.sample(min(1.0, SAMPLED_WORDS * groups * 6 / size), seed=1).mapInPandas(_prefix_counts, "prefix long, count long")
        frequent = sample.groupBy("prefix").agg(F.sum("count").alias("count")).where(F.col("count") > SAMPLED_WORDS)
        split = np.array([r["prefix"] for r in frequent.collect()], dtype=np.int64).view(np.uint64)
    dealt = texts.mapInPandas(_dealt(split, groups), "lang string, group long, words binary, suffixes binary, counts binary")
    nodes = dealt.groupBy("lang", "group").applyInPandas(_subtree(split, min_count), "lang string, phrase string, count long")
    # the nodes of split prefixes, and the root, have a part of their count in each of several groups
    return nodes.groupBy("lang", "phrase").agg(F.sum("count").alias("count")).where((F.col("count") >= min_count) | (F.col("phrase") == ""))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(counts: DataFrame, covered_pct: int = COVERED_PCT) -> DataFrame:
    """Score the phrases of two words and more of a table of phrase counts; those that a longer one covers are left out.

    A phrase of count ``a`` that is cut into parts of counts ``l`` and ``r`` scores ``2000000 * a / (l + r)``, rounded
    down; its lowest-scoring cut counts, the first of equal ones. Returns ``lang``, ``phrase``, ``a``, ``l``, ``r``,
    ``n``, the number of words of the language, and ``score``.
    """
    phrases = counts.withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words")).where("size > 1")
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("count").alias("r"))
    score = F.expr("cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = phrases.where("size > 2").select("lang", F.col("count").alias("longer"), F.explode(inner).alias("phrase"))
    covers = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    covered = F.col("longer").cast("decimal(19, 0)") * 100 >= F.col("a").cast("decimal(19, 0)") * covered_pct
    kept = lowest.join(covers, ["lang", "phrase"], "left").where(F.coalesce(~covered, F.lit(True)))
    totals = counts.where("phrase = ''").select("lang", F.col("count").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, base_dir: str, top: int = 2000) -> DataFrame:
    """The highest-scoring phrases of each language of all documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = collocations(stored(phrase_counts(docs), "phrase_counts")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
