"""Passages that repeat across documents, exactly or with small edits.

Hashes of five-word runs, thinned so that any 28 equal words in a row still share one, are the seeds. A seed that occurs
more than once is matched with its first occurrence, which keeps the matches of a seed as few as its occurrences. The
matches between two documents are chained in order with a cost for gaps, through a Fenwick tree. Each chain is then
aligned word by word in both texts, which finds exact ends and skips small edits; after a larger difference the
alignment starts anew from the chain's next seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.neardup import whole_groups
from homeledger.llm.tables import stored
from homeledger.llm.words import SHINGLE_WORDS, blocks, runs

SEED_WINDOW = 24
#: The shortest passage, in words.
PASSAGE_WORDS = 50
#: Bytes of matched text that a byte of gap costs, and the bytes around a chain in which its ends are looked for first.
GAP_COST, MARGIN = 0.5, 1000
#: An edit may replace, drop or add up to this many words, and this many equal words must follow it.
EDIT_WORDS, RESUME_WORDS = 16, 3
ALIGNED = ("start", "end", "first_start", "first_end", "words", "equal")


def _seeds(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for first, last, hashes, starts, begins, ends in blocks(texts):
        of_block = runs(hashes, SHINGLE_WORDS)
        for i in range(last - first):
            a, b = starts[i], starts[i + 1] - SHINGLE_WORDS + 1
            values = of_block[a:b] if b > a else of_block[:0]
            if len(values) > SEED_WINDOW:
                windows = np.lib.stride_tricks.sliding_window_view(values, SEED_WINDOW)
                chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
            else:
                chosen = np.array([values.argmin()]) if len(values) else np.zeros(0, dtype=np.int64)
            # where a text repeats itself within a short distance, only the first of the equal seeds says something
            order = np.lexsort((chosen, values[chosen]))
            near = (np.diff(values[chosen[order]]) == 0) & (np.diff(chosen[order]) <= 2 * SEED_WINDOW)
            chosen = np.sort(chosen[order[np.concatenate([[True], ~near])]]) if len(chosen) else chosen
            at = chosen + a
            rows.append((values[chosen].view(np.int64), begins[at].astype(np.int32), ends[at + SHINGLE_WORDS - 1].astype(np.int32)))
    return pd.DataFrame(rows, columns=["seed", "start", "end"])


def chain(matches: np.ndarray) -> list[list[int]]:
    """Chain matches (start, end, first start, first end) that follow each other in both texts.

    A chain is worth the text it matches less the cost of its gaps; a match joins the chain before it if that pays.
    Returns the places in ``matches`` of each chain's members, in order.
    """
    n = len(matches)
    if n == 1:
        return [[0]]
    order = np.lexsort((matches[:, 2], matches[:, 0]))
    matches = matches[order]
    ends = np.sort(matches[:, 3])
    tree = [(0.0, -1)] * (n + 1)  # for each rank of an end in the first text: the best chain that ends up to there
    score, before = [0.0] * n, [-1] * n
    rank_of_end = np.searchsorted(ends, matches[:, 3]) + 1
    rank_of_start = np.searchsorted(ends, matches[:, 2], side="right")
    by_end, done = np.argsort(matches[:, 1], kind="stable"), 0
    for i in range(n):
        start, end, first_start, _ = (int(x) for x in matches[i])
        while done < n and matches[by_end[done], 1] <= start:
            j = int(by_end[done])
            value, k = (score[j] + GAP_COST * int(matches[j, 1] + matches[j, 3]), j), int(rank_of_end[j])
            while k <= n:
                tree[k] = max(tree[k], value)
                k += k & -k
            done += 1
        best, k = (0.0, -1), int(rank_of_start[i])
        while k:
            best = max(best, tree[k])
            k -= k & -k
        gain = best[0] - GAP_COST * (start + first_start)
        score[i] = end - start + max(0.0, gain)
        before[i] = best[1] if best[1] >= 0 and gain > 0 else -1
    found, used = [], [False] * n
    for i in sorted(range(n), key=score.__getitem__, reverse=True):
        members = []
        while i >= 0 and not used[i]:
            used[i] = True
            members.append(i)
            i = before[i]
        if members:
            found.append([int(k) for k in order[members[::-1]]])
    return found


def _chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    keys = ["doc_id", "first_id"]
    for rows in whole_groups(batches, keys):
        ids, spans = rows[keys].to_numpy(), rows[["start", "end", "first_start", "first_end"]].to_numpy()
        new_pair = np.concatenate([[True], (ids[1:] != ids[:-1]).any(axis=1)])
        shift = spans[:, 0] - spans[:, 2]
        # matches that go on at the same distance, as in exact copies, become one before the chaining
        follows = ~new_pair[1:] & (shift[1:] == shift[:-1]) & (spans[1:, 0] - spans[:-1, 1] < MARGIN)
        starts = np.flatnonzero(np.concatenate([[True], ~follows]))
        merged = spans[starts].copy()
        last = np.append(starts[1:], len(rows)) - 1
        merged[:, 1], merged[:, 3] = spans[last, 1], spans[last, 3]
        pairs = np.flatnonzero(new_pair[starts])
        found = []
        for a, b in zip(pairs, np.append(pairs[1:], len(starts)), strict=True):
            for members in chain(merged[a:b]):
                part = spans[np.concatenate([np.arange(starts[a + k], last[a + k] + 1) for k in members])]
                found.append((*ids[starts[a]], part[0, 0], part[:, 1].max(), part[0, 2], part[:, 3].max(), part[:, 0], part[:, 2]))
        yield pd.DataFrame(found, columns=[*keys, "start", "end", "first_start", "first_end", "seeds", "first_seeds"])


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences of one length share before they first differ."""
    at, step = 0, 64  # growing steps, so that many edits in long texts don't compare all that follows each time
    while at < len(a):
        differ = np.flatnonzero(a[at : at + step] != b[at : at + step])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 4 * step
    return len(a)


def extend(a: np.ndarray, b: np.ndarray, a_runs: np.ndarray, b_runs: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences go on alike from their starts: words of ``a``, of ``b``, and equal words.

    The runs are hashes of the ``RESUME_WORDS`` words from each place on.
    """
    i = j = equal = 0
    best = (0, 0, 0)
    while True:
        n = min(len(a) - i, len(b) - j)
        run = _alike(a[i : i + n], b[j : j + n])
        i, j, equal = i + run, j + run, equal + run
        if run >= RESUME_WORDS or not best[2]:
            best = (i, j, equal)
        if run == n:
            return best
        again = np.argwhere(a_runs[i : i + EDIT_WORDS + 1, None] == b_runs[None, j : j + EDIT_WORDS + 1])
        if not len(again):
            return best
        skip = again[again.sum(axis=1).argmin()]
        i, j = i + int(skip[0]), j + int(skip[1])


def _align(own: pd.DataFrame, first: pd.DataFrame) -> pd.Series:
    """The passages around the seeds of each chain, one for each stretch that aligns; null if more text is needed."""
    found = []
    edge = EDIT_WORDS + RESUME_WORDS
    for a, b in zip(own.itertuples(), first.itertuples(), strict=True):
        (x, xs, xe), (y, ys, ye) = ((w[2], w[4], w[5]) for w in (next(blocks([t.text.decode("utf-8", "replace")])) for t in (a, b)))
        x_runs, y_runs = runs(x, RESUME_WORDS), runs(y, RESUME_WORDS)
        rows, done = [], []
        for i, j in zip(np.searchsorted(xs, a.seeds).tolist(), np.searchsorted(ys, b.seeds).tolist(), strict=True):
            if any(a0 <= i <= a1 - SHINGLE_WORDS and b0 <= j <= b1 - SHINGLE_WORDS for a0, a1, b0, b1 in done):
                continue  # an aligned stretch has this seed
            on, on_first, equal = extend(x[i:], y[j:], x_runs[i:], y_runs[j:])
            before = x_runs[: max(0, i - RESUME_WORDS + 1)][::-1], y_runs[: max(0, j - RESUME_WORDS + 1)][::-1]
            back, back_first, equal_back = extend(x[:i][::-1], y[:j][::-1], *before)
            a0, a1, b0, b1 = i - back, i + on, j - back_first, j + on_first
            if (a.more_before and a0 <= edge) or (b.more_before and b0 <= edge) or (a.more_after and a1 >= len(x) - edge) or (b.more_after and b1 >= len(y) - edge):
                rows = None
                break
            if a1 > a0 and b1 > b0:
                rows.append((int(xs[a0]), int(xe[a1 - 1]), int(ys[b0]), int(ye[b1 - 1]), a1 - a0, (equal + equal_back) / max(a1 - a0, b1 - b0)))
                done.append((a0, a1, b0, b1))
        found.append(None if rows is None else [dict(zip(ALIGNED, r, strict=True)) for r in rows])
    return pd.Series(found, dtype=object)


def _aligned(rows: DataFrame, chains: DataFrame, margin: int | None) -> DataFrame:
    """Align each chain in the text up to ``margin`` bytes around it, or in the whole texts.

    ``found`` is null where an alignment comes to an end of that text and the document goes on.
    """
    chained = F.struct("doc_id", "first_id", "start", "first_start").alias("chain")
    sides = chains.select(F.col("doc_id").alias("of"), chained, F.lit(0).alias("side"), "start", "end", "seeds").union(
        chains.select("first_id", chained, F.lit(1), "first_start", "first_end", "first_seeds")
    )
    size = F.octet_length("text")
    begin = F.lit(0) if margin is None else F.greatest(F.col("start") - margin, F.lit(0))
    end = size if margin is None else F.least(F.col("end") + margin, size)
    part = F.struct(
        F.substring(F.col("text").cast("binary"), (begin + 1).cast("int"), (end - begin).cast("int")).alias("text"),
        F.transform("seeds", lambda at: at - begin).alias("seeds"),
        begin.cast("long").alias("begin"),
        (begin > 0).alias("more_before"),
        (end < size).alias("more_after"),
    )
    parts = sides.join(rows.where(F.col("text").isNotNull()), sides["of"] == rows["doc_id"]).select("chain", "side", part.alias("part"))
    both = parts.groupBy("chain").agg(*[F.max(F.when(F.col("side") == i, F.col("part"))).alias(c) for i, c in enumerate(("own", "first"))])
    align = F.pandas_udf(_align, "array<struct<start:long,end:long,first_start:long,first_end:long,words:long,equal:double>>")
    return both.select("chain", "own.begin", F.col("first.begin").alias("first_begin"), align("own", "first").alias("found"))


def repeated_passages(df: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``least_words`` words of which a document with a smaller key has a first occurrence.

    Returns ``doc_id``, ``start`` and ``end`` of the passage as byte offsets in the UTF-8 text, the same for the
    document that has it first (``first_id``, ``first_start``, ``first_end``), its ``words`` and the share of ``equal``
    ones. Passages of a document may overlap, but none lies inside another. Keys should be unique whole numbers. Missing and short texts have no
    passages, and repeats within a document are left alone.
    """
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = F.pandas_udf(_seeds, "seed array<long>, start array<int>, end array<int>")("text")
    seeds = rows.select("doc_id", found.alias("found")).select("doc_id", F.inline(F.arrays_zip("found.seed", "found.start", "found.end")))
    seeds = stored(seeds.toDF("doc_id", "seed", "start", "end"), "seeds")
    first = F.min(F.struct(F.col("doc_id").alias("first_id"), F.col("start").alias("first_start"), F.col("end").alias("first_end")))
    shared = seeds.groupBy("seed").agg(first.alias("first"), F.max("doc_id").alias("last_id")).where("last_id > first.first_id")
    matches = seeds.join(shared.select("seed", "first.*"), "seed").where("doc_id > first_id").drop("seed")
    matches = matches.repartition("doc_id", "first_id").sortWithinPartitions("doc_id", "first_id", "start", "first_start")
    chains = stored(
        matches.select("doc_id", "first_id", "start", "end", "first_start", "first_end").mapInPandas(
            _chains, "doc_id long, first_id long, start long, end long, first_start long, first_end long, seeds array<int>, first_seeds array<int>"
        ),
        "chains",
    )

    aligned = stored(_aligned(rows, chains, MARGIN), "aligned")
    longer = chains.join(aligned.where("found is null").select("chain.*"), ["doc_id", "first_id", "start", "first_start"], "left_semi")
    # two documents are compared as a whole once, however many chains they have
    seeds = F.array_sort(F.flatten(F.collect_list(F.arrays_zip("seeds", "first_seeds"))))
    extent = [F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_start").alias("first_start"), F.max("first_end").alias("first_end")]
    longer = longer.groupBy("doc_id", "first_id").agg(*extent, seeds.alias("both"))
    longer = stored(longer.select("*", F.col("both.seeds").alias("seeds"), F.col("both.first_seeds").alias("first_seeds")).drop("both"), "longer")
    if not longer.isEmpty():
        aligned = aligned.union(_aligned(rows, longer, None))
    found = (
        aligned.select("chain", "begin", "first_begin", F.explode("found").alias("at"))
        .where(F.col("at.words") >= least_words)
        .select(
            "chain.doc_id",
            (F.col("begin") + F.col("at.start")).alias("start"),
            (F.col("begin") + F.col("at.end")).alias("end"),
            "chain.first_id",
            (F.col("first_begin") + F.col("at.first_start")).alias("first_start"),
            (F.col("first_begin") + F.col("at.first_end")).alias("first_end"),
            "at.words",
            "at.equal",
        )
        .distinct()
    )
    # what lies inside another passage of the same document is an edit there, seen from another copy
    earlier = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "first_id", "first_start").rowsBetween(Window.unboundedPreceding, -1)
    return found.withColumn("covered", F.max("end").over(earlier)).where("covered is null or covered < end").drop("covered")


def _cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for text, cuts in zip(texts, spans, strict=True):
        data, parts, at = text.encode("utf-8", "replace"), [], 0
        for cut in sorted((c["start"], c["end"]) for c in cuts):
            if cut[0] > at:
                parts.append(data[at : cut[0]])
            at = max(at, cut[1])
        kept.append(b"".join([*parts, data[at:]]).decode("utf-8", "replace"))
    return pd.Series(kept, dtype=object)


def cut_passages(df: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the found passages cut out of its texts; every row stays, also one that loses its whole text."""
    spans = passages.groupBy(F.col("doc_id").alias("passages of")).agg(F.collect_set(F.struct("start", "end")).alias("passages found"))
    joined = df.join(spans, F.col(key) == F.col("passages of"), "left")
    cut = F.pandas_udf(_cut, "string")(F.coalesce(text, F.lit("")), F.coalesce("passages found", F.array().cast("array<struct<start:long,end:long>>")))
    return joined.withColumn(text, F.when(F.col("passages of").isNull(), F.col(text)).otherwise(cut)).select(*[f"`{c}`" for c in df.columns])


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the long passages that documents share with earlier ones."""
    return repeated_passages(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
