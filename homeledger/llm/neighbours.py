"""Approximate nearest neighbours by cosine: a neighbour graph built with NN-descent, and greedy search in it.

Every vector starts with its nearest ones inside random cells and inside a random part of all vectors, so that one far
from all others has neighbours too. In each round the nearest neighbours of a vector, and the nearest of those whose
neighbour it is, are introduced to each other, since neighbours of neighbours are likely neighbours. Only pairs that
improve a list leave the task. Queries walk the graph from themselves: again and again they look at the neighbours of
the nearest vectors found so far, until nothing new is near. For that the vectors lie in blocks, and a query visits a
block once a round with all it wants to know there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.neardup import whole_groups
from homeledger.llm.tables import stored
from homeledger.llm.words import mix

NEIGHBOURS = 20
#: Random ways to cut the vectors into cells, and about how many vectors a cell or a block has.
CUTS, CELL_ROWS = 6, 2048
#: Neighbours of either direction that a vector introduces to each other.
CIRCLE = 10
#: The graph is done when a round changes fewer than this share of its edges.
ROUNDS, SETTLED = 8, 0.05
#: Vectors that a search keeps; it looks behind each of them.
BEAM = 256
ROWS_AT_ONCE = 512


def _stack(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.float64)


def _unit(vectors: pd.Series) -> pd.Series:
    """Vectors of length 1 as 32-bit floats; null for those that have no direction."""
    found = np.full(len(vectors), None, dtype=object)
    sizes = np.array([0 if v is None else len(v) for v in vectors], dtype=int)
    for size in set(sizes[sizes > 0].tolist()):
        rows = np.flatnonzero(sizes == size)
        x = _stack(vectors.iloc[rows])
        usable = np.isfinite(x).all(axis=1) & (x != 0).any(axis=1)
        x = x[usable] / np.abs(x[usable]).max(axis=1, keepdims=True)  # keeps the squares of huge and tiny values in range
        x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype("<f4")
        found[rows[usable]] = [row.tobytes() for row in x]
    return pd.Series(found, dtype=object)


def _matrix(units, dtype: str = "<f4") -> np.ndarray:
    return np.frombuffer(b"".join(units), dtype=dtype).reshape(len(units), -1)


def _halves(units: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for row in _matrix(units).astype("<f2")] if len(units) else [], dtype=object)


def _cells(bits: int):
    def cells_of(units: pd.Series) -> pd.Series:
        x = _matrix(units)
        planes = np.random.Generator(np.random.PCG64(7)).standard_normal((x.shape[1], CUTS * bits))
        above = ((x @ planes) > 0).reshape(len(x), CUTS, bits)
        return pd.Series(list((above * (1 << np.arange(bits))).sum(axis=2) * CUTS + np.arange(CUTS)))

    return F.pandas_udf(cells_of, "array<long>")


def _within_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The nearest vectors of each one among those of its cell."""
    for rows in whole_groups(batches, ["cell", "part"]):
        for _, cell in rows.groupby(["cell", "part"], sort=False):
            ids, x = cell["id"].to_numpy(), _matrix(cell["unit"])
            k = min(NEIGHBOURS, len(ids) - 1)
            for first in range(0, len(ids) if k else 0, ROWS_AT_ONCE):
                scores = x[first : first + ROWS_AT_ONCE] @ x.T
                at = np.arange(len(scores))
                scores[at, first + at] = -np.inf
                near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                yield pd.DataFrame({"node": ids[first + at], "near": list(ids[near]), "score": list(np.take_along_axis(scores, near, axis=1))})


def _nearest_of_lists(nears: pd.Series, scores: pd.Series) -> pd.DataFrame:
    """Each row's nearest few different vectors, nearest first."""
    row = np.repeat(np.arange(len(nears)), [len(x) for x in nears])
    near, score = (np.concatenate([np.zeros(0, kind), *lists]).astype(kind) for kind, lists in (("i8", nears), ("f4", scores)))
    order = np.lexsort((-score, near, row))
    row, near, score = row[order], near[order], score[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (near[1:] != near[:-1])
    row, near, score = row[new], near[new], score[new]
    order = np.lexsort((near, -score, row))
    place = np.arange(len(row)) - np.searchsorted(row, row)
    order = order[place < NEIGHBOURS]
    ends = np.searchsorted(row[order], np.arange(1, len(nears)))
    if not len(nears):
        return pd.DataFrame({"near": [], "score": []}, dtype=object)
    return pd.DataFrame({"near": np.split(near[order], ends), "score": np.split(score[order], ends)})


def _introduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of vectors of one circle that are nearer than the farthest neighbour of the first."""
    for batch in batches:
        for first in range(0, len(batch), ROWS_AT_ONCE):
            rows = batch.iloc[first : first + ROWS_AT_ONCE]
            sizes = np.array([len(x) for x in rows["ids"]])
            filled = np.arange(sizes.max()) < sizes[:, None]
            ids, bars = np.zeros(filled.shape, "i8"), np.full(filled.shape, np.inf, "f4")
            ids[filled], bars[filled] = np.concatenate(rows["ids"].tolist()), np.concatenate(rows["bars"].tolist())
            units = _matrix(np.concatenate(rows["halves"].tolist()), "<f2")
            x = np.zeros((*filled.shape, units.shape[1]), "f4")
            x[filled] = units
            scores = x @ x.transpose(0, 2, 1)
            better = (scores > bars[:, :, None]) & filled[:, None, :] & (ids[:, :, None] != ids[:, None, :])
            circle, one, other = np.nonzero(better)
            yield pd.DataFrame({"node": ids[circle, one], "near": ids[circle, other], "score": scores[better].round(5)})


def _lists(rows: DataFrame) -> DataFrame:
    """One row per node with its nearest neighbours, from rows that hold lists of them."""
    both = rows.groupBy("node").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("near", "score")])
    return both.select("node", F.pandas_udf(_nearest_of_lists, "near array<long>, score array<float>")("near", "score").alias("list")).select("node", "list.*")


def _known_to(graph: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest vectors (``id``) that have a vector (``of``) in their lists."""
    edges = graph.select(F.col("node").alias("id"), F.inline(F.arrays_zip(F.col("near").alias("of"), F.col("score").alias("score"))))
    order = Window.partitionBy("of").orderBy(F.desc("score"), "id")
    return edges.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select("of", "id")


def neighbour_graph(vectors: DataFrame) -> DataFrame:
    """The nearest neighbours ``near`` of each ``node``, with ``score``, of a table of different unit vectors (``id``, ``unit``)."""
    n = vectors.count()
    bits = int(np.ceil(np.log2(max(1, n / CELL_ROWS))))  # few vectors share one cell, so all of them meet
    anywhere = -1 - F.pmod(F.xxhash64(F.lit("anywhere"), "id"), F.lit(max(1, n // CELL_ROWS)))
    cells = F.concat(_cells(bits)("unit"), F.array(anywhere)) if bits else F.array(anywhere)
    in_cells = vectors.select("id", "unit", F.explode(cells).alias("cell"))
    sizes = in_cells.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_ROWS)).alias("parts"))
    dealt = in_cells.join(sizes, "cell").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    dealt = dealt.select("id", "unit", "cell", "part").repartition("cell", "part").sortWithinPartitions("cell", "part")
    graph = stored(_lists(dealt.mapInPandas(_within_cells, "node long, near array<long>, score array<float>")), "graph")
    for _ in range(ROUNDS if bits else 0):
        bar = F.when(F.size("score") == NEIGHBOURS, F.element_at("score", -1)).otherwise(F.lit(-2.0)).cast("float")
        members = vectors.select("id", F.pandas_udf(_halves, "binary")("unit").alias("half")).join(graph.select(F.col("node").alias("id"), bar.alias("bar")), "id")
        circles = graph.select(F.col("node").alias("of"), F.explode(F.slice("near", 1, CIRCLE)).alias("id")).union(_known_to(graph, CIRCLE)).distinct()
        met = circles.join(members, "id").groupBy("of").agg(F.collect_list(F.struct("id", "half", "bar")).alias("c"))
        met = met.select(F.col("c.id").alias("ids"), F.col("c.half").alias("halves"), F.col("c.bar").alias("bars"))
        pairs = met.mapInPandas(_introduce, "node long, near long, score float")
        order = Window.partitionBy("node").orderBy(F.desc("score"), "near")
        pairs = pairs.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= NEIGHBOURS)
        merged = _lists(graph.select("node", "near", "score").union(pairs.select("node", F.array("near"), F.array("score"))))
        before = graph.select("node", F.col("near").alias("old"))
        graph = stored(merged.join(before, "node").select("node", "near", "score", F.size(F.array_except("near", "old")).alias("fresh")), "graph")
        if graph.agg(F.sum("fresh") / F.sum(F.size("near"))).first()[0] < SETTLED:
            break
    return graph.select("node", "near", "score")


def _block_of(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (mix(ids.astype("i8").view("u8")) % np.uint64(blocks)).astype("i8")


def _questions(blocks: int):
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What each query wants to know, one row for each block that it visits."""
        for batch in batches:
            for query, unit, scores, wanted in zip(batch["query"], batch["unit"], batch["scores"], batch["wanted"], strict=True):
                block = _block_of(wanted, blocks)
                order = np.argsort(block, kind="stable")
                visited, first = np.unique(block[order], return_index=True)
                bar = scores[-1] if len(scores) == BEAM else -2.0
                yield pd.DataFrame({"query": query, "unit": unit, "bar": bar, "block": visited, "wanted": np.split(wanted[order], first[1:])})

    return ask


def _answers(questions: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
    """The wanted vectors that are near enough to enter a query's beam, with their links."""
    found = []
    if len(questions) and len(nodes):
        order = np.argsort(nodes["id"].to_numpy())
        ids, x, links = nodes["id"].to_numpy()[order], _matrix(nodes["unit"])[order], nodes["links"].to_numpy()[order]
        for query, unit, bar, wanted in zip(questions["query"], _matrix(questions["unit"]), questions["bar"], questions["wanted"], strict=True):
            at = np.searchsorted(ids, wanted)
            scores = (x[at] * unit).sum(axis=1)  # the same sum for a pair each time, unlike a matrix product
            near = scores > bar
            found.append((np.full(near.sum(), query), ids[at[near]], scores[near], links[at[near]]))
    names = ["query", "id", "score", "links"]
    if not found:
        return pd.DataFrame(columns=names, dtype=object)
    return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found, strict=True)), strict=True)))


def _advance(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the nearest vectors of each query, and want the links of those that are new among them."""
    for batch in batches:
        rows = []
        for query, unit, ids, scores, new, new_scores, links in batch.itertuples(index=False):
            wanted = np.zeros(0, "i8")
            if new is not None:
                held, ids, scores = len(ids), np.concatenate([ids, new]), np.concatenate([scores, new_scores])
                best = np.lexsort((ids, -scores))[:BEAM]
                wanted = np.setdiff1d(np.concatenate([wanted, *[links[i - held] for i in best if i >= held]]), ids[best])
                ids, scores = ids[best], scores[best]
            rows.append((query, unit, ids, scores, wanted))
        yield pd.DataFrame(rows, columns=["query", "unit", "ids", "scores", "wanted"])


def search_graph(queries: DataFrame, vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """Walk the graph from each query (``node``, one of its vectors); returns ``query``, ``id`` and ``score``."""
    spark, blocks = vectors.sparkSession, max(1, vectors.count() // CELL_ROWS)
    known = _known_to(graph, NEIGHBOURS).groupBy("of").agg(F.collect_list("id").alias("known"))
    nothing = F.array().cast("array<long>")
    links = F.array_union(F.coalesce("near", nothing), F.coalesce("known", nothing)).alias("links")
    nodes = vectors.join(graph, F.col("id") == F.col("node"), "left").join(known, F.col("id") == F.col("of"), "left").select("id", "unit", links)
    block = F.pandas_udf(lambda ids: pd.Series(_block_of(ids.to_numpy(), blocks)), "long")
    # kept in place, so only questions and answers travel in each round
    nodes = stored(nodes, "links").withColumn("block", block("id")).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").persist()
    start = queries.join(nodes, F.col("node") == F.col("id"))
    walk = stored(start.select(F.col("id").alias("query"), "unit", F.array("id").alias("ids"), F.array(F.lit(1.0).cast("float")).alias("scores"), F.col("links").alias("wanted")), "walk")
    while walk.where(F.size("wanted") > 0).limit(1).count():
        asked = walk.where(F.size("wanted") > 0).mapInPandas(_questions(blocks), "query long, unit binary, bar float, block long, wanted array<long>")
        answers = asked.groupBy("block").cogroup(nodes.groupBy("block")).applyInPandas(_answers, "query long, id long, score float, links array<long>")
        new = answers.groupBy("query").agg(F.collect_list(F.struct("id", "score", "links")).alias("new"))
        told = walk.drop("wanted").join(new, "query", "left").select("query", "unit", "ids", "scores", "new.id", "new.score", "new.links")
        walk = stored(told.mapInPandas(_advance, "query long, unit binary, ids array<long>, scores array<float>, wanted array<long>"), "walk")
    nodes.unpersist()
    return walk.select("query", F.inline(F.arrays_zip(F.col("ids").alias("id"), F.col("scores").alias("score"))))


def cosine(a: Column, b: Column) -> Column:
    """The cosine of two vectors in double precision."""

    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        if not len(left):
            return pd.Series([], dtype=float)
        x, y = _stack(left), _stack(right)
        return pd.Series(np.einsum("ij,ij->i", x, y) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)))

    return F.pandas_udf(of, "double")(a, b)


def nearest_neighbours(df: DataFrame, is_query: Column, n: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``n`` nearest other rows of each row that ``is_query`` selects, by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller key. Vectors that are null or zero, or hold a null or a value that isn't finite, take no
    part. Equal directions count as one vector in the graph and are told apart again in the result. With no more than
    ``n`` other vectors, all of them are returned. All vectors must be of one length; keys should be unique.
    """
    rows = df.select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"), is_query.alias("asks"), F.pandas_udf(_unit, "binary")(F.col(vector)).alias("unit"))
    rows = stored(rows.where(F.col("unit").isNotNull()), "vectors")
    vectors = stored(rows.groupBy("unit").agg(F.min("vec_id").alias("id")).select("id", "unit"), "directions")
    members = rows.join(vectors, "unit").select("id", "vec_id", "vector", "asks")
    queries = members.where("asks").select(F.col("id").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query_vector"))
    found = search_graph(queries.select(F.col("query").alias("node")).distinct(), vectors, neighbour_graph(vectors))
    # of equal vectors the smallest keys win, and a query may have to leave out itself
    salted = members.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    for by in (["id", "salt"], ["id"]):
        salted = salted.withColumn("place", F.row_number().over(Window.partitionBy(*by).orderBy("vec_id"))).where(F.col("place") <= n + 1)
    answers = queries.join(found.select("query", "id", "score").withColumnRenamed("score", "about"), "query")
    close = Window.partitionBy("query_id").orderBy(F.desc("about"), "id")
    answers = answers.withColumn("place", F.row_number().over(close)).where(F.col("place") <= 2 * n + 2).drop("place")
    scored = answers.join(salted.select("id", "vec_id", "vector"), "id").where("vec_id <> query_id")
    scored = scored.select("query_id", "vec_id", cosine(F.col("query_vector"), F.col("vector")).alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= n).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 50) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched for among all."""
    return nearest_neighbours(spark.read.parquet(f"{base_dir}/embeddings.parquet"), F.col("vec_id") % every == 0)
