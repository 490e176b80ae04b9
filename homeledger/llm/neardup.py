"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, and exact confirmation.

A document is its set of five-word shingles; two documents are linked if the sets' Jaccard similarity is 0.75 or more.

1. Documents with equal sets form a class, which one of them stands for from here on.
2. The MinHash signature has twelve chunks of six values. Each chunk is filed six times, every time with another value
   left out. Two signatures that differ in at most 23 values have, by the pigeonhole principle, a chunk with at most
   one difference, so they meet in a bucket. A pair right at the similarity limit differs in 18 values on average and
   is missed with a probability of about one in ten thousand.
3. Within buckets, documents with roughly similar signatures are put into one cluster.
4. Within clusters, full shingle sets are compared and the documents linked. No task gives out more than one link per
   document, however large the group.

Large buckets and clusters are cut into blocks, and every pair of blocks is a task of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.components import components
from homeledger.llm.tables import stored
from homeledger.llm.words import mix, shingles

CHUNKS, CHUNK_VALUES = 12, 6
VALUES = CHUNKS * CHUNK_VALUES
#: Signatures of a pair at the limit agree in 54 of 72 values, give or take 3.7.
LIKELY_VALUES = 40
SIMILARITY_PERCENT = 75
BUCKET_ROWS = 4096
CLUSTER_ROWS, CLUSTER_SHINGLES = 3000, 3_000_000

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(terms: np.ndarray) -> np.ndarray:
    """16 bits of the smallest of the set's values under each of the signature's permutations."""
    least = np.full(VALUES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for first in range(0, len(terms), 2048):
        np.minimum(least, (terms[first : first + 2048] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(48)).astype("<u2")


def _profiles(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for terms in shingles(texts):
        terms = np.unique(terms)
        digest = hashlib.blake2b(terms.tobytes(), digest_size=16).digest() if len(terms) else None
        rows.append((len(terms), digest, signature(terms).tobytes() if len(terms) else None))
    return pd.DataFrame(rows, columns=["n_shingles", "digest", "signature"])


def _bucket_keys(signatures: pd.Series) -> pd.Series:
    values = np.frombuffer(b"".join(signatures), dtype="<u2").astype(np.uint64).reshape(-1, CHUNKS, CHUNK_VALUES)
    keys = np.zeros((len(values), CHUNKS, CHUNK_VALUES), dtype=np.uint64)
    keys += np.arange(1, VALUES + 1, dtype=np.uint64).reshape(CHUNKS, CHUNK_VALUES)
    for left_out in range(CHUNK_VALUES):
        for i in range(CHUNK_VALUES):
            if i != left_out:
                keys[:, :, left_out] = mix(keys[:, :, left_out] * np.uint64(31) + values[:, :, i])
    return pd.Series(list(keys.reshape(-1, VALUES).view(np.int64)))


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut sorted batches anew so that no group of equal keys is split."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        last = batch[keys].iloc[-1]
        start = int((batch[keys] != last).any(axis=1).to_numpy()[::-1].argmax())
        start = len(batch) - start if start else 0
        if start or (held and (held[-1][keys].iloc[-1] != last).any()):
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def _group_starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    values = rows[keys].to_numpy()
    return np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))


def _likely_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each document of a bucket to the first one of its cluster there, by signature."""
    for rows in whole_groups(batches, ["key", "i", "j"]):
        values = np.frombuffer(b"".join(rows["signature"]), dtype="<u2").reshape(-1, VALUES)
        ids, starts = rows["doc_id"].to_numpy(), _group_starts(rows, ["key", "i", "j"])
        sizes = np.diff(np.append(starts, len(rows)))
        heads = np.repeat(starts, sizes)
        alike = (values == values[heads]).sum(axis=1) >= LIKELY_VALUES
        a, b = [ids[alike]], [ids[heads[alike]]]
        unsure = np.unique(np.searchsorted(starts, np.flatnonzero(~alike), side="right") - 1)
        for g in unsure:
            open_ = np.arange(starts[g], starts[g] + sizes[g])
            while len(open_):
                root, open_ = open_[0], open_[1:]
                queue = [root]
                while queue and len(open_):
                    hit = (values[open_] == values[queue.pop()]).sum(axis=1) >= LIKELY_VALUES
                    found, open_ = open_[hit], open_[~hit]
                    queue.extend(found)
                    a.append(ids[found])
                    b.append(np.full(len(found), ids[root]))
        links = pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})
        yield links[links["a"] != links["b"]].drop_duplicates()


def linked_sets(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the first set that it reaches over pairs of sufficient similarity."""
    n = len(sets)
    root = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    new = np.concatenate([[True], values[order][1:] != values[order][:-1]])
    starts = np.flatnonzero(new)
    code = np.empty(len(values), dtype=np.int64)
    code[order] = np.cumsum(new) - 1
    holders, often = owner[order], np.diff(np.append(starts, len(values)))
    first = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(1, n):
        codes = code[first[i] : first[i + 1]]
        codes = codes[often[codes] > 1]
        if not len(codes):
            continue
        lengths = often[codes]
        at = np.repeat(starts[codes] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        shared = np.bincount(holders[at], minlength=n)[:i]
        near = np.flatnonzero(100 * shared >= SIMILARITY_PERCENT * (sizes[:i] + sizes[i] - shared))
        if len(near):
            joined = np.unique(root[near])
            root[np.isin(root, joined)] = joined[0]
            root[i] = joined[0]
    return root


def _confirmed_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Link each document of a cluster to the first one that it reaches over confirmed pairs."""
    for rows in whole_groups(batches, ["cluster", "i", "j"]):
        sets, ids = [np.unique(s) for s in shingles(rows["text"])], rows["doc_id"].to_numpy()
        starts = _group_starts(rows, ["cluster", "i", "j"])
        roots = np.concatenate([a + linked_sets(sets[a:b]) for a, b in zip(starts, np.append(starts[1:], len(rows)), strict=True)])
        links = pd.DataFrame({"a": ids, "b": ids[roots]})
        yield links[links["a"] != links["b"]]


def _in_blocks(rows: DataFrame, blocks) -> DataFrame:
    """Give each row the pairs of blocks that it belongs to, as ``i`` and ``j``; with one block that is 0 and 0."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)
    pairs = F.transform(others, lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    return rows.withColumn("blocks", blocks.cast("int")).select("*", F.inline(F.when(F.col("blocks") > 1, pairs).otherwise(alone))).drop("blocks")


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``df``.

    The component is the smallest key that a document reaches over links; that document is kept. A text of fewer than
    five words has its word sequence as its only shingle. A missing text or one without words is linked with nothing.
    Keys should be unique whole numbers; rows that share a key count as copies of one document only if texts agree.
    A row without a key stands for no group; its ``kept`` is null.
    """
    profile = F.pandas_udf(_profiles, "n_shingles long, digest binary, signature binary")
    rows = df.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    profiles = stored(rows.select("doc_id", profile("text").alias("profile")).select("doc_id", "profile.*"), "profiles")
    classes = stored(
        profiles.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("of")).select("digest", "of.*"),
        "classes",
    )

    keys = F.explode(F.pandas_udf(_bucket_keys, "array<long>")("signature"))
    buckets = classes.select("doc_id", keys.alias("key")).withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    filed = _in_blocks(buckets, F.ceil(F.col("n") / BUCKET_ROWS)).drop("n").join(classes.select("doc_id", "signature"), "doc_id")
    filed = filed.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "doc_id")
    clusters = stored(components(filed.mapInPandas(_likely_links, "a long, b long")), "clusters")

    sized = clusters.join(classes.select("doc_id", "n_shingles"), clusters["node"] == classes["doc_id"]).select("doc_id", F.col("component").alias("cluster"), "n_shingles")
    blocks = sized.groupBy("cluster").agg(F.greatest(F.ceil(F.count("*") / CLUSTER_ROWS), F.ceil(F.sum("n_shingles") / CLUSTER_SHINGLES)).alias("n"))
    members = _in_blocks(sized.join(blocks, "cluster"), F.when(F.col("n") > 1, 2 * F.col("n")).otherwise(1))
    compared = members.select("doc_id", "cluster", "i", "j").join(rows, "doc_id")
    compared = compared.repartition("cluster", "i", "j").sortWithinPartitions("cluster", "i", "j", "doc_id")
    linked = components(compared.mapInPandas(_confirmed_links, "a long, b long"))

    found = classes.join(linked, classes["doc_id"] == linked["node"], "left").select("digest", F.coalesce("component", "doc_id").alias("component_id"))
    return (
        profiles.select("doc_id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the near-duplicate groups of all documents and the one document of each that stays."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
