"""Even shards of a table from a consistent-hash ring with virtual nodes and bounded loads.

The ring is cut into equal cells. Every shard owns many short arcs of it, each ending at one of its virtual nodes. A
row lies in the cell of its key's hash and belongs to the arc's shard; rows that a full shard can't take continue
clockwise to the next shard with room. Shards may hold the row count divided by their number, rounded up for as many
as the remainder asks, so counts differ by at most one and most rows stay where the plain ring puts them.

Only the number of rows per cell, a table of fixed size, is looked at to plan the overflow; rows are then numbered
within their cell and find their shard in that plan.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.llm.tables import carried, lookup

CELL_BITS = 14
VIRTUAL_NODES = 64


def ring_owners(spark: SparkSession, n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[int]:
    """The shard that owns each cell: the one whose virtual node comes next, clockwise.

    A shard's virtual nodes don't depend on how many shards there are, so one more shard takes cells only into itself.
    """
    nodes = (
        spark.range(n_shards * virtual_nodes)
        .select(_cell(F.xxhash64(F.lit("virtual node"), "id")).alias("cell"), F.floor(F.col("id") / virtual_nodes).alias("shard"))
        .groupBy("cell")
        .agg(F.min("shard").alias("shard"))
        .orderBy("cell")
        .collect()
    )
    cells = [r["cell"] for r in nodes]
    return [int(nodes[bisect_left(cells, c) % len(nodes)]["shard"]) for c in range(1 << CELL_BITS)]


def _cell(position: Column) -> Column:
    return F.shiftrightunsigned(position, 64 - CELL_BITS).cast("int")


def plan_overflow(counts: dict[int, int], owners: list[int], n_shards: int) -> list[dict]:
    """Which shard takes which rows of each cell, as ranges of row numbers with the first slot of each range.

    Every shard first takes rows of its own cells in ring order. What doesn't fit goes on clockwise, in ring order too.
    """
    total = sum(counts.values())
    room = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    slots = [0] * n_shards
    plan, waiting = [], []

    def take(cell: int, first: int, last: int, shard: int) -> int:
        n = min(last - first, room[shard])
        if n > 0:
            plan.append({"cell": cell, "first": first, "last": first + n, "shard": shard, "slot": slots[shard]})
            room[shard] -= n
            slots[shard] += n
        return first + max(n, 0)

    for cell in sorted(counts):
        left = take(cell, 0, counts[cell], owners[cell])
        if left < counts[cell]:
            waiting.append((cell, left))
    changes = [c for c in range(len(owners)) if owners[c] != owners[c - 1]] or [0]
    for cell, first in waiting:
        step = bisect_left(changes, cell)
        while first < counts[cell]:
            first = take(cell, first, counts[cell], owners[changes[step % len(changes)]])
            step += 1
    return plan


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the place within the shard counted from 0; such columns are replaced.

    The key should tell rows apart. Rows with the same key, null included, share a place on the ring and are numbered
    in no fixed order. An empty table stays empty.
    """
    spark = df.sparkSession
    position = F.xxhash64(F.col(key))
    counts = {r["cell"]: r["count"] for r in df.groupBy(_cell(position).alias("cell")).count().collect()}
    plan = lookup(spark, plan_overflow(counts, ring_owners(spark, n_shards), n_shards), "cell int, first long, last long, shard int, slot long")

    rows = carried(df, "shard", "slot").select(F.struct("*").alias("row"), position.alias("position"), _cell(position).alias("cell"))
    number = F.row_number().over(Window.partitionBy("cell").orderBy("position", F.col(f"row.`{key}`"))) - 1
    numbered = rows.withColumn("number", number.cast("long"))
    found = (numbered["cell"] == plan["cell"]) & (numbered["number"] >= plan["first"]) & (numbered["number"] < plan["last"])
    # the plan has a row per cell and per change of shard, whatever the size of the table
    return numbered.join(F.broadcast(plan), found).select(
        "row.*", plan["shard"], (plan["slot"] + numbered["number"] - plan["first"]).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str, n_shards: int = 40) -> DataFrame:
    """Deal all documents into shards of equal row count, with the size and checksum of each text."""
    text = F.col("text")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return assign_shards(docs, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
