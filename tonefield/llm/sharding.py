"""Resharding a document table by minimum-cost flow.

Old shards supply their bytes, new shards take up to their capacity, and moving a byte between two
shards has a cost. The cheapest flow says how many bytes go from each old to each new shard. Documents
are grouped into small blocks by a hash; whole blocks are dealt out to follow that flow, and only shards
that gain or lose a block are rewritten.

The driver solves the flow over shards and deals out ``shards x BLOCKS`` block sizes at most, however
large the table is. Defined results: a null text has size 1 like an empty one; a null old shard is a
shard of its own; rows that are equal in every column stay separate; an empty table gives no rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonefield.session import fresh_location
from tonefield.sources.tables import read_table

#: Blocks of an old shard: the sizes of new shards are even to within a part of one.
BLOCKS = 1024
FILE_BYTES = 128 << 20


def cheapest_flow(
    supply: dict, capacity: dict, cost: Callable[[object, object], float]
) -> dict[tuple, int]:
    """Amounts to send from each supplier to each taker at the lowest total cost.

    Capacities must add up to the supplies at least. Shortest augmenting paths: amounts already sent
    can be taken back at their own cost, so each path is the cheapest way to place more.
    """
    sent: dict[tuple, int] = defaultdict(int)
    left, room = dict(supply), dict(capacity)
    while any(left.values()):
        # Cheapest known way to reach each shard, and the step that led there.
        reach = {("old", i): (0.0, None) for i in left if left[i]}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in capacity:
                    a, b, price = ("old", i), ("new", j), cost(i, j)
                    if a in reach and reach[a][0] + price < reach.get(b, (float("inf"),))[0] - 1e-9:
                        reach[b], changed = (reach[a][0] + price, a), True
                    if b in reach and sent[i, j] and reach[b][0] - price < reach.get(a, (float("inf"),))[0] - 1e-9:
                        reach[a], changed = (reach[b][0] - price, b), True
        end = min((("new", j) for j in capacity if room[j] and ("new", j) in reach), key=lambda x: reach[x][0])
        path, node = [end], reach[end][1]
        while node:
            path.append(node)
            node = reach[node][1]
        path.reverse()
        steps = list(zip(path, path[1:]))
        back = [sent[b[1], a[1]] for a, b in steps if a[0] == "new"]
        amount = min([left[path[0][1]], room[end[1]], *back])
        for a, b in steps:
            if a[0] == "old":
                sent[a[1], b[1]] += amount
            else:
                sent[b[1], a[1]] -= amount
        left[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: v for k, v in sent.items() if v}


def deal_blocks(blocks: list[tuple], flow: dict[tuple, int]) -> dict[tuple, object]:
    """New shard of each block (old shard, block, bytes), so that moves add up to ``flow`` closely."""
    by_old = defaultdict(list)
    for old, block, size in blocks:
        by_old[old].append((size, block))
    owed: dict[object, int] = defaultdict(int)
    placed = {}
    for old, own in by_old.items():
        quota = {j: amount + owed.pop(j, 0) for (i, j), amount in flow.items() if i == old}
        for size, block in sorted(own, key=lambda x: (-x[0], x[1])):
            new = max(quota, key=lambda j: (quota[j], j == old))
            placed[old, block] = new
            quota[new] -= size
        for j, amount in quota.items():
            owed[j] += amount
    return placed


def reshard(docs: DataFrame, shards: int, path: str, cost: Callable = lambda i, j: float(i != j)) -> DataFrame:
    """Spread ``docs`` (doc_id, text, old_shard) evenly over shards 0 to ``shards - 1``.

    Shards that change are written to ``path`` in folders by shard, rows of the others are left where
    they are. Returns the whole table with ``size`` (bytes of the text and a line end), ``shard`` and
    ``slot``, the row's place in its shard.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("old_shard").cast("int").alias("old_shard"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(BLOCKS)).cast("int").alias("block"))
    blocks = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    blocks = sorted(map(tuple, blocks), key=str)
    supply: dict = defaultdict(int)
    for old, _, size, _ in blocks:
        supply[old] += size
    total = sum(supply.values())
    capacity = {j: total * (j + 1) // shards - total * j // shards for j in range(shards)}
    placed = deal_blocks([b[:3] for b in blocks], cheapest_flow(supply, capacity, cost))
    changed = {s for (old, _), new in placed.items() if old != new for s in (old, new)}
    starts, filled = defaultdict(int), defaultdict(int)
    plan = []
    for old, block, size, n in blocks:
        new = placed[old, block]
        plan.append((old, block, new, starts[new], filled[new] // FILE_BYTES, new in changed))
        starts[new] += n
        filled[new] += size
    schema = "of_shard int, of_block int, shard int, start long, file int, rewrite boolean"
    plan = F.broadcast(spark.createDataFrame(plan, schema))  # BLOCKS rows a shard at most
    place = F.row_number().over(Window.partitionBy("shard", "file", "old_shard", "block").orderBy("doc_id", "size"))
    rows = rows.join(plan, F.col("old_shard").eqNullSafe(F.col("of_shard")) & (F.col("block") == F.col("of_block")))

    def slotted(part: DataFrame) -> DataFrame:
        return part.withColumn("slot", F.col("start") + place - 1).select("doc_id", "text", "size", "slot", "shard")

    moved = slotted(rows.filter("rewrite").repartition("shard", "file"))
    moved.write.partitionBy("shard").parquet(path)
    written = spark.read.schema(moved.schema).parquet(path)
    return written if changed >= {*capacity} else written.union(slotted(rows.filter("not rewrite")))


def spread_documents(spark: SparkSession, data_dir: str, old_shards: int = 12, shards: int = 16) -> DataFrame:
    """Reshard documents, kept by source until now, into shards of near-equal bytes."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "old_shard", F.pmod(F.xxhash64("source"), F.lit(old_shards)))
    return reshard(docs, shards, fresh_location(spark, "shards")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
