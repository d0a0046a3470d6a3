"""Resharding that moves the fewest bytes.

Old shards are cut into blocks of rows by hash. A minimum-cost flow from the old
shards' sizes to the new shards' capacities, where staying is free and a moved
byte costs one, says how much goes where; whole blocks are then moved to match,
and only shards that gain or lose blocks are written anew.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.session import new_run_folder

BLOCKS = 1024  # per old shard: bounds what the plan holds in memory


def cheapest_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes to send from old shard i to new shard j, by successive cheapest
    paths. Total capacity must cover the supply."""
    olds, news = len(supply), len(capacity)
    source, sink = olds + news, olds + news + 1
    room: dict[tuple[int, int], int] = defaultdict(int)
    cost: dict[tuple[int, int], int] = {}
    for i in range(olds):
        room[source, i], cost[source, i], cost[i, source] = supply[i], 0, 0
        for j in range(news):
            room[i, olds + j], cost[i, olds + j], cost[olds + j, i] = supply[i], int(i != j), -int(i != j)
    for j in range(news):
        room[olds + j, sink], cost[olds + j, sink], cost[sink, olds + j] = capacity[j], 0, 0
    while True:
        price, came = {source: 0}, {}
        for _ in range(olds + news + 1):
            changed = False
            for (a, b), c in cost.items():
                if room[a, b] > 0 and a in price and price[a] + c < price.get(b, float("inf")):
                    price[b], came[b], changed = price[a] + c, a, True
            if not changed:
                break
        if sink not in price:
            return {(i, j): room[olds + j, i] for i in range(olds) for j in range(news) if room[olds + j, i]}
        path, at = [], sink
        while at != source:
            path.append((came[at], at))
            at = came[at]
        sent = min(room[e] for e in path)
        for a, b in path:
            room[a, b] -= sent
            room[b, a] += sent


def place_blocks(blocks: dict[tuple[int, int], int], news: int) -> dict[tuple[int, int], int]:
    """New shard of each (old shard, block), given the blocks' bytes. Blocks
    follow the flow, large ones first; what they leave uneven is then evened out
    by moving the block that fits the gap best."""
    total, olds = sum(blocks.values()), 1 + max((s for s, _ in blocks), default=-1)
    supply = [sum(n for (s, _), n in blocks.items() if s == i) for i in range(olds)]
    flow = cheapest_flow(supply, [total // news + (j < total % news) for j in range(news)])
    left, load, placed = dict(flow), [0] * news, {}
    for key, size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        ways = [(n, j == key[0], -j) for (i, j), n in left.items() if i == key[0]]
        to = -max(ways)[2]
        left[key[0], to] -= size
        load[to] += size
        placed[key] = to
    while True:
        high, low = max(range(news), key=load.__getitem__), min(range(news), key=load.__getitem__)
        gap = load[high] - load[low]
        fits = [(abs(2 * blocks[k] - gap), k) for k, j in placed.items() if j == high and 0 < blocks[k] < gap]
        if not fits:
            return placed
        key = min(fits)[1]
        placed[key] = low
        load[high] -= blocks[key]
        load[low] += blocks[key]


def reshard(docs: DataFrame, old_shard: str, shards: int, doc_id: str = "doc_id", text: str = "text", blocks: int = BLOCKS) -> DataFrame:
    """``(doc_id, text, size, old_shard, shard, slot)`` with shards of nearly equal bytes.

    ``old_shard`` holds numbers from 0. A row's size is its text's UTF-8 bytes
    plus one, null texts counting none. Rows of shards that change are written to
    the shared folder and read back from there, others stay where they are.
    Slots run from 0 in each shard without gaps; repeated rows get one each. An
    empty table gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(old_shard).cast("int").alias("old_shard"))
    rows = rows.withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    known = rows.groupBy("old_shard", "block").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()  # at most blocks x old shards
    placed = place_blocks({(r.old_shard, r.block): r.size for r in known}, shards)
    changed = {s for (old, _), new in placed.items() if old != new for s in (old, new)}
    first, slots = [], defaultdict(int)
    for r in sorted(known):
        new = placed[r.old_shard, r.block]
        first.append((r.old_shard, r.block, new, slots[new]))
        slots[new] += r.n
    plan = F.broadcast(spark.createDataFrame(first, "old_shard int, block int, shard int, first long"))
    moved = rows.join(plan, ["old_shard", "block"])
    result = moved.where(~F.col("shard").isin(*changed)) if changed else moved
    if changed:
        result = result.unionByName(rewrite(spark, moved.where(F.col("shard").isin(*changed))))
    # A block holds one part in `blocks` of its shard, so its rows can be numbered together.
    return number_in_blocks(result)


def rewrite(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Write one folder per shard, and read them back."""
    path = posixpath.join(new_run_folder(spark, "reshard"), "shards")
    rows.write.partitionBy("shard").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def number_in_blocks(rows: DataFrame) -> DataFrame:
    from pyspark.sql import Window
    rows = rows.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    narrow = rows.drop("text")
    order = Window.partitionBy("old_shard", "block").orderBy("doc_id", "text_crc32")
    return narrow.withColumn("slot", F.col("first") + F.row_number().over(order) - 1).drop("first", "block")
