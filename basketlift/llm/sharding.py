"""Even shards by fixed virtual slots.

Records are hashed by id into a fixed number of virtual slots, far more than there are
shards, and only slots are assigned to shards. The bytes of each slot are summed, and
slots go to shards so that the shards' bytes come out near equal. The assignment is a
small table that is stored in numbered versions. To rebalance after data grew, or
after the number of shards changed, only what exceeds a share gets another shard, and the
edited table becomes the next version.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlift.session import child_names, stored

SLOTS = 8192
TOLERANCE = 0.01


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id, the same in every version."""
    return F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes of each slot that has records: at most as many entries as slots."""
    return {r[0]: r[1] for r in records.groupBy("slot").agg(F.sum("size")).collect()}


def balanced(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of each slot. Slots keep the shard they had ``before``, unless that is
    gone or holds more than its share; what has no place goes, largest slot first, to
    the shard with the fewest bytes."""
    share = sum(sizes.values()) / shards
    load = dict.fromkeys(range(shards), 0)
    placed: dict[int, int] = {}
    for slot, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        shard = (before or {}).get(slot)
        if shard in load and load[shard] + size <= share * (1 + TOLERANCE):
            placed[slot] = shard
            load[shard] += size
    lightest = [(size, shard) for shard, size in load.items()]
    heapq.heapify(lightest)
    for slot, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        if slot not in placed:
            held, shard = heapq.heappop(lightest)
            placed[slot] = shard
            heapq.heappush(lightest, (held + size, shard))
    return placed


class ShardMap:
    """Versions of the table slot, shard in one folder, as ``version=N``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self) -> list[int]:
        names = child_names(self.spark, self.path)
        found = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
        return sorted(v for v in found if "_SUCCESS" in child_names(self.spark, f"{self.path}/version={v}"))

    def read(self, version: int) -> dict[int, int]:
        rows = self.spark.read.schema("slot int, shard int").parquet(f"{self.path}/version={version}")
        return {r.slot: r.shard for r in rows.collect()}

    def rebalance(self, sizes: dict[int, int], shards: int) -> tuple[int, dict[int, int]]:
        """Edit the newest version for these sizes and store the result as the next."""
        versions = self.versions()
        placed = balanced(sizes, shards, self.read(versions[-1]) if versions else None)
        taken = [int(n.removeprefix("version=")) for n in child_names(self.spark, self.path) if n.startswith("version=")]
        version = max(taken, default=0) + 1  # an unfinished version keeps its number
        rows = self.spark.createDataFrame(sorted(placed.items()), "slot int, shard int")
        rows.coalesce(1).write.parquet(f"{self.path}/version={version}")
        return version, placed


def sharded(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """The shard of each row of ``docs`` and its place there.

    Returns doc_id, size (UTF-8 bytes of the text and ``overhead``), text_crc32, shard,
    place (from 0 without gaps in each shard) and map_version. ``path`` is the folder of
    the shard map, which gets a new version. A null text has no bytes. Rows that repeat
    an id share a slot; null ids share one too. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    records = stored(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + overhead).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            virtual_slot(F.col(id_col)).alias("slot"),
        ),
        "records",
    )
    spark = docs.sparkSession
    version, shard_of = ShardMap(spark, path).rebalance(slot_sizes(records), shards)

    counts = {r[0]: r[1] for r in records.groupBy("slot").count().collect()}
    before, rows = dict.fromkeys(range(shards), 0), []
    for slot, shard in sorted(shard_of.items()):
        rows.append((slot, shard, before[shard]))
        before[shard] += counts[slot]
    starts = F.broadcast(spark.createDataFrame(rows, "slot int, shard int, start long"))
    return numbered(records.join(starts, "slot")).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("row")).alias("place"), F.lit(version).alias("map_version")
    )


def numbered(records: DataFrame) -> DataFrame:
    """Number the rows of each slot from 0."""
    order = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    return records.withColumn("row", F.row_number().over(order).cast("long") - 1)
