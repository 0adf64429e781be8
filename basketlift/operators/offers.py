"""Offers that go with what a customer has just bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlift.operators.ranking import prefix_scan
from basketlift.session import stored

PARTNERS = 1024  # products in a block of partners
BASKETS = 50_000  # baskets in a group
SUMS_AT_ONCE = 2_000_000


def basket_offers(pairs: DataFrame, history: DataFrame, purchases: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products most often bought together with those of each new basket.

    ``pairs``: stored co-purchase pairs. ``history`` and ``purchases``: clean lines. A
    product's strength is the sum of its pair counts with the basket's products; what is in
    the basket or was bought before is left out. Ties go to the first code in binary order.

    A basket can have thousands of candidates, so these never become rows. Each group of baskets
    meets each block of partners in one task, which adds up the strengths and keeps the best ``k``
    of the block.
    """
    codes = pairs.select(F.explode(F.array("stockcode_a", "stockcode_b")).alias("stockcode")).distinct()
    codes = stored(prefix_scan(codes, [("stockcode", True)]).select("stockcode", (F.col("position") - 1).cast("int").alias("code")), "paired-products")
    blocks = max(1, -(-codes.count() // PARTNERS))
    a, b = (codes.withColumnsRenamed({"stockcode": f"stockcode_{side}", "code": side}) for side in "ab")
    counts = pairs.join(a, "stockcode_a").join(b, "stockcode_b").select("a", "b", "co_purchase_count")
    partners = counts.union(counts.select("b", "a", "co_purchase_count")).toDF("code", "partner", "together")

    basket = ["invoiceno", "customerid"]
    items = purchases.select(*basket, "stockcode").distinct().join(codes, "stockcode")
    bought = history.join(purchases.select("customerid").distinct(), "customerid", "left_semi").join(codes, "stockcode")
    bought = bought.groupBy("customerid").agg(F.collect_set("code").alias("bought"))
    baskets = items.groupBy(*basket).agg(F.collect_list("code").alias("items")).join(bought, "customerid", "left")
    baskets = stored(baskets.select(*basket, "items", F.array_union("items", F.coalesce("bought", F.array().cast("array<int>"))).alias("known")), "new-baskets")
    groups = max(1, -(-baskets.count() // BASKETS))

    left = baskets.select("*", F.pmod(F.xxhash64(*basket), F.lit(groups)).cast("int").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    right = partners.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), (F.col("partner") % blocks).alias("block"))
    best = left.groupBy("group", "block").cogroup(right.groupBy("group", "block")).applyInArrow(
        _best_of_block(k, blocks), "invoiceno string, customerid long, code int, strength long"
    )
    best_first = Window.partitionBy(*basket).orderBy(F.desc("strength"), "code")
    ranked = best.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.join(codes, "code").select(*basket, "rank", "stockcode", "strength")


def _best_of_block(k: int, blocks: int):
    """The ``k`` strongest partners of each basket among those of one block. Code c is column c // blocks of block c % blocks."""

    def best(key: tuple, baskets: pa.Table, partners: pa.Table) -> pa.Table:
        block = key[1].as_py()
        partners = partners.sort_by("code")
        code, together = partners["code"].to_numpy(), partners["together"].to_numpy()
        column = partners["partner"].to_numpy() // blocks
        width = int(column.max(initial=0)) + 1
        (items, ends), (known, known_ends) = _flat(baskets["items"]), _flat(baskets["known"])
        first = np.searchsorted(code, items, "left")
        n = np.searchsorted(code, items, "right") - first
        reach = np.concatenate([[0], np.cumsum(n)])[ends]
        rows, found, strengths = [], [], []
        start = 0
        while start < baskets.num_rows:
            end = int(np.searchsorted(reach, reach[start] + SUMS_AT_ONCE, "right")) - 1
            end = min(max(end, start + 1), start + SUMS_AT_ONCE // width + 1, baskets.num_rows)
            part = slice(ends[start], ends[end])
            pair = np.repeat(first[part] - np.cumsum(n[part]) + n[part], n[part]) + np.arange(reach[end] - reach[start])
            row = np.repeat(np.arange(end - start), np.diff(reach[start : end + 1]))
            sums = np.bincount(row * width + column[pair], together[pair], (end - start) * width).astype(np.int64).reshape(-1, width)
            out = known[known_ends[start] : known_ends[end]]
            owner = np.repeat(np.arange(end - start), np.diff(known_ends[start : end + 1]))
            here = (out % blocks == block) & (out // blocks < width)
            sums[owner[here], out[here] // blocks] = 0
            order = sums * width - np.arange(width)  # all different in a row; of equal sums the first code is larger
            top = np.argpartition(-order, k - 1, axis=1)[:, :k] if k < width else np.broadcast_to(np.arange(width), sums.shape)
            strength = np.take_along_axis(sums, top, axis=1)
            at, place = np.nonzero(strength)
            rows.append(at + start)
            found.append(top[at, place] * blocks + block)
            strengths.append(strength[at, place])
            start = end
        rows = np.concatenate([np.zeros(0, np.int64), *rows])
        chosen = baskets.select(["invoiceno", "customerid"]).take(pa.array(rows))
        chosen = chosen.append_column("code", pa.array(np.concatenate([np.zeros(0, np.int64), *found]), pa.int32()))
        return chosen.append_column("strength", pa.array(np.concatenate([np.zeros(0, np.int64), *strengths]), pa.int64()))

    return best


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of lists, and where each list begins and ends among them."""
    sizes = pc.list_value_length(lists).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.concatenate([[0], np.cumsum(sizes)])
