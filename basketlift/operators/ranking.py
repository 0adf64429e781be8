"""Exact global ranks and running sums without moving all rows to one task.

Qini curves, budget groups, exact-size samples, splits and dense id dictionaries
all need the position of every row in one global order. A window without
``partitionBy`` would do that in a single task. Instead the rows are partitioned
by range, and stored with the number of their partition, their bucket. Each
bucket is ranked on its own executor and shifted by the sizes (and measure
totals) of the buckets before it.

The stored rows are read for both steps, so the input is computed once, sums of
doubles keep their last digits, and a lost executor finds the same buckets again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.session import stored

_BUCKET = "__bucket"


def ordered_buckets(
    df: DataFrame, order: Sequence[tuple[str, bool]], groups: Sequence[str] = (), buckets: int | None = None
) -> DataFrame:
    """Store ``df`` with ``__bucket``: all rows of a bucket come before those of the next
    in the order of ``groups`` and then ``order``, a list of (column, ascending).
    ``buckets`` defaults to the session's number of shuffle partitions, of which
    adaptive execution joins small neighbours."""
    keys = [F.col(g).asc() for g in groups] + [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    ranged = df.repartitionByRange(buckets, *keys) if buckets else df.repartitionByRange(*keys)
    return stored(ranged.withColumn(_BUCKET, F.spark_partition_id()), "ranked")


def prefix_scan(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    measures: dict[str, Column] | None = None,
    groups: Sequence[str] = (),
    position: str = "position",
    totals: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` within each group and running sums of ``measures``.

    ``order`` must make every row's key unique within its group (end it with an
    id column) so that positions are well defined. With ``totals=True`` also adds
    ``group_rows`` and ``<measure>_total`` for the whole group.
    """
    measures = measures or {}
    groups = list(groups)
    staged = df.select("*", *[expr.alias(f"__m_{name}") for name, expr in measures.items()])
    bucketed = ordered_buckets(staged, order, groups, buckets)

    m_cols = [f"__m_{name}" for name in measures]
    per_bucket = bucketed.groupBy(*groups, _BUCKET).agg(
        F.count(F.lit(1)).alias("__rows"), *[F.sum(c).alias(c) for c in m_cols]
    )
    before = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offset_cols = [F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__off_rows")]
    offset_cols += [F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"__off{c}") for c in m_cols]
    if totals:
        offset_cols.append(F.sum("__rows").over(whole).alias("group_rows"))
        offset_cols += [F.sum(c).over(whole).alias(f"{name}_total") for name, c in zip(measures, m_cols)]
    offsets = per_bucket.select(*groups, _BUCKET, *offset_cols)

    sort_exprs = [F.col(c).asc() if asc else F.col(c).desc() for c, asc in order]
    in_bucket = Window.partitionBy(*groups, _BUCKET).orderBy(*sort_exprs)
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = bucketed.select(
        "*",
        F.row_number().over(in_bucket).alias("__pos"),
        *[F.sum(c).over(running).alias(f"__run{c}") for c in m_cols],
    )
    joined = ranked.join(F.broadcast(offsets), on=[*groups, _BUCKET], how="inner")
    out_cols = [F.col(c) for c in df.columns]
    out_cols.append((F.col("__pos") + F.col("__off_rows")).cast("long").alias(position))
    out_cols += [(F.col(f"__run{c}") + F.col(f"__off{c}")).alias(name) for name, c in zip(measures, m_cols)]
    if totals:
        out_cols.append(F.col("group_rows").cast("long"))
        out_cols += [F.col(f"{name}_total") for name in measures]
    return joined.select(*out_cols)


def first_rows(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    count: int,
    position: str = "position",
    groups: Sequence[str] = (),
) -> DataFrame:
    """The first ``count`` rows of each group in ``order`` with their positions."""
    ranked = prefix_scan(df, order, groups=groups, position=position)
    return ranked.where(F.col(position) <= F.lit(count))
