"""Joins that hold up when one key has a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000
SALTS = 64
BROADCAST_ROWS = 1_000_000


def spread_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner", counted: DataFrame | None = None
) -> DataFrame:
    """Join on ``keys`` where a key may hold a large share of the rows of ``left``.

    A key with over 1/1000 of the rows of ``left`` is dealt over 64 tasks, and its
    rows of ``right`` are repeated for each. There are fewer than 1000 such keys,
    whatever the data. Keys are counted in ``counted``, a stored table with the same
    keys and some of the other columns of ``left``; without it, ``left`` is read twice.
    """
    counted = left if counted is None else counted
    least = max(1000, counted.count() // HOT_SHARE)
    hot = [r[0] for r in counted.groupBy(F.xxhash64(*keys).alias("key")).count().where(F.col("count") > least).collect()]
    if not hot:
        return left.join(right, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot)
    rest = [c for c in counted.columns if c not in keys]
    dealt = left.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*rest), F.lit(SALTS))).otherwise(0).cast("int"))
    salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    return dealt.join(right.withColumn("_salt", F.explode(salts)), [*keys, "_salt"], how).drop("_salt")


def checked_broadcast_join(left: DataFrame, keys: DataFrame, on: str | list[str], how: str = "left_semi") -> DataFrame:
    """Join ``left``, whose rows are wide, with a stored table of distinct numbers.
    The numbers are counted, and sent to every executor up to BROADCAST_ROWS of them;
    beyond that both sides are shuffled."""
    return left.join(F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys, on, how)
