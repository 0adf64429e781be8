"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.skew import spread_join
from basketlift.session import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links``: columns a and b, long, in either direction. Returns node and
    component, one row for each node that has a link. Each pass gives a node the
    smallest label among its neighbours and then that label's own label, so the
    number of passes grows with the logarithm of the longest path in usual graphs.
    Passes are written to the shared folder, and nothing is gathered on the driver.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")), "labels")
    while True:
        near = spread_join(both.withColumnRenamed("b", "node"), labels, ["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = stored(
            labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("label")),
            "labels",
        )
        jumps = lower.select(F.col("node").alias("label"), F.col("label").alias("next"))
        following = stored(
            spread_join(lower, jumps, ["label"]).select("node", "old", F.least("label", "next").alias("component")), "labels"
        )
        labels = following.select("node", "component")
        if following.where("old != component").isEmpty():
            return labels
