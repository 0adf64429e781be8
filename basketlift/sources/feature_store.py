"""Customer features kept current without going back to the customers that no new line touches.

Clean lines and feature state are dealt to parts by customer, and an index of invoice numbers
to parts by invoice. A refresh looks up which parts hold the incoming invoices today, notes these
invoices as removed there, adds the new lines, and works out the state of the customers
concerned from the lines of their parts. Nothing is rewritten: newer rows count before older
ones, and a part in many folders is joined into one from time to time.

Each version writes into folders of its own, then a manifest that names the folders of every part.
A stopped refresh leaves no manifest, so it never shows.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.operators.features import STATE_COLUMNS, feature_state, features_from_state
from basketlift.session import child_names, new_attempt, newest_version, stored, written_once

LINES = "invoiceno string, stockcode string, quantity long, invoicedate timestamp_ntz, revenue double, customerid long"
STATE = (
    "customerid long, total_invoices long, total_products long, total_items long, total_revenue double, "
    "first_purchase timestamp_ntz, last_purchase timestamp_ntz, reorder_products long"
)
SCHEMAS = {
    "lines": f"{LINES}, version int",
    "removed": "invoiceno string, removed_in int",
    "index": "invoiceno string, customer_part int",
    "state": f"{STATE}, version int",
}
LINE_COLUMNS = [column.split(" ")[0] for column in LINES.split(", ")]
LINES_PER_PART = 250_000
MOST_FOLDERS = 16


class FeatureStore:
    """Feature state of all customers, below ``path``. ``parts`` holds for new stores; by default, a
    part has about LINES_PER_PART lines."""

    def __init__(self, spark: SparkSession, path: str, parts: int | None = None):
        self.spark, self.path = spark, path
        found = newest_version(spark, f"{path}/manifest")
        self.manifest = json.loads(spark.read.parquet(found).first()[0]) if found else {"version": -1, "parts": parts, "applied": []}

    @property
    def applied(self) -> set[str]:
        """Names of the runs whose lines the store holds."""
        return set(self.manifest["applied"])

    def part_of(self, column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(self.manifest["parts"])).cast("int")

    def read(self, table: str, parts: set[int] | None = None) -> DataFrame:
        """The rows of ``table`` as written, in some parts or in all."""
        folders = self.manifest.get(table, {})
        paths = [path for part, found in folders.items() if parts is None or int(part) in parts for path in found]
        return self.spark.read.schema(SCHEMAS[table]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[table])

    def lines(self, parts: set[int] | None = None, customers: DataFrame | None = None) -> DataFrame:
        """The lines that count, with the version that added them. ``customers`` (customerid) limits them to some customers."""
        removed = self.read("removed", parts).groupBy("invoiceno").agg(F.max("removed_in").alias("removed_in"))
        rows = self.read("lines", parts)
        if customers is not None:
            rows = rows.join(customers, "customerid", "left_semi")
        rows = rows.join(removed, "invoiceno", "left")
        return rows.where("removed_in is null or version >= removed_in").drop("removed_in")

    def state(self, parts: set[int] | None = None) -> DataFrame:
        """The newest state of each customer who has lines."""
        newest = self.read("state", parts).groupBy("customerid").agg(F.max_by(F.struct(*STATE_COLUMNS[1:], "version"), "version").alias("s"))
        return newest.select("customerid", "s.*").where("total_products is not null")

    def _add(self, table: str, rows: DataFrame, part: Column, replaces: set[int] = frozenset()) -> None:
        """Write ``rows``, one file for each part or several for a large one. Their folders come on
        top of those there are, or in their place in the parts that they replace."""
        path = new_attempt(f"{self.path}/{table}")
        rows.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(path)
        found = {name[5:]: f"{path}/{name}" for name in child_names(self.spark, path) if name.startswith("part=")}
        kept = {p: folders for p, folders in self.manifest.get(table, {}).items() if int(p) not in replaces}
        self.manifest[table] = kept | {p: [*kept.get(p, []), folder] for p, folder in found.items()}

    def _commit(self, applied: list[str]) -> None:
        self.manifest |= {"version": self.manifest["version"] + 1, "applied": [*self.manifest["applied"], *applied]}
        row = self.spark.createDataFrame([(json.dumps(self.manifest),)], "manifest string").coalesce(1)
        written_once(self.spark, f"{self.path}/manifest/v={self.manifest['version']}", lambda: row)

    def begin(self, clean: DataFrame) -> "FeatureStore":
        """Fill a new store with clean lines; a filled one stays as it is."""
        if self.manifest["version"] < 0:
            self.manifest["parts"] = self.manifest["parts"] or 1 + clean.count() // LINES_PER_PART
            self._add("lines", clean.select(*LINE_COLUMNS, F.lit(0).alias("version")), self.part_of("customerid"))
            held = self.read("lines")
            self._add("index", held.select("invoiceno", self.part_of("customerid").alias("customer_part")).distinct(), self.part_of("invoiceno"))
            self._add("state", feature_state(held).withColumn("version", F.lit(0)), self.part_of("customerid"))
            self._commit([])
        return self

    def refresh(self, incoming: DataFrame, clean: DataFrame, applied: list[str]) -> set[int]:
        """Replace the invoices in ``incoming`` (invoiceno, a stored table) by their clean lines, which may be none.

        ``applied`` names the runs that brought them. Returns the customer parts that were read.
        Applying the same lines again changes nothing.
        """
        version = self.manifest["version"] + 1
        clean = stored(clean.select(*LINE_COLUMNS, F.lit(version).alias("version")), "incoming-lines")
        index_parts = {r[0] for r in incoming.select(self.part_of("invoiceno")).distinct().collect()}
        held = stored(self.read("index", index_parts).join(incoming, "invoiceno", "left_semi").distinct(), "held-invoices")
        losing = {r[0] for r in held.select("customer_part").distinct().collect()}
        parts = losing | {r[0] for r in clean.select(self.part_of("customerid")).distinct().collect()}

        lost = self.lines(losing).join(held, "invoiceno", "left_semi").select("customerid")
        touched = stored(lost.union(clean.select("customerid")).distinct(), "touched-customers")
        if losing:
            self._add("removed", held.select("invoiceno", F.lit(version).alias("removed_in"), "customer_part"), F.col("customer_part"))
        self._add("lines", clean, self.part_of("customerid"))
        self._add("index", clean.select("invoiceno", self.part_of("customerid").alias("customer_part")).distinct(), self.part_of("invoiceno"))
        # Stored, as the state would otherwise read all lines of these parts twice.
        fresh = feature_state(stored(self.lines(parts, touched).select(*LINE_COLUMNS), "touched-lines"))
        fresh = touched.join(fresh, "customerid", "left").withColumn("version", F.lit(version))
        self._add("state", fresh, self.part_of("customerid"))
        self._join_folders()
        self._commit(applied)
        return parts

    def _join_folders(self) -> None:
        for table, rows in (("lines", self.lines), ("state", self.state)):
            many = {int(p) for p, folders in self.manifest[table].items() if len(folders) >= MOST_FOLDERS}
            if many:
                self._add(table, rows(many), self.part_of("customerid"), replaces=many)

    def features(self) -> DataFrame:
        """The features of every customer, with recency up to the latest purchase of all."""
        return features_from_state(self.state())
