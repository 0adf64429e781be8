"""Remove lines that many documents repeat, such as menus, notices and licence headers.

Lines are compared by key: without white space at both ends, and with A-Z in lower case.
A store of sorted runs remembers which keys were seen in how many documents. Documents come
in batches, those that may keep a repeated line first. Each batch is merged with the runs to
leave out keys that are settled, and the rest becomes a run of its own. When enough
runs of one size exist, they are compacted into one.

Runs are bucketed by key, so merging never shuffles what is already stored. A store can be
opened again by later applications.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.session import child_names, finished_attempt, new_attempt, stored, work_path

BLANKS = " \t\n\x0b\x0c\r"
NO_ID = -(2**63)
HOT_SHARE = 1000


class Run(NamedTuple):
    first: int
    end: int
    buckets: int
    path: str


class LineRuns:
    """Sorted runs of line keys: in how many documents each was seen, and the largest id among them.

    ``add`` must get the batches in order of precedence: once a key was seen in ``min_docs``
    documents, later ones are no longer counted.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = 3, fan: int = 4):
        self.spark, self.path, self.min_docs, self.fan = spark, path, min_docs, fan
        found = sorted(
            (tuple(int(n) for n in name.split("-")[1:]) for name in child_names(spark, path) if name.startswith("run-")),
            key=lambda r: (r[0], -r[1]),
        )
        self.runs: list[Run] = []
        for first, end, buckets in found:
            if self.runs and end <= self.runs[-1].end:
                continue  # compacted into a longer run
            attempt = finished_attempt(spark, f"{path}/run-{first}-{end}-{buckets}")
            if attempt:
                self.runs.append(Run(first, end, buckets, attempt))

    def _table(self, run: Run) -> DataFrame:
        name = "line_run_" + hashlib.sha1(run.path.encode()).hexdigest()[:16]
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"create table {name} (key binary, docs bigint, last_id bigint) using parquet "
                f"clustered by (key) sorted by (key) into {run.buckets} buckets location '{run.path}'"
            )
        return self.spark.table(name)

    def _write(self, entries: DataFrame, first: int, end: int) -> Run:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        run = Run(first, end, buckets, new_attempt(f"{self.path}/run-{first}-{end}-{buckets}"))
        name = "line_run_" + hashlib.sha1(run.path.encode()).hexdigest()[:16]
        writer = entries.repartition(buckets, "key").write.format("parquet").bucketBy(buckets, "key").sortBy("key")
        writer.option("path", run.path).saveAsTable(name)
        return run

    def add(self, lines: DataFrame) -> None:
        """Add a batch: one row (key, id) for each document and key."""
        new = lines.groupBy("key").agg(F.count("*").alias("docs"), F.max("id").alias("last_id"), F.lit(0).cast("long").alias("seen"))
        for run in self.runs:
            old = self._table(run).select("key", F.col("docs").alias("_docs"), F.col("last_id").alias("_last"))
            joined = new.join(old, "key", "left")
            new = joined.select("key", "docs", F.greatest("last_id", "_last").alias("last_id"), F.greatest("seen", "_docs").alias("seen"))
        new = new.where(F.col("seen") < self.min_docs).select("key", (F.col("docs") + F.col("seen")).alias("docs"), "last_id")
        at = self.runs[-1].end if self.runs else 0
        self.runs.append(self._write(new, at, at + 1))
        while len(self.runs) >= self.fan and len({r.end - r.first for r in self.runs[-self.fan :]}) == 1:
            merged = self._write(self.entries(self.runs[-self.fan :]), self.runs[-self.fan].first, self.runs[-1].end)
            self.runs[-self.fan :] = [merged]

    def entries(self, runs: list[Run] | None = None) -> DataFrame:
        """All keys of ``runs`` (default: of the store), each once."""
        tables = [self._table(run) for run in (self.runs if runs is None else runs)]
        if not tables:
            return self.spark.createDataFrame([], "key binary, docs long, last_id long")
        rows = tables[0]
        for table in tables[1:]:
            rows = rows.union(table)
        return rows.groupBy("key").agg(F.max("docs").alias("docs"), F.max("last_id").alias("last_id"))

    def repeated(self) -> DataFrame:
        """The keys seen in at least ``min_docs`` documents."""
        return self.entries().where(F.col("docs") >= self.min_docs)


def line_key(line: str, shortest: int) -> bytes | None:
    """What equal lines share; None for lines that are too short to count."""
    line = line.strip(BLANKS)
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= shortest else None


def document_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """One row (id, text_hash, key) for each document and different line of it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for i, text in enumerate(batch.column("text")):
                own = {line_key(line, shortest) for line in text.as_py().split("\n")} - {None}
                rows += [i] * len(own)
                keys += own
            same = batch.select(["id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*same.columns, pa.array(keys, pa.binary())], ["id", "text_hash", "key"])

    return docs.mapInArrow(find, "id long, text_hash long, key binary")


def kept_lines(docs: DataFrame, shortest: int) -> DataFrame:
    """Drop the lines of each ``text`` whose key is in ``dropped``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, gone, texts = [], [], []
            for text, dropped in zip(batch.column("text"), batch.column("dropped")):
                lines = text.as_py().split("\n")
                keys = set(dropped.as_py() or ())
                kept = [line for line in lines if line_key(line, shortest) not in keys] if keys else lines
                before.append(len(lines))
                gone.append(len(lines) - len(kept))
                texts.append("\n".join(kept))
            columns = [batch.column("doc_id"), pa.array(before, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_lines", "n_dropped", "kept_text"])

    return docs.mapInArrow(cut, "doc_id long, n_lines long, n_dropped long, kept_text string")


def remove_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", shortest: int = 20, min_docs: int = 3, batches: int = 8, store: str | None = None
) -> DataFrame:
    """Drop lines of at least ``shortest`` characters that ``min_docs`` documents or more hold,
    except in the one with the largest id.

    Returns doc_id, n_lines (before), n_dropped and kept_text, one row for each row of
    ``docs``. A null text counts as empty, which is one empty line. Each row counts as a
    document; all rows that share the largest id keep the line. Null ids rank below all
    others. Other columns of ``docs`` are ignored. An empty table gives an empty result.
    ``store`` is the folder of the runs and must be new.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.xxhash64(text).alias("text_hash"), text.alias("text"),
    )
    cuts = rows.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("id") <= cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    path = work_path(spark, "document-lines")
    document_lines(rows.select("id", "text_hash", "text"), shortest).withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("id long, text_hash long, key binary, batch int").parquet(path)
    runs = LineRuns(spark, store or work_path(spark, "line-runs"), min_docs)
    for number in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == number).select("key", "id"))
    repeated = stored(runs.repeated(), "repeated-lines")
    # Fewer than HOT_SHARE keys can each have more than that part of all rows.
    is_hot = F.col("docs") > lines.count() / HOT_SHARE
    hot, rest = F.broadcast(repeated.where(is_hot)), repeated.where(~is_hot)
    found = lines.join(hot, "key").unionByName(lines.join(hot, "key", "left_anti").join(rest, "key"))
    dropped = found.where("id < last_id").groupBy("id", "text_hash").agg(F.collect_set("key").alias("dropped"))
    return kept_lines(rows.join(dropped, ["id", "text_hash"], "left").select("doc_id", "text", "dropped"), shortest)
