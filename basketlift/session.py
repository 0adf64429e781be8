"""Session-level helpers: shared work folders and table reading."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and model folders live under it so that they
    survive the loss of any executor. The setting itself comes first: the folder
    that a context reports lies below it and differs in each application, so
    nothing written there would be found again.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach "
            "(for example an object-store or HDFS path) before running this job"
        )
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one output of one run."""
    return f"{shared_dir(spark)}/basketlift/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the shared folder that belongs to one source, such as the path of
    a table. It is the same in every application."""
    return f"{shared_dir(spark)}/basketlift/{name}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back: later uses neither
    recompute it nor depend on the executors that made it."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_attempt(path: str) -> str:
    """A fresh folder below ``path`` for one attempt to write what belongs there."""
    return f"{path.rstrip('/')}/attempt-{uuid.uuid4().hex[:12]}"


def finished_attempt(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> str | None:
    """The folder of a complete attempt below ``path``, or None. ``marker`` is the file
    that a writer leaves last. What a stopped writer left behind is passed over."""
    for name in sorted(child_names(spark, path)):
        if name.startswith("attempt-") and path_exists(spark, f"{path}/{name}/{marker}"):
            return f"{path}/{name}"
    return None


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The folder of the newest complete version below ``path``, whose entries are named
    ``v=<number>``, or None. ``before`` leaves out that number and later ones."""
    found = sorted((int(n[2:]) for n in child_names(spark, path) if n.startswith("v=")), reverse=True)
    for number in found:
        if before is None or number < before:
            if attempt := finished_attempt(spark, f"{path}/v={number}"):
                return attempt
    return None


def written_once(
    spark: SparkSession, path: str, make: Callable[[], DataFrame], partition_by: str | None = None
) -> str:
    """The folder below ``path`` that holds the rows of ``make()``. They are computed and
    written only if no earlier call did so; files that exist are never replaced."""
    found = finished_attempt(spark, path)
    if found is None:
        found = new_attempt(path)
        make().write.parquet(found, partitionBy=partition_by)
    return found


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not
    exist): a file-system listing, with no data files opened."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create the empty file ``path``, as a sign that what it stands for is complete."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False).close()


def input_fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """A short digest of the files behind ``df`` (names, sizes, modification times).

    Saved models are keyed by it, so a changed input never reuses a stale model.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = sorted(df.inputFiles())
    parts = list(files)
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):  # one listing each, not a call per file
        p = jvm.org.apache.hadoop.fs.Path(folder)
        parts += sorted(f"{st.getPath()}:{st.getLen()}:{st.getModificationTime()}" for st in p.getFileSystem(conf).listStatus(p) if st.isFile())
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]
