"""Write web pages as sharded WARC archives, and read such archives.

Pages are sorted by id into ranges of about RANGE_BYTES, one task each. The bounds
come from a sample that hashing fixes, so the same pages give the same files whatever
the cluster does. A task writes its records as gzip members of their own and begins a
new file when the compressed size reaches ROLL_BYTES.

Files get temporary names of their own for each attempt, so that a lost or repeated task
harms nothing. What complete tasks report becomes the list of files to keep. These are
renamed, and the manifest, written last, names the files that belong to the archive.

A payload that several pages share is stored once, with the page of the largest id. The
others get a revisit record that refers to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pa_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.skew import spread_join
from basketlift.session import stored

RANGE_BYTES = 64 << 20
ROLL_BYTES = 32 << 20
REVISIT_BYTES = 1000
KEYS_PER_RANGE = 50
READ_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FILES = "temporary string, name string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"


def opened(path: str) -> tuple[pa_fs.FileSystem, str]:
    """The file system of a folder that all executors share, and the path in it."""
    return pa_fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record. Its headers and digests follow from the page alone."""

    def digest(data: bytes) -> str:
        return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()

    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        headers += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    headers += [f"WARC-Payload-Digest: {digest(payload)}", f"WARC-Block-Digest: {digest(block)}"]
    headers += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def revisits(payloads: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of the payloads that a larger id holds too."""
    large = payloads.where(F.col("size") >= REVISIT_BYTES)
    shared = large.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to")
    return spread_join(large, shared.drop("least"), ["digest", "size"], counted=payloads).where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()


def range_bounds(payloads: DataFrame) -> np.ndarray:
    """First ids of all ranges but the first, from the ids with the smallest hashes."""
    rows, size = payloads.agg(F.count("*"), F.sum("size")).first()
    ranges = -(-(size or 0) // RANGE_BYTES)
    if ranges < 2:
        return np.zeros(0, np.int64)
    nth = max(1, rows // (ranges * KEYS_PER_RANGE))
    keys = payloads.where("page_id is not null").where(F.pmod(F.xxhash64("page_id"), F.lit(nth)) == 0).select("page_id").distinct()
    ids = np.sort(np.array([r[0] for r in keys.collect()], np.int64))
    return np.unique(ids[np.arange(1, ranges) * len(ids) // ranges]) if len(ids) else ids


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each row of ``pages`` below ``path``, a new folder that all
    executors can reach. Returns the manifest: name, records and bytes of each file.

    ``date`` stands in all records, as pages carry none. A null html is an empty payload, a
    null url gives no target. Rows that repeat an id get a record each. Null ids are
    written as ``None`` and never revisit. An empty table gives an empty manifest.
    """
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), html.alias("html"))
    payloads = stored(rows.select("page_id", F.sha1("html").alias("digest"), F.length("html").cast("long").alias("size")), "payloads")
    bounds = range_bounds(payloads)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = opened(path)
        attempt, done, out = uuid.uuid4().hex, [], None
        marked, refers = None, {}  # payload digests of one page_id, and the pages they refer to
        for batch in batches:
            for columns in zip(*(batch.column(c).to_pylist() for c in ("range", "page_id", "url", "html", "digest", "refers_to"))):
                part, page_id, url, payload, digest, refers_to = columns
                if payload is None:  # comes right before the pages with the id that it speaks of
                    if page_id != marked:
                        marked, refers = page_id, {}
                    refers[digest] = refers_to
                    continue
                if refers and page_id == marked:
                    refers_to = refers.get(hashlib.sha1(payload).hexdigest())
                if out is None:
                    name = f"pages-{part:06d}-{len(done):04d}.warc.gz"
                    temporary = f"_temporary/{attempt}-{name}"
                    out, records, size = files.open_output_stream(f"{folder}/{temporary}", compression=None), 0, 0
                member = gzip.compress(record(page_id, url, payload, refers_to, date), 6, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
                if size >= ROLL_BYTES:
                    out.close()
                    done.append((temporary, name, records, size))
                    out = None
        if out is not None:
            out.close()
            done.append((temporary, name, records, size))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["temporary", "name", "records", "bytes"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = opened(path)
        for batch in batches:
            for temporary, name in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if files.get_file_info(f"{folder}/{temporary}").type != pa_fs.FileType.NotFound:
                    files.move(f"{folder}/{temporary}", f"{folder}/{name}")  # else an earlier attempt has moved it
            yield batch

    files, folder = opened(path)
    files.create_dir(f"{folder}/_temporary", recursive=True)
    marks = revisits(payloads).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "digest", "refers_to")
    both = rows.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")}).union(marks).withColumn("range", range_of(F.coalesce("page_id", F.lit(-(2**63)))))
    sorted_rows = both.repartitionById(len(bounds) + 1, "range").sortWithinPartitions("page_id", F.col("html").isNotNull(), "url", F.xxhash64("html"))
    written = stored(sorted_rows.mapInArrow(run, FILES), "written-archives")
    written.mapInArrow(publish, FILES).select("name", "records", "bytes").write.parquet(f"{path}/manifest")
    return pages.sparkSession.read.schema("name string, records long, bytes long").parquet(f"{path}/manifest")


def parsed(head: list[bytes]) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.decode().partition(":") for line in head)}


def head_lines(stream: gzip.GzipFile) -> list[bytes]:
    lines = []
    while (line := stream.readline().rstrip(b"\r\n")) != b"":
        lines.append(line)
    return lines


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all files in the manifest of ``path``: page_id, url, record_type,
    refers_to, payload_bytes, payload_digest (SHA-1 in hex) and html, which is null for
    revisits, and for all records without ``payloads``. Digests are checked on reading; a
    payload that does not match its digest fails the read."""

    def page_of(value: str | None) -> int | None:
        number = value.removeprefix("<urn:page:").removesuffix(">") if value else "None"
        return None if number == "None" else int(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = opened(path)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with files.open_input_stream(f"{folder}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    while stream.readline():
                        head = parsed(head_lines(stream))
                        block = stream.read(int(head["content-length"]))
                        stream.read(4)
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
                        whole = head["warc-type"] == "response"
                        if whole and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{name}: the payload of {head['warc-record-id']} does not match its digest")
                        length = int(parsed(http.split(b"\r\n")[1:])["content-length"])
                        text = payload.decode() if whole and payloads else None
                        rows.append((page_of(head["warc-record-id"]), head.get("warc-target-uri"), head["warc-type"], page_of(head.get("warc-refers-to")), length, digest, text))
                        size += len(block)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    manifest = spark.read.schema("name string, records long, bytes long").parquet(f"{path}/manifest")
    names = manifest.select("name")
    # as many tasks as files: without a number, adaptive execution would put the short names into one task
    return names.repartition(max(1, names.count())).mapInArrow(run, RECORDS)
