"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document's set holds the hashes of its runs of ``shingle`` words, with A-Z in
lower case. Two documents are linked when the Jaccard similarity of their sets
reaches the threshold, and documents that links connect form a group.

1. Each set is sketched (Dahlgaard, Knudsen and Thorup, 2017): in round i every
   element is thrown into one of ``t`` bins with a value that starts with i, and a
   bin keeps its smallest value. Rounds go on until every bin has a value; from
   round t on, round t + b aims at bin b, so that 2t rounds always suffice. Two sets
   agree in a bin with a probability equal to their similarity, as in MinHash, but
   most sets need a few rounds instead of t.
2. Documents with equal sets form a class at once, and only the one with the
   smallest id goes on.
3. Sketches are cut into bands. Documents that agree in a whole band meet in a
   bucket, where each is compared with the bucket's first document only, so that a
   bucket of n documents gives n - 1 pairs. Pairs are confirmed on the full sets.
4. Where a bucket still holds documents of different groups, all pairs across groups are
   compared as well: one by one in small buckets, and in large ones as blocks of
   documents, which report just enough links to join what belongs together. So each
   pair of documents that shares a bucket ends in one group or has been compared.

With the default of 36 bands of 6, a pair at similarity 0.8 shares no bucket with
a probability of 2 in 100,000.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.components import components
from basketlift.llm.skew import checked_broadcast_join, spread_join
from basketlift.llm.words import Words, chunks, mix, sequence_hashes, text_bytes
from basketlift.session import stored

BANDS = 36
BAND_SIZE = 6
SMALL_BUCKET = 32
BLOCK_DOCS = 500
COLUMNS_AT_ONCE = 4096


def shingle_sets(words: Words, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, and where each text's set
    starts (one more entry at the end). A text with fewer words than ``shingle`` has
    its whole sequence as one; a text without words has none."""
    texts = len(words.first) - 1
    of = words.text_of()
    hashes = sequence_hashes(words.hashes, shingle)
    whole = of[: len(hashes)] == of[shingle - 1 :][: len(hashes)]
    hashes, of = hashes[whole], of[: len(hashes)][whole]
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < shingle))
    if len(short):
        own = [sequence_hashes(words.hashes[words.first[d] : words.first[d + 1]], int(words.first[d + 1] - words.first[d]))[0] for d in short]
        hashes, of = np.concatenate((hashes, np.array(own, np.uint64))), np.concatenate((of, short))
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(texts + 1))


def sketch(hashes: np.ndarray, first: np.ndarray, bins: int) -> np.ndarray:
    """One row of ``bins`` values for each set that has elements."""
    sets = np.flatnonzero(np.diff(first))
    of = np.repeat(np.arange(len(sets)), np.diff(first)[sets])
    empty = np.uint64(2**64 - 1)
    out = np.full((len(sets), bins), empty, np.uint64)
    for i in range(2 * bins):
        value = mix(hashes + np.uint64((i + 1) * 0xD6E8FEB86659FD93 % 2**64))
        into = (value >> np.uint64(40)) % np.uint64(bins) if i < bins else np.full(len(value), i - bins, np.uint64)
        ranked = np.uint64(i << 40) | (mix(value) >> np.uint64(24))
        np.minimum.at(out.reshape(-1), of * bins + into.astype(np.int64), ranked)
        open_sets = (out == empty).any(axis=1)
        if not open_sets.any():
            break
        going = open_sets[of]
        hashes, of = hashes[going], of[going]
    return out


def document_sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int, bands: int, band_size: int) -> DataFrame:
    """doc_id, n_shingles, the two halves of a 128-bit digest of the set, and a hash
    of each band; the last three are null for a document without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            hashes, first = shingle_sets(Words(data, offsets, lower=True), shingle)
            sizes = np.diff(first)
            some = sizes > 0
            rows = sketch(hashes, first, bands * band_size).reshape(-1, bands, band_size)
            band = np.zeros(rows.shape[:2], np.uint64)
            for i in range(band_size):
                band = mix(band + rows[:, :, i])
            band = mix(band + np.arange(bands, dtype=np.uint64)).astype(np.int64)
            digests = []
            for seed in (1, 2):
                total = np.zeros(len(hashes) + 1, np.uint64)
                np.cumsum(mix(hashes ^ np.uint64(seed)), out=total[1:])
                digests.append(pa.array((total[first[1:]] - total[first[:-1]]).astype(np.int64), mask=~some))
            at = np.concatenate(([0], np.cumsum(some * bands))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at, mask=np.append(~some, False)), pa.array(band.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes.astype(np.int64)), *digests, lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def similar(part: pa.RecordBatch, shingle: int, percent: int) -> np.ndarray:
    """For each row, whether the sets of text_a and text_b are similar enough."""
    sets = [shingle_sets(Words(*text_bytes(part.column(c)), lower=True), shingle) for c in ("text_a", "text_b")]
    total = sum(np.diff(first) for _, first in sets)
    hashes = np.concatenate([hashes for hashes, _ in sets])
    row = np.concatenate([np.repeat(np.arange(len(part)), np.diff(first)) for _, first in sets])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    shared = np.bincount(row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])], minlength=len(part))
    return (total > shared) & (100 * shared >= percent * (total - shared))


def confirmed(pairs: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Of the stored pairs (a, b) of document ids, those whose full sets are similar
    enough: 100 * intersection >= percent * union, in whole numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in chunks(iter([batch]), "text_a"):
                keep = pa.array(similar(part, shingle, percent))
                yield pa.RecordBatch.from_arrays([part.column(c).filter(keep) for c in "ab"], ["a", "b"])

    def named(side: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))

    of_a = named("a").join(pairs.select("a").distinct(), "a")
    both = spread_join(spread_join(pairs, named("b"), ["b"]), of_a, ["a"], counted=pairs)
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    band_size: int = BAND_SIZE,
) -> DataFrame:
    """The group of each document among its near-duplicates.

    Returns doc_id, n_shingles (size of the set), component_id (the smallest id in
    the group) and kept (true for the document with that id), one row for each row
    of ``docs``; other columns of ``docs`` are ignored. A null or blank text has an
    empty set and a group of its own. A null id is linked with nothing and kept. An
    empty table gives an empty result. Rows that repeat an id are separate documents
    that share their links.
    """
    sketches = stored(document_sketches(docs, id_col, text_col, shingle, bands, band_size), "sketches")
    classes = sketches.where("set_a is not null and doc_id is not null").groupBy("set_a", "set_b")
    firsts = stored(classes.agg(F.min("doc_id").alias("a"), F.first("bands").alias("bands")), "classes")

    members = stored(firsts.select("a", F.explode("bands").alias("bucket")).distinct(), "band-members")
    shared = members.groupBy("bucket").agg(F.min("a").alias("first"), F.max("a").alias("last")).where("first < last")
    buckets = stored(spread_join(members, shared.select("bucket", "first"), ["bucket"]), "buckets")
    ids = stored(buckets.select(F.col("a").alias("doc_id")).distinct(), "candidates")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    texts = stored(checked_broadcast_join(texts, ids, "doc_id"), "candidate-texts")

    stars = stored(buckets.where("a > first").select(F.col("first").alias("a"), F.col("a").alias("b")).distinct(), "pairs")
    links = stored(confirmed(stars, texts, shingle, percent), "links")
    groups = components(links)
    apart = in_mixed_buckets(buckets.select("bucket", "a"), groups)
    crossing = stored(pairs_across_groups(apart.where(F.col("held") <= SMALL_BUCKET)).join(stars, ["a", "b"], "left_anti"), "pairs")
    more = confirmed(crossing, texts, shingle, percent).union(links_across_groups(apart.where(F.col("held") > SMALL_BUCKET), texts, shingle, percent))
    more = stored(more, "links")
    if not more.isEmpty():
        groups = components(links.union(more))

    of_class = firsts.join(groups.withColumnRenamed("node", "a"), "a", "left").select("set_a", "set_b", F.coalesce("component", "a").alias("component"))
    out = spread_join(sketches.drop("bands"), of_class, ["set_a", "set_b"], "left")
    component = F.coalesce("component", "doc_id")
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def in_mixed_buckets(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """The rows of buckets that hold documents of several groups, with each one's group and
    the number of documents in the bucket."""
    labels = groups.select(F.col("node").alias("a"), "component")
    labelled = stored(spread_join(buckets, labels, ["a"], "left").withColumn("component", F.coalesce("component", "a")), "labelled")
    held = labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("held"))
    return stored(spread_join(labelled, held.where("least < most").select("bucket", "held"), ["bucket"]), "mixed-buckets")


def pairs_across_groups(apart: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of documents that share a bucket but no group."""
    other = apart.select("bucket", F.col("a").alias("b"), F.col("component").alias("other"))
    return apart.join(other, "bucket").where("a < b and component != other").select("a", "b").distinct()


def links_across_groups(apart: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links (a, b) that join groups within large buckets. A bucket is cut into blocks of
    about BLOCK_DOCS documents, and each two blocks meet in one task."""

    def run(rows: pa.Table) -> pa.Table:
        ids, group = rows.column("a").to_numpy(), rows.column("component").to_numpy()
        hashes, first = shingle_sets(Words(*text_bytes(rows.column("text").combine_chunks()), lower=True), shingle)
        size = np.diff(first)
        group = np.unique(group, return_inverse=True)[1]
        rest = np.flatnonzero(group != np.bincount(group).argmax())  # the largest group need not meet itself
        column, count = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
        of, shared = np.repeat(np.arange(len(ids)), size), count[column] > 1
        of, column = of[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        of, column = of[order], column[order]
        both = np.zeros((len(rest), len(ids)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS_AT_ONCE):
            part = slice(*np.searchsorted(column, [low, low + COLUMNS_AT_ONCE]))
            has = np.zeros((len(ids), COLUMNS_AT_ONCE), np.float32)
            has[of[part], column[part] - low] = 1
            both += has[rest] @ has.T
        linked = 100 * both >= percent * (size[rest][:, None] + size - both)
        a, b = np.nonzero(linked & (group[rest][:, None] != group))
        joins = np.unique(np.stack([group[rest[a]], group[b]]), axis=1, return_index=True)[1]  # one link for each two groups
        return pa.table({"a": ids[rest[a[joins]]], "b": ids[b[joins]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    blocks = F.ceil(F.col("held") / BLOCK_DOCS).cast("int")
    own = F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")
    met = apart.withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    met = met.select("bucket", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"), "a", "component")
    with_text = met.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
    return with_text.groupBy("bucket", "row", "column").applyInArrow(run, "a long, b long")
