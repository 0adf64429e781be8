"""Exact removal of long passages that an earlier document already holds.

A window is ``window`` consecutive words of one document. A word goes when it lies
in a window whose word sequence also starts in a document with a smaller id.

Equal windows have an equal minimiser: the smallest hash among their runs of
``SEED`` words. So consecutive windows of a document that share a minimiser travel
together, as one packed string, to that minimiser's bucket, where windows are
ranked by their words and equal ones meet.

1. Minimisers are counted over all documents. A window whose minimiser occurs in
   one document only cannot repeat, and its text stays where it is.
2. The packed strings of the other minimisers go to their buckets. There, each
   window learns the smallest document id that holds it.
3. A minimiser with a large share of all strings, as a passage has that occurs in
   thousands of documents, would make one huge bucket. Its windows travel one by
   one instead, as 128-bit digests, which are counted before they are shuffled.
4. Each document loses the words of its repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlift.llm.skew import checked_broadcast_join, spread_join
from basketlift.llm.words import Words, chunks, sequence_hashes, text_bytes, word_places
from basketlift.session import stored

SEED = 8
BUCKET_ROWS = 2000
BATCH_BYTES = 4 << 20


def minimiser_runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows of one text that share a minimiser: the minimiser,
    the text's index, the first word of the first window and the number of windows."""
    seed = min(SEED, window)
    low = sequence_hashes(words.hashes, seed)
    width, have = window - seed + 1, 1
    while have < width:  # smallest of the next ``have`` hashes, doubled up to ``width``
        step = min(have, width - have)
        low = np.minimum(low[: len(low) - step], low[step:]) if len(low) > step else low[:0]
        have += step
    of = words.text_of()
    at = np.flatnonzero(of[: len(low)] == of[window - 1 :][: len(low)])
    low, of = low[at], of[at]
    new = np.ones(len(at), bool)
    new[1:] = (low[1:] != low[:-1]) | (of[1:] != of[:-1])
    first = np.flatnonzero(new)
    return low[first].view(np.int64), of[first], at[first], np.diff(np.append(first, len(at)))


def minimisers(rows: DataFrame, window: int) -> DataFrame:
    """One row (minimiser, doc_id) for each packed string that a document would send."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            low, of, _, _ = minimiser_runs(Words(data, offsets), window)
            yield pa.RecordBatch.from_arrays([pa.array(low), part.column("doc_id").take(pa.array(of))], ["minimiser", "doc_id"])

    return rows.mapInArrow(run, "minimiser long, doc_id long")


def packed_strings(rows: DataFrame, window: int, hot: list[int]) -> DataFrame:
    """The packed strings of all minimisers but the hot ones, with the place of their
    first word in the document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            words = Words(data, offsets)
            low, of, at, windows = minimiser_runs(words, window)
            own = ~np.isin(low, hot)
            low, of, at, windows = low[own], of[own], at[own], windows[own]
            text = words.data.tobytes()
            ends = words.starts[at + windows + window - 1]
            packed = [text[a:b] for a, b in zip(words.starts[at].tolist(), ends.tolist())]
            columns = [pa.array(low), part.column("doc_id").take(pa.array(of)), part.column("text_key").take(pa.array(of)), pa.array((at - words.first[of]).astype(np.int32)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["minimiser", "doc_id", "text_key", "start", "packed"])

    return rows.mapInArrow(run, "minimiser long, doc_id long, text_key long, start int, packed binary")


def window_ranks(words: np.ndarray, window: int) -> np.ndarray:
    """A number for the run of ``window`` words from each place on; equal runs, and
    only those, have equal numbers. Runs of 1, 2, 4 ... words are ranked in turn, each
    by the ranks of its two halves."""
    ranks, have = words.astype(np.int64), 1
    while have < window and len(ranks):
        step = min(have, window - have)
        ranks = ranks[: max(0, len(ranks) - step)] * (int(ranks.max()) + 1) + ranks[step:]
        ranks = np.unique(ranks, return_inverse=True)[1]
        have += step
    return ranks


def repeated_in_bucket(rows: pa.Table, window: int) -> pa.RecordBatch:
    """Spans of words (doc_id, text_key, start, stop) in windows that a smaller id holds too."""
    data, offsets = text_bytes(rows.column("packed").combine_chunks())
    ends = np.flatnonzero(data == 32) + 1
    starts = np.concatenate(([0], ends))
    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])
    ranks = window_ranks(tokens.dictionary_encode().indices.to_numpy(), window)
    first = np.searchsorted(starts, offsets)
    of = np.repeat(np.arange(len(rows)), np.diff(first))
    at = np.flatnonzero(of[: len(ranks)] == of[window - 1 :][: len(ranks)])
    ids = rows.column("doc_id").to_numpy()
    own = ids[of[at]]
    least = np.full(int(ranks.max()) + 1 if len(ranks) else 0, np.iinfo(np.int64).max)
    np.minimum.at(least, ranks[at], own)
    at = at[least[ranks[at]] < own]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (of[at][1:] != of[at][:-1])
    begin = at[new]
    end = at[np.append(new[1:], True)] if len(at) else at
    row = of[begin]
    start = rows.column("start").to_numpy()[row] + begin - first[row]
    picked = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id").combine_chunks().take(picked), rows.column("text_key").combine_chunks().take(picked), pa.array(start.astype(np.int32)), pa.array((start + end - begin + window).astype(np.int32))],
        ["doc_id", "text_key", "start", "stop"],
    )


def repeated_spans(strings: DataFrame, window: int) -> DataFrame:
    """Bring the strings of each minimiser together and compare their windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for part, data, _ in chunks(iter([batch]), "packed"):
                held.append(part)
                size += len(data)
                if size > BATCH_BYTES:  # hold the last minimiser back, as its bucket may go on
                    rows = pa.Table.from_batches(held)
                    low = rows.column("minimiser").to_numpy()
                    cut = int(np.searchsorted(low, low[-1]))
                    if cut:
                        yield repeated_in_bucket(rows.slice(0, cut), window)
                        held = rows.slice(cut).combine_chunks().to_batches()
                        size = rows.slice(cut).nbytes
        if held:
            yield repeated_in_bucket(pa.Table.from_batches(held), window)

    dealt = strings.repartition("minimiser").sortWithinPartitions("minimiser")
    return dealt.mapInArrow(run, "doc_id long, text_key long, start int, stop int")


def common_spans(rows: DataFrame, window: int, hot: list[int]) -> DataFrame:
    """Repeated windows among those of the hot minimisers, one by one by digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in chunks(batches, "text"):
            words = Words(data, offsets)
            low, of, at, windows = minimiser_runs(words, window)
            own = np.isin(low, hot)
            of, at, windows = of[own], at[own], windows[own]
            each = np.repeat(at - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
            of = np.repeat(of, windows)
            text = words.data.tobytes()
            spans = zip(words.starts[each].tolist(), words.starts[each + window].tolist())
            digests = [hashlib.blake2b(text[a:b], digest_size=16).digest() for a, b in spans]
            columns = [pa.array(digests, pa.binary()), part.column("doc_id").take(pa.array(of)), part.column("text_key").take(pa.array(of)), pa.array((each - words.first[of]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "text_key", "start"])

    found = stored(rows.mapInArrow(run, "digest binary, doc_id long, text_key long, start int"), "common-windows")
    repeated = found.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (
        spread_join(found, repeated.select("digest", "first"), ["digest"])
        .where("doc_id > first")
        .select("doc_id", "text_key", "start", (F.col("start") + window).alias("stop"))
    )


def laid_out(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """Some runs of words (begin, stop) of a text, with their white space. Between two runs,
    the white space on both sides of the gap stays, but for spaces and tabs before it."""
    starts, ends = word_places(text)
    out = b""
    for begin, stop in runs:
        low = ends[begin - 1] if out else starts[begin] if begin else 0
        out += text[low : starts[stop]].rstrip(b" \t") if stop < len(starts) else text[low:]
    return out


def without_spans(rows: DataFrame, layout: bool) -> DataFrame:
    """Drop the words of each row's spans; the rest is joined by single spaces, or keeps
    its white space with ``layout``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, _ in chunks(iter([batch]), "text"):
                total, gone, kept = [], [], []
                for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                    words = (text or "").encode().split()
                    runs, at = [], 0
                    for span in sorted(spans or (), key=lambda s: s["start"]):
                        runs.append((at, span["start"]))
                        at = max(at, span["stop"])
                    runs = [(a, b) for a, b in [*runs, (at, len(words))] if a < b]
                    total.append(len(words))
                    gone.append(len(words) - sum(b - a for a, b in runs))
                    if text is None or layout and not gone[-1]:
                        kept.append(text)
                    elif layout:
                        kept.append(laid_out(text.encode(), runs).decode())
                    else:
                        kept.append(b" ".join(w for a, b in runs for w in words[a:b]).decode())
                columns = [*part.columns[:-1], pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names[:-1], "n_words", "n_removed", "kept_text"])

    return rows.mapInArrow(run, "doc_id long, text_key long, text string, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, layout: bool = False) -> DataFrame:
    """Each document without the passages that a document with a smaller id holds.

    Returns doc_id, text_key, n_words (long), n_removed (long) and kept_text (the
    words left, joined by single spaces, or with ``layout`` with their line breaks and
    other white space as they were), one row for each row of ``docs``. Texts
    shorter than a window stay whole. A null text has no words and stays null. A row
    with a null id neither loses words nor makes others lose them. Rows that repeat
    an id do not count as earlier than one another. An empty table gives an empty result.
    """
    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    long_rows = rows.where("doc_id is not null and text is not null")

    counts = minimisers(long_rows.select("doc_id", "text"), window).groupBy("minimiser")
    several = stored(
        counts.agg(F.count("*").alias("strings"), F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"), "minimisers"
    )
    most = max(BUCKET_ROWS, (several.agg(F.sum("strings")).first()[0] or 0) // 1_000_000)
    hot = [r[0] for r in several.where(F.col("strings") > most).select("minimiser").collect()]

    shared = several.where(F.col("strings") <= most).select("minimiser")
    spans = repeated_spans(checked_broadcast_join(packed_strings(long_rows, window, hot), shared, "minimiser"), window)
    if hot:
        spans = spans.union(common_spans(long_rows, window, hot))
    by_doc = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return without_spans(rows.join(by_doc, ["doc_id", "text_key"], "left"), layout).drop("text")
