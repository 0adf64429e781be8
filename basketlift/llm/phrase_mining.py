"""Find the phrases of two to four words that stand together more often than apart.

A phrase scores by how often it occurs against its parts, at the cut where it holds together
least. All words and word pairs are counted. Longer phrases grow from pairs, best first: how
often a pair occurs bounds the score of every phrase that begins or ends with it, so only pairs
whose bound reaches a language's current threshold are grown. The threshold falls until enough
phrases of each language score above it.

The pairs to grow travel to the tasks as a bitmap of fixed size. Where two pairs share
a bit, some phrases are counted for nothing, but no count changes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.words import Words, chunks, mix, sequence_hashes, text_bytes
from basketlift.session import stored

SCALE = 2_000_000
PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
MARK = 255  # never part of UTF-8
BITMAP_BITS = 1 << 26
CHUNK_BYTES = 1 << 19  # arrays of a chunk take about 80 times its size
COUNTS = "lang string, phrase string, words int, f long"
FREQUENT, GROWS_ON, GROWS_BACK = 1, 2, 3


def with_marks(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put a word of its own, one MARK, where a piece ends."""
    ends = PIECE_ENDS[data]
    places = np.concatenate(([0], np.cumsum(np.where(ends, 3, 1))))
    out = np.full(places[-1], 32, np.uint8)
    out[places[:-1] + ends] = np.where(ends, np.uint8(MARK), data)
    return out, places[at]


def cut_out(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of ``data`` from each begin to its end, as strings."""
    offsets = np.concatenate(([0], np.cumsum(ends - begins))).astype(np.int64)
    picked = data[np.repeat(begins - offsets[:-1], ends - begins) + np.arange(offsets[-1])]
    large = pa.Array.from_buffers(pa.large_string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(picked)])
    return large.cast(pa.string())


def counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different key first stands, and how often it occurs."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def lang_hashes(langs: pa.Array) -> np.ndarray:
    """A hash of each language name."""
    encoded = langs.dictionary_encode()
    names = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in encoded.dictionary.to_pylist()]
    return np.array(names, np.uint64)[encoded.indices.to_numpy(zero_copy_only=False)]


def bit_of(pairs: np.ndarray, langs: np.ndarray, role: int) -> np.ndarray:
    """The bit that stands for a pair of words of a language in one of three roles."""
    return (mix(pairs + langs * np.uint64(2 * role + 1)) & np.uint64(BITMAP_BITS - 1)).astype(np.int64)


def phrase_counts(docs: DataFrame, sizes: list[int], pairs: DataFrame | None = None) -> DataFrame:
    """How often each phrase of ``sizes`` words occurs in (lang, text). The empty phrase counts all words.

    With ``pairs``, a table of ``pair_bits``, only phrases count that consist of frequent pairs
    and begin or end with one to be grown.
    """
    bitmap = None if pairs is None else docs.sparkSession.sparkContext.broadcast(bitmap_of(pairs))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, at in chunks(batches, "text", CHUNK_BYTES):
            words = Words(*with_marks(data, at), lower=True)
            marks = words.data[words.starts[:-1]] == MARK
            text, lang = words.text_of(), lang_hashes(part.column("lang"))[words.text_of()]
            piece = np.cumsum(marks) + text
            found = []
            if bitmap is None:
                per_text = np.bincount(text[~marks], minlength=len(part))
                found.append((part.column("lang"), pa.array([""] * len(part)), 0, per_text))
            else:
                both = sequence_hashes(words.hashes, 2)
                on, back, frequent = (is_set(bitmap.value, bit_of(both, lang[: len(both)], role)) for role in (GROWS_ON, GROWS_BACK, FREQUENT))
            for n in sizes:
                count = max(0, len(words) - n + 1)
                whole = (piece[:count] == piece[n - 1 :]) & ~marks[:count]
                if bitmap is not None:
                    whole &= on[:count] | back[n - 2 :]
                    for i in range(n - 1):
                        whole &= frequent[i : i + count]
                places = np.flatnonzero(whole)
                first, times = counted(mix(sequence_hashes(words.hashes, n)[places] + lang[places]))
                first = places[first]
                phrases = cut_out(words.data, words.starts[first], words.starts[first + n] - 1)
                found.append((part.column("lang").take(pa.array(text[first])), phrases, n, times))
            for langs, phrases, n, times in found:
                yield pa.record_batch(
                    [langs, phrases, pa.array(np.full(len(phrases), n, np.int32)), pa.array(times.astype(np.int64))], ["lang", "phrase", "words", "f"]
                )

    return docs.mapInArrow(find, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f"))


def pair_bits(pairs: DataFrame) -> DataFrame:
    """The bits of (lang, phrase, on, back): pairs that phrases contain, go on from or end with."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both, lang = sequence_hashes(Words(*text_bytes(batch.column("phrase"))).hashes, 2)[::2], lang_hashes(batch.column("lang"))
            bits = [bit_of(both, lang, FREQUENT)]
            for column, role in (("on", GROWS_ON), ("back", GROWS_BACK)):
                bits.append(bit_of(both, lang, role)[batch.column(column).to_numpy(zero_copy_only=False)])
            yield pa.record_batch([pa.array(np.concatenate(bits) + 1)], ["bit"])

    return pairs.select("lang", "phrase", "on", "back").mapInArrow(find, "bit long")


def bitmap_of(bits: DataFrame) -> np.ndarray:
    """Gather bits, numbered from 1, in BITMAP_BITS / 8 bytes. No more than that reaches the driver."""
    rows = bits.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    found = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for bucket, part in rows:
        found[bucket - 1] = np.frombuffer(part, np.uint8)
    return found.reshape(-1)


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8) & np.uint8(1)).astype(bool)


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score of each phrase at its weakest cut, with the counts l and r of the two parts.

    Phrases with a part that is not in ``counts`` are left out."""
    cuts = phrases.select("*", F.split("phrase", " ").alias("_w"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "phrase", "words", "f", "k", F.array_join(F.slice("_w", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("_w", F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"),
    )
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    score = F.expr(f"cast({SCALE} * cast(f as decimal(20)) div (cast(l as decimal(20)) + r) as long)")
    weakest = cuts.groupBy("lang", "phrase", "words", "f").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.count("*").alias("cuts"))
    return weakest.where("cuts = words - 1").select("lang", "phrase", "words", "f", "cut.score", "cut.l", "cut.r")


def not_covered(phrases: DataFrame, longer: DataFrame, percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside one longer phrase. It is enough to look one word further:
    what lies between a phrase and a longer one occurs no less often than the longer one."""
    words = F.split("phrase", " ")
    shorter = F.array(*[F.array_join(F.slice(words, F.lit(i), F.col("words") - 1), " ") for i in (1, 2)])
    most = longer.select("lang", "f", F.explode(shorter).alias("phrase")).groupBy("lang", "phrase").agg(F.max("f").alias("_most"))
    joined = phrases.join(most, ["lang", "phrase"], "left")
    return joined.where(F.expr(f"_most is null or 100 * cast(_most as decimal(20)) < {percent} * cast(f as decimal(20))")).drop("_most")


def thresholds(pairs: DataFrame, want: int) -> DataFrame:
    """For each language the score that ``want`` pairs reach, or 0. Scores are whole numbers up to
    SCALE / 2, so there are few of them."""
    by_score = pairs.groupBy("lang", "score").agg(F.count("*").alias("pairs"))
    above = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.col("score").desc()))
    reached = F.max(F.when(F.col("above") >= want, F.col("score")))
    return by_score.withColumn("above", above).groupBy("lang").agg(F.coalesce(reached, F.lit(0)).alias("least"))


def mine_phrases(docs: DataFrame, top: int = 2000, min_count: int = 30, percent: int = 80, ahead: int = 2) -> DataFrame:
    """The ``top`` phrases of each language by score.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and A-Z become lower case. Phrases
    occur ``min_count`` times at least, and aren't inside a longer phrase that occurs ``percent``
    per cent as often. Score: SCALE * a / (l + r), rounded down, for the cut where it is lowest.
    Ties go to the more frequent phrase, then in byte order.

    Returns lang (``und`` if null), rank, phrase, a (occurrences), l and r (those of its parts), n (words
    of the language) and score. Null and empty texts hold no words; repeated rows count each
    time; other columns are ignored. Languages without such phrases have no rows.
    Pairs are first grown down to the score that ``ahead`` times ``top`` of them reach.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(phrase_counts(docs, [1, 2]).where((F.col("f") >= min_count) | (F.col("words") == 0)), "phrase-counts")
    short = counts.where("words > 0")
    pairs = stored(scored(short.where("words = 2"), short), "word-pairs")
    found, want = [], ahead * top
    open_langs = pairs.select("lang").distinct()
    while True:
        least = stored(thresholds(pairs.join(open_langs, "lang"), want), "thresholds")
        if least.isEmpty():
            break
        near = pairs.join(least, "lang")
        grows = [F.expr(f"{SCALE} * cast(f as decimal(20)) div (cast(f as decimal(20)) + {part}) >= least") for part in ("l", "r")]
        bits = pair_bits(near.select("lang", "phrase", grows[0].alias("on"), grows[1].alias("back")))
        longer = stored(phrase_counts(docs, [3, 4], bits).where(F.col("f") >= min_count), "longer-phrases")
        both = near.drop("least").unionByName(scored(longer, short.unionByName(longer)))
        high = both.join(least, "lang").where("score >= least")
        kept = stored(not_covered(high, longer, percent), "phrases")
        done = least.join(kept.groupBy("lang").agg(F.count("*").alias("kept")), "lang", "left").where((F.col("kept") >= top) | (F.col("least") == 0))
        done = stored(done.select("lang"), "settled-languages")
        found.append(kept.join(done, "lang").drop("least"))
        open_langs = least.select("lang").join(done, "lang", "left_anti")
        want *= 4
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("f").desc(), "phrase")
    kept = found[0] if found else pairs
    for part in found[1:]:
        kept = kept.unionByName(part)
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    words = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "l", "r", "n", "score")
