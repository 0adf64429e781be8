"""Mix sources to target weights, in fixed-length blocks of words.

1. The words of each source are packed end to end and cut into blocks of ``block``
   words, so that a block may hold the end of one document and the start of the next.
2. Each source's target fixes how many blocks the mix draws from it. Output shards
   have ``slots`` places each. How many of a shard's places a source gets is drawn at
   random, as in a multinomial draw, but on condition that all shards together meet the
   targets. Halving the list of shards again and again, with one draw at each cut, lets
   every task work out its own shards alone.
3. The draws of a source run through a pseudorandom permutation of its blocks, then
   through another one, so that no block comes twice before all came once.
4. Blocks are joined to the places by source and block number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, lgamma, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.skew import checked_broadcast_join
from basketlift.llm.words import chunks, word_count, word_places
from basketlift.session import stored

BLOCK = 1024
SLOTS = 1024
STRETCHES = 4096
ROUNDS = 4


@dataclass(frozen=True)
class Draws:
    """What the mix takes from one source: ``draws`` blocks, the last cut to ``last`` words."""

    source: str | None
    blocks: int
    draws: int
    last: int


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = 2.0) -> dict[str | None, float]:
    """Share ``total`` words among the sources by weight. No source gives more than
    ``most`` times its size; what exceeds that is shared among the others again."""
    out: dict[str | None, float] = {}
    open_sources = set(sizes)
    while open_sources:
        left = total - sum(out.values())
        weight = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / weight > most * sizes[s]}
        if not full:
            return out | {s: left * weights[s] / weight for s in open_sources}
        out |= {s: most * sizes[s] for s in full}
        open_sources -= full
    return out


def scrambled(half: np.ndarray, key: int, turn: int) -> np.ndarray:
    mixed = (half + np.uint64((key + turn * 0x9E3779B97F4A7C15) % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(32)


def permuted(index: np.ndarray, size: int, key: int, backwards: bool = False) -> np.ndarray:
    """A pseudorandom permutation of 0 to size - 1, or its inverse: a Feistel network over the
    next power of four, repeated for values that fall outside."""
    bits = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << bits) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.ones(len(out), bool)
    while todo.any():
        left, right = out[todo] >> bits, out[todo] & mask
        for turn in range(ROUNDS):
            if backwards:
                left, right = right ^ (scrambled(left, key, ROUNDS - 1 - turn) & mask), left
            else:
                left, right = right, left ^ (scrambled(right, key, turn) & mask)
        out[todo] = (left << bits) | right
        todo = out >= size
    return out.astype(np.int64)


def last_place(size: int, key: int) -> int:
    """Where the permutation puts the last block, which may be shorter than the others."""
    return int(permuted(np.array([size - 1]), size, key, backwards=True)[0])


def source_key(seed: int, source: int, turn: int) -> int:
    return (seed * 1_000_003 + source * 8191 + turn) * 0xD6E8FEB86659FD93 % 2**64


def planned(source: str | None, number: int, words: int, target: float, block: int, seed: int) -> Draws:
    """Number of blocks to draw so that their words add up to the target."""
    blocks, want = -(-words // block), round(target)
    if not want or not words:
        return Draws(source, blocks, 0, 0)
    turns, rest = divmod(want, words)
    if not rest:
        turns, rest = turns - 1, words
    short = blocks * block - words
    place = last_place(blocks, source_key(seed, number, turns)) if short else blocks
    draws = -(-rest // block)
    if draws > place:  # the short block is among them
        draws = max(place + 1, -(-(rest + short) // block))
    size = block - short if draws - 1 == place else block
    last = size - ((draws * block - (short if draws > place else 0)) - rest)
    return Draws(source, blocks, turns * blocks + draws, last)


def number_drawn(random: np.random.Generator, own: int, others: int, places: int) -> int:
    """How many of ``places`` drawn without replacement fall to ``own`` of all blocks. Devroye's
    rejection method for log-concave distributions, which takes a few tries at any size."""
    low, high = max(0, places - others), min(own, places)
    if low == high:
        return low

    def log_weight(k: int) -> float:
        return -lgamma(k + 1) - lgamma(own - k + 1) - lgamma(places - k + 1) - lgamma(others - places + k + 1)

    most = (places + 1) * (own + 1) // (own + others + 2)
    whole = lgamma(own + 1) + lgamma(others + 1) + lgamma(places + 1) + lgamma(own + others - places + 1) - lgamma(own + others + 1)
    peak = exp(min(0.0, whole + log_weight(most)))
    flat = 1 + peak / 2
    while True:
        a, b, c, sign = random.random(4)
        away = b * flat / peak if a < flat / (1 + flat) else (flat - log(1 - b)) / peak
        k = most + round(away if sign < 0.5 else -away)
        if low <= k <= high and c * min(1.0, exp(flat - peak * away)) <= exp(log_weight(k) - log_weight(most)):
            return k


def shard_counts(shard: int, shards: int, slots: int, draws: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """How many places of this shard each source has, and how many it has in the shards before."""
    low, high = 0, shards
    here, before = draws.copy(), np.zeros_like(draws)
    while high - low > 1:
        middle = (low + high) // 2
        random, rest = np.random.default_rng([seed, low, high]), int(here.sum())
        places, left = min((middle - low) * slots, rest), np.zeros_like(here)
        for source, own in enumerate(here.tolist()):
            rest -= own
            left[source] = number_drawn(random, own, rest, places)
            places -= int(left[source])
        if shard < middle:
            high, here = middle, left
        else:
            low, here, before = middle, here - left, before + left
    return here, before


def places(plan: list[Draws], slots: int, block: int, seed: int, docs: DataFrame) -> DataFrame:
    """shard, slot, source_no, block and words: what fills each place of the mix."""
    draws = np.array([d.draws for d in plan], np.int64)
    shards = max(1, -(-int(draws.sum()) // slots))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                here, before = shard_counts(int(shard), shards, slots, draws, seed)
                source = np.repeat(np.arange(len(plan)), here)
                number = np.repeat(before - np.cumsum(here) + here, here) + np.arange(len(source))
                drawn, words = np.zeros(len(source), np.int64), np.full(len(source), block)
                for s in np.flatnonzero(here):
                    own = np.flatnonzero(source == s)
                    turn, index = np.divmod(number[own], plan[s].blocks)
                    for t in np.unique(turn):
                        drawn[own[turn == t]] = permuted(index[turn == t], plan[s].blocks, source_key(seed, int(s), int(t)))
                    words[own[number[own] == plan[s].draws - 1]] = plan[s].last
                slot = np.random.default_rng([seed, int(shard)]).permutation(len(source))
                yield pd.DataFrame({"shard": shard, "slot": slot, "source_no": source, "block": drawn, "words": words})

    spark = docs.sparkSession
    return spark.range(shards).mapInPandas(run, "shard long, slot long, source_no int, block long, words long")


@dataclass(frozen=True)
class Mix:
    """documents: row_key, doc_id, size, source_no, start, the place of the document's first
    word in its source, and copy, its number among equal rows. sources: source_no, source, source_size, target. pieces:
    row_key, shard, slot, begin and stop, the words of a document in a place of the mix."""

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def key_of_copy(key: str, copy: str) -> Column:
    """The row key of the first, second ... of some equal rows, from the hash that they
    share. The first one's is the hash. Applied again, it gives the hash back."""
    return F.col(key).bitwiseXOR(F.col(copy).cast("long") - 1)


def mixed(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    block: int = BLOCK,
    slots: int = SLOTS,
    seed: int = 17,
) -> Mix:
    """Plan a mix with ``share`` times the words of ``docs``.

    ``weights``: relative weights of the sources in code point order, a null source last,
    repeated as often as needed. One row per source passes through the driver. The mix
    is the same in each run over the same rows. A null text has no words. Rows
    that repeat an id are separate documents, equal ones too. An empty table gives an
    empty mix.
    """
    spark = docs.sparkSession
    text, source = F.col(text_col), F.col(source_col).cast("string")
    key = F.xxhash64(F.col(id_col), text, source)
    rows = docs.select(key.alias("row_key"), F.col(id_col).alias("doc_id"), word_count(text).alias("size"), source.alias("source"))
    rows = stored(rows.withColumn("stretch", F.pmod("row_key", F.lit(STRETCHES))), "sizes")

    sizes = {r[0]: r[1] for r in rows.groupBy("source").agg(F.sum("size")).collect()}
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    of = {name: float(weights[i % len(weights)]) for i, name in enumerate(names)}
    wanted = targets({n: sizes[n] for n in names}, of, share * sum(sizes.values()))
    plan = [planned(n, i, sizes[n], wanted[n], block, seed) for i, n in enumerate(names)]
    table = [(i, n, sizes[n], float(wanted[n])) for i, n in enumerate(names)]
    sources = spark.createDataFrame(table, "source_no int, source string, source_size long, target double")

    named = rows.join(F.broadcast(sources), rows["source"].eqNullSafe(sources["source"])).drop("source", "source_size", "target")
    before = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = named.groupBy("source_no", "stretch").agg(F.sum("size").alias("words"))
    stretches = stretches.select("source_no", "stretch", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_no", "stretch").orderBy("row_key").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("offset") + F.coalesce(F.sum("size").over(within), F.lit(0))
    copy = F.row_number().over(Window.partitionBy("source_no", "stretch", "row_key").orderBy("row_key"))
    packed = named.join(F.broadcast(stretches), ["source_no", "stretch"]).withColumns({"start": start, "copy": copy})
    documents = stored(packed.withColumn("row_key", key_of_copy("row_key", "copy")).drop("stretch", "offset"), "packed")

    parts = documents.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block}, (start + size - 1) div {block})")))
    # stored, so that Spark knows their size: it would take the places of a shard for one row, and broadcast them all
    drawn = stored(places(plan, slots, block, seed, docs), "places").join(parts, ["source_no", "block"])
    begin = F.greatest(F.col("block") * block - F.col("start"), F.lit(0))
    stop = F.least(F.col("block") * block + F.col("words") - F.col("start"), F.col("size"))
    pieces = drawn.select("row_key", "shard", "slot", begin.alias("begin"), stop.alias("stop")).where("begin < stop")
    return Mix(documents, sources, pieces)


def words_taken(mix: Mix) -> DataFrame:
    """The documents of a mix with ``taken``, the words it takes of each, repeats counted."""
    taken = mix.pieces.groupBy("row_key").agg(F.sum(F.col("stop") - F.col("begin")).alias("taken"))
    rows = mix.documents.join(taken, "row_key", "left").join(F.broadcast(mix.sources), "source_no")
    return rows.withColumn("taken", F.coalesce("taken", F.lit(0)))


def excerpts(text: str, spans: list[dict[str, int]]) -> list[str]:
    """The words of some spans, in order, cut out of a text with all white space between
    them. Spans that follow one another directly make one excerpt. White space before the
    first word and after the last word of the text stays with these."""
    data = text.encode()
    starts, ends = word_places(data)
    runs: list[list[int]] = []
    for span in spans:
        if runs and runs[-1][1] == span["begin"]:
            runs[-1][1] = span["stop"]
        else:
            runs.append([span["begin"], span["stop"]])
    return [data[starts[a] if a else 0 : ends[b - 1] if b < len(ends) else len(data)].decode() for a, b in runs]


def mixed_documents(docs: DataFrame, mix: Mix, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, with their columns.

    Each time that the mix comes to a row, it gives a row for each unbroken run of words
    taken then, with the white space between them as it was. So a document taken whole keeps
    its text, and words that stood apart are never joined. Rows that the mix does not come to
    are gone.
    """
    turns = Window.partitionBy("row_key", "begin").orderBy(F.desc("stop"), "shard", "slot")
    pieces = mix.pieces.withColumn("turn", F.row_number().over(turns)).groupBy("row_key", "turn")
    spans = pieces.agg(F.sort_array(F.collect_list(F.struct("begin", "stop"))).alias("_spans")).drop("turn")
    keyed = docs.withColumn("row_key", F.xxhash64(F.col(id_col), F.col(text_col), F.col(source_col).cast("string")))

    equal = stored(mix.documents.where("copy = 2").select(key_of_copy("row_key", "copy").alias("row_key")), "equal-rows")
    if not equal.isEmpty():
        copy = F.row_number().over(Window.partitionBy("row_key").orderBy(F.xxhash64(*docs.columns)))
        copies = checked_broadcast_join(keyed, equal, "row_key").withColumn("copy", copy)
        copies = copies.withColumn("row_key", key_of_copy("row_key", "copy")).drop("copy")
        keyed = checked_broadcast_join(keyed, equal, "row_key", "left_anti").unionByName(copies)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _ in chunks(batches, text_col):
            found = [excerpts(*row) for row in zip(part.column(text_col).to_pylist(), part.column("_spans").to_pylist())]
            row = pa.array(np.repeat(np.arange(len(part)), [len(texts) for texts in found]))
            texts = pa.array([text for texts in found for text in texts], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == text_col else part.column(c).take(row) for c in names], names)

    return keyed.join(spans, "row_key").select(*names, "_spans").mapInArrow(run, docs.schema)
