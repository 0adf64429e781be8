"""Language of a text by cross-parsing.

For each language, a suffix automaton of some labelled text knows every substring of
it. A text is parsed into phrases, each the longest match from where the last one
ended. The fewer phrases a language's automaton needs, the closer the text is to it. A
phrase costs the logarithm of the length of the language's own text, so that languages
with less labelled text are not put at a disadvantage.

Texts are parsed as lower-case UTF-8 bytes, with other ASCII signs as single spaces.
They are cut into segments of equal length, which are parsed side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlift.llm.words import chunks

SEGMENT = 256
PAD = 0


def plain_letters() -> np.ndarray:
    """Table of bytes: letters in lower case, other ASCII as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]
    return table


PLAIN = plain_letters()


def simplified(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes with runs of other signs as one space, and which bytes were kept."""
    data = PLAIN[data]
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    return data[keep], keep


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads every substring of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and byte not in step[state]:
            step[state][byte] = new
            state = link[state]
        if state != -1:
            follows = step[state][byte]
            if length[follows] != length[state] + 1:
                copy = len(step)
                step.append(dict(step[follows]))
                link.append(link[follows])
                length.append(length[state] + 1)
                while state != -1 and step[state].get(byte) == follows:
                    step[state][byte] = copy
                    state = link[state]
                link[follows] = copy
                follows = copy
            link[new] = follows
        last = new
    return step


class Languages:
    """The automata of all languages in one table. An entry holds the next state times
    two, plus one if a phrase ended before this byte."""

    def __init__(self, samples: dict[str, str]):
        self.names = sorted(samples)
        texts = [simplified(np.frombuffer(samples[n].encode(), np.uint8))[0].tobytes() for n in self.names]
        self.cost = np.array([np.log2(len(t) + 2) for t in texts])
        used = sorted({b for t in texts for b in t})
        self.column = np.full(256, len(used) + 1, np.int32)  # the last column: bytes that no language has
        self.column[used] = np.arange(1, len(used) + 1)
        self.width = len(used) + 2
        tables, self.roots = [], []
        for text in texts:
            root = sum(map(len, tables))
            self.roots.append(root)
            steps = suffix_automaton(text)
            again = np.full(self.width, 2 * root + 1, np.int32)
            for byte, state in steps[0].items():
                again[self.column[byte]] = 2 * (root + state) + 1
            table = np.tile(again, (len(steps), 1))
            table[:, PAD] = 2 * (root + np.arange(len(steps)))
            for i, step in enumerate(steps):
                for byte, state in step.items():
                    table[i, self.column[byte]] = 2 * (root + state)
            tables.append(table)
        self.table = np.concatenate(tables).reshape(-1) if tables else np.zeros(0, np.int32)

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Number of phrases of each text (row) for each language (column)."""
        data, keep = simplified(data)
        offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
        segments = -(-np.diff(offsets) // SEGMENT)
        of = np.repeat(np.arange(len(segments)), segments)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(segments) - segments, segments)
        begin = offsets[of] + nth * SEGMENT
        size = np.minimum(SEGMENT, offsets[of + 1] - begin)
        columns = np.append(self.column[data], PAD)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(of), 1)
        count = np.ones(state.shape, np.int32)
        for i in range(SEGMENT):
            at = columns[np.where(i < size, begin + i, len(data))]
            entry = self.table[state * self.width + at]
            count += entry & 1
            state = entry >> 1
        out = np.zeros((len(segments), len(self.roots)), np.int64)
        np.add.at(out, of, count.T)
        return out


def language_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = 64, chars: int = 500) -> dict[str, str]:
    """Text to learn each language from: ``chars`` characters in a row from each of ``texts`` different texts.

    Texts are picked by hash, and so is the place in each where its part begins. Copies count
    as one text. Shorter texts are taken whole. Rows without text or language are ignored. The
    bounds hold for every language, so what the driver receives does not grow with the corpus.
    """
    rows = labelled.select(F.lower(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang is not null and length(text) > 0")
    rows = rows.withColumn("pick", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("pick")
    picked = rows.select("lang", "pick").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= texts)
    begin = F.pmod(F.xxhash64(F.lit(1), "text"), F.greatest(F.length("text") - chars, F.lit(0)) + 1) + 1
    parts = rows.join(F.broadcast(picked), ["lang", "pick"]).groupBy("lang", "rank").agg(F.min(F.substring("text", begin.cast("int"), F.lit(chars))).alias("part"))
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("rank", "part"))), lambda r: r["part"]), " ")
    return {lang: text for lang, text in parts.groupBy("lang").agg(joined).collect()}


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages(docs: DataFrame, samples: dict[str, str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, lang_pred and score (double) of each row of ``docs``.

    ``score``: the probability of the language if the phrases are taken for a code of
    the text, from 0 to 1. A text that is null or has no letter, and any text when there
    are no samples, is ``und`` with score 0. Ties go to the language first in the alphabet.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Languages(samples))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for part, data, offsets in chunks(batches, "text"):
            name, score = np.full(len(part), "und", object), np.zeros(len(part))
            if known.names:
                bits = known.phrases(data, offsets) * known.cost
                best = bits.argmin(axis=1)
                more = np.minimum(bits - bits.min(axis=1, keepdims=True), 1000)
                letters = part.column("letters").to_numpy(zero_copy_only=False)
                name[letters] = np.array(known.names, object)[best[letters]]
                score[letters] = (1 / np.exp2(-more).sum(axis=1))[letters]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(name, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.lower(text).alias("text"), has_letter(text).alias("letters"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
