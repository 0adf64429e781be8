"""How many tokens each document has, without encoding any document.

A byte-level BPE tokenizer first cuts a text into pre-tokens, such as a word with its
leading space, and then splits each on its own. No pre-token crosses the start of a
run of white space that is a space. So a text is cut there, and its count is the sum
over the parts, here called pieces: ` word`, ` word,`. Each distinct piece needs
encoding only once for the whole corpus.

The COMMON most frequent pieces of up to COMMON_BYTES cover most of any corpus. Their
counts, 13 MB of text at most, go to every executor, which sums their occurrences where it
reads them. The rest is counted per document and joined with the table of all pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlift.llm.words import chunks
from basketlift.session import stored

COMMON = 200_000
COMMON_BYTES = 64
HELD_PIECES = 500_000
LONGER_SPACE = re.compile(r"\s | \n").search
SPACE_START = re.compile(r"(?<!\s)(?= )").split


def cut(text: str, special: list[str]) -> list[str]:
    """The pieces of a text, without the space that most begin with.

    A piece that does not begin with a space, or is cut from a longer run of white
    space, is marked by a leading newline. ``special``: strings with a space in them that
    are one token; a text that holds one stays whole.
    """
    if any(s in text for s in special):
        return ["\n" + text]
    if not LONGER_SPACE(text):
        first, *rest = text.split(" ")
        return ["\n" + first, *rest]
    return [p[1:] if p[0] == " " and p[1:2] != "\n" else "\n" + p for p in SPACE_START(text) if p]


def original(piece: str) -> str:
    return piece[1:] if piece[:1] == "\n" else " " + piece


def distinct_pieces(rows: DataFrame, special: list[str]) -> DataFrame:
    """piece and n, how often it occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for part, _, _ in chunks(batches, "text"):
            for text in part.column("text").to_pylist():
                seen.update(cut(text, special))
            if len(seen) > HELD_PIECES:
                yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])
                seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["piece", "n"])

    return rows.select("text").mapInArrow(run, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


def encoded(pieces: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode each distinct piece once: adds n_tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            tokens = tokenizer.encode_batch_fast([original(p) for p in batch.column("piece").to_pylist()], add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, tokens), pa.int64())], ["piece", "n", "n_tokens"])

    return pieces.mapInArrow(run, "piece string, n long, n_tokens long")


def common_pieces(counted: DataFrame) -> dict[str, int]:
    """Tokens of the most frequent short pieces, at most COMMON. They are picked by the order of magnitude of
    their frequency, in steps of 1/16 power of two, as a sort would send each task's own first pieces to the driver."""
    short = counted.where(F.octet_length("piece") <= COMMON_BYTES).withColumn("level", F.floor(16 * F.log2("n")))
    held, least = 0, None
    for level, pieces in sorted(short.groupBy("level").count().collect(), reverse=True):
        if held + pieces > COMMON:
            break
        held, least = held + pieces, level
    return {} if least is None else dict(short.where(F.col("level") >= least).select("piece", "n_tokens").collect())


def document_pieces(rows: DataFrame, special: list[str], common: dict[str, int]) -> DataFrame:
    """For each text one row with the tokens of its common pieces (in ``known``), and
    one row for each of its other pieces with its frequency."""
    shared = rows.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = shared.value.get
        for part, _, offsets in chunks(batches, "text"):
            row, piece, times, known = [], [], [], []
            sizes = pa.array(np.diff(offsets))
            for i, text in enumerate(part.column("text").to_pylist()):
                pieces = cut(text, special)
                tokens = list(map(tokens_of, pieces))
                row.append(i)
                piece.append(None)
                times.append(0)
                known.append(sum(filter(None, tokens)))
                if None in tokens:
                    rest = Counter(p for p, n in zip(pieces, tokens) if n is None)
                    row += [i] * len(rest)
                    piece += rest.keys()
                    times += rest.values()
                    known += [0] * len(rest)
            own = [column.take(pa.array(row, pa.int64())) for column in (part.column("row_key"), part.column("doc_id"), sizes)]
            counts = [pa.array(piece, pa.string()), pa.array(times, pa.int64()), pa.array(known, pa.int64())]
            yield pa.RecordBatch.from_arrays([*own, *counts], ["row_key", "doc_id", "n_bytes", "piece", "times", "known"])

    return rows.mapInArrow(run, "row_key long, doc_id long, n_bytes long, piece string, times long, known long")


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens (long) of each row of ``docs``.

    ``tokenizer_path``: a byte-level BPE file of the tokenizers library, which the driver
    can read. Counts equal those of its ``encode`` without added special tokens, truncation
    or padding. A null text counts as empty, with 0 of both. Rows with a null id are
    counted like any other. An empty table gives an empty result.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    added = Tokenizer.from_str(tokenizer_json).get_added_tokens_decoder().values()
    special = [t.content for t in added if " " in t.content]

    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(F.col(id_col), text)
    rows = docs.select(key.alias("row_key"), F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    counted = stored(encoded(distinct_pieces(rows, special), tokenizer_json), "pieces")
    pieces = stored(document_pieces(rows, special, common_pieces(counted)), "document-pieces")
    rare = pieces.where("piece is not null").join(counted.select("piece", "n_tokens"), "piece")
    tokens = pieces.where("piece is null").select("row_key", "doc_id", "n_bytes", F.col("known").alias("n_tokens"))
    rest = rare.select("row_key", F.lit(None).cast("long"), F.lit(None).cast("long"), F.col("times") * F.col("n_tokens"))
    rows_in = F.count("n_bytes")  # equal rows share a key, and each brings the same tokens
    sums = [F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("all_tokens"), rows_in.alias("equal_rows")]
    counts = tokens.union(rest).groupBy("row_key").agg(*sums).withColumn("n_tokens", F.expr("all_tokens div equal_rows"))
    return counts.withColumn("row", F.explode(F.sequence(F.lit(1), "equal_rows"))).select("doc_id", "n_bytes", "n_tokens")
