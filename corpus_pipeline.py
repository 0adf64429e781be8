"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is stored before
the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm.near_dedup import near_duplicates
from basketlift.llm.piece_segmentation import segmentations
from basketlift.llm.quality_rules import good_documents
from basketlift.llm.skew import checked_broadcast_join
from basketlift.llm.source_mixing import mixed, mixed_documents
from basketlift.llm.substring_dedup import remove_repeated_passages
from basketlift.session import read_table, stored


def with_row_ids(docs: DataFrame) -> DataFrame:
    """One row for each doc_id and text, with a ``row_id`` that no other row has.

    This is the doc_id itself where possible. Further texts of an id, and rows without one,
    get numbers from 2**62 on, so that they count as later documents.
    """
    named = docs.withColumns({"_id": F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "_text": F.xxhash64("text")})
    ids = named.groupBy("_id").agg(F.count("*").alias("rows"), F.min("_text").alias("_first"))
    several = stored(ids.where("rows > 1 or _id = ''").select("_id", "_first"), "repeated-ids")
    if several.isEmpty():
        return docs.withColumn("row_id", F.col("doc_id"))
    rest = checked_broadcast_join(named, several, "_id", "left_anti").select(*docs.columns, F.col("doc_id").alias("row_id"))
    repeated = checked_broadcast_join(named, several, "_id", "inner").groupBy("_id", "_text", "_first")
    later = F.xxhash64("_id", "_text").bitwiseAND(F.lit(2**62 - 1)).bitwiseOR(F.lit(2**62))
    row_id = F.when(F.col("_text") == F.col("_first"), F.col("row.doc_id"))
    return rest.union(repeated.agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*", F.coalesce(row_id, later)))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return good_documents(docs)


def keep_first_of_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = with_row_ids(docs)
    found = near_duplicates(rows, id_col="row_id", shingle=5, percent=80)
    copies = found.where("not kept").select(F.col("doc_id").alias("row_id"))
    return checked_broadcast_join(rows, stored(copies, "copies"), "row_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds. Documents that lose
    nothing keep their text as it is; those that lose everything go."""
    rows = with_row_ids(docs)
    found = remove_repeated_passages(rows, id_col="row_id", window=50, layout=True)
    found = found.where("n_removed > 0").select(F.col("doc_id").alias("row_id"), "kept_text")
    text = F.coalesce("kept_text", "text")
    rest = rows.join(found, "row_id", "left").where("kept_text is null or kept_text != ''")
    return rest.withColumns({"text": text, "n_chars": F.length(text).cast("long")}).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source at its weight, up to twice its size. Each time that the mix comes to a
    document, each unbroken run of the words taken then makes a row."""
    taken = mixed_documents(docs, mixed(docs, weights=[3, 1, 2], share=1.5))
    return taken.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn texts into the ids of their most probable segmentation."""
    return segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good),
    ("near-duplicates", keep_first_of_group),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
