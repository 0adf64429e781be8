"""Corpus jobs over the tables ``documents``, ``embeddings`` and ``pages``.

Each takes (spark, tables_dir) and returns one row per document, vector or page with what
its operator found. The operators themselves return texts, spans and files as well.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlift.llm import exact_topk, language_id, line_dedup, near_dedup, phrase_mining, piece_segmentation, quality_rules, sharding
from basketlift.llm import source_mixing, substring_dedup, token_counts, warc
from basketlift.session import read_table, work_path

TOKEN_LIMIT = 1024
SHARDS = 40


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth training on."""
    found = quality_rules.document_quality(read_table(spark, tables_dir, "documents"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *measures, "base_failed", "kept", "p_good")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 in turn."""
    mix = source_mixing.mixed(read_table(spark, tables_dir, "documents"), weights=[3, 1, 2], share=1.5)
    return source_mixing.words_taken(mix).select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")

    def held_out(doc_id: str) -> Column:
        return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0

    samples = language_id.language_samples(docs.where(~held_out("doc_id")))
    return language_id.languages(docs, samples).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return exact_topk.top_scores(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = token_counts.token_counts(read_table(spark, tables_dir, "documents"), path)
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that every document loses because an earlier one holds the same 50 words in a row."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"), window=50)
    digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256)
    return found.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents in 40 shards of near equal bytes."""
    found = sharding.sharded(read_table(spark, tables_dir, "documents"), work_path(spark, "shard-map"), SHARDS)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=2, percent=80)


def document_segmentations(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with the scores and ids of its four best segmentations."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_segmentation.segmentations(read_table(spark, tables_dir, "documents"), path, n=4)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, and list the records found in them."""
    path = work_path(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    found = warc.read_archives(spark, path, payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that every document loses because at least two others hold them, one of these with a larger id."""
    found = line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words hold together most."""
    return phrase_mining.mine_phrases(read_table(spark, tables_dir, "documents"))
