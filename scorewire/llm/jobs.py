"""Ready jobs over a folder of corpus tables, each taking (spark, folder) and returning a DataFrame.

The folder holds ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewire.llm import alignment, grouped_packing, language, mixing, neighbours, packing, quality, records, secrets, similarity, toxicity
from scorewire.llm.encoding import shared_tokenizer
from scorewire.llm.sampling import fold
from scorewire.session import read_table, run_dir

WORD = r"[^\x20\x09-\x0D]+"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are toxic?  A fifth of the documents is held out from training, to measure accuracy."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read every record back to write an index beside them.

    The index lists where each document lies, with a checksum of the ids that were read.
    """
    path = run_dir(spark, "token-files")
    files, index_path = f"{path}/records", f"{path}/index"
    records.write_records(read_table(spark, folder, "documents"), shared_tokenizer(spark), 0, files)
    records.save_index(spark, files, index_path)
    return spark.read.parquet(index_path).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "offset", "size")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Which language is each document in?  A quarter is held out from training, to measure accuracy."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = language.train_languages(docs.where(~held_out))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where are secrets in the documents, by fixed patterns and by the character models?"""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, secrets.train_markov(secrets.labelled_strings(docs))).select("doc_id", "secrets")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")
    fixed = F.filter("secrets", lambda span: span["kind"] != "markov")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in secrets.PATTERNS),
        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
        secrets.span_list(F.col("secrets")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place all documents in training sequences; one row for each piece, with a checksum of its ids."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), shared_tokenizer(spark), 1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def whole_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place documents uncut in as few sequences as possible; one row for each piece, with a checksum of its ids."""
    docs, tokenizer = read_table(spark, folder, "documents"), shared_tokenizer(spark, name="word_bpe_49k.json")
    pieces = grouped_packing.pack_whole_documents(docs, tokenizer, 1, run_dir(spark, "whole-documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How do the tokens of two public tokenizers match in all documents?"""
    docs = read_table(spark, folder, "documents")
    return alignment.align_tokenizers(docs, shared_tokenizer(spark), alignment.shared_pieces(spark), run_dir(spark, "alignment"))


def source_weights() -> Column:
    """Weights 3, 1, 2 and again, by the order of the sources' names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (place % 3 + 1).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words does the training mix take from each document?"""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = read_table(spark, folder, "documents").select("doc_id", "source", size.alias("size"))
    sources = mixing.capped_targets(mixing.source_sizes(sized), source_weights(), 1.5)
    mixed = mixing.mix_sources(sized, sources)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and what was measured?"""
    ledger = quality.apply_policy(quality.rule_ledger(read_table(spark, folder, "documents").select("doc_id", "text")), 2)
    base = F.col("failed").bitwiseAND(quality.policy_mask(quality.POLICIES[1])) != 0
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Which five embeddings are nearest to every fiftieth one?"""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), run_dir(spark, "neighbours"), 50, 5)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return similarity.similar_documents(read_table(spark, folder, "documents"))
