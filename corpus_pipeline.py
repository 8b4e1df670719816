"""From raw documents to packed training sequences, one Spark job after the other.

Every stage takes (spark, docs, folder) and returns a DataFrame.  All but the last return the columns of
``documents``, and each works on what the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.llm import mixing, packing, secrets, similarity, toxicity
from scorewire.llm.encoding import shared_tokenizer
from scorewire.llm.jobs import WORD, source_weights
from scorewire.session import ensure_checkpoint_dir, read_table, run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model).where("score < 0.5").select(COLUMNS)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``, an id of each different row: ``doc_id`` itself, unless ids repeat.

    If they do, rows are numbered by ``doc_id`` and text, so different texts of one id have different keys.
    Of rows with the same id and text one stays.  Rows without an id all stay and have no key.
    """
    known = docs.select(COLUMNS).dropna(subset="doc_id")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.select(*COLUMNS, F.col("doc_id").alias("key"))
    ensure_checkpoint_dir(docs.sparkSession)
    once = known.withColumn("digest", F.sha2("text", 256)).dropDuplicates(["doc_id", "digest"])
    # Saved, as another run of the sort may number the rows differently.
    numbered = once.orderBy("doc_id", "digest").select(*COLUMNS, F.monotonically_increasing_id().alias("key")).checkpoint()
    return numbered.unionByName(docs.where("doc_id is null").select(*COLUMNS, F.lit(None).cast("long").alias("key")))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of copies and near copies.

    Documents without an id or without words are copies of nothing and stay.  Different texts with the same
    id are different documents; of rows with the same id and text one stays.
    """
    keyed = with_row_keys(docs)
    groups = similarity.similar_documents(keyed.select(F.col("key").alias("doc_id"), "text"))
    copies = groups.where("n_shingles > 0 and component_id <> doc_id").select(F.col("doc_id").alias("key"))
    return keyed.join(copies, "key", "left_anti").select(COLUMNS)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    markov = secrets.train_markov(secrets.labelled_strings(docs))
    clean = secrets.redact(secrets.find_secrets(docs.select(COLUMNS), markov))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target shares of words."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(*COLUMNS, size.alias("size"))
    sources = mixing.capped_targets(mixing.source_sizes(sized), source_weights(), 1.0)
    copies = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mixing.mix_sources(sized, sources).select(*COLUMNS, copies.alias("copy")).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the documents and place them in training sequences."""
    return packing.pack_documents(docs, shared_tokenizer(spark), 1)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_copies),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is saved in the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = run_dir(spark, f"corpus-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
