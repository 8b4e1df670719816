"""Jobs around a scoring service: working off its rejects, telling when its model is out of date, following up bad reviews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewire.functions.columns import q
from scorewire.functions.decode import is_complete
from scorewire.functions.encode import kafka_records
from scorewire.models.training import MOOD_LABELS, mood_rows, tokens
from scorewire.operators.positions import distinct_positions
from scorewire.operators.repair import repair_fields
from scorewire.operators.routing import with_reasons
from scorewire.operators.scoring import route, score_valid_rows
from scorewire.operators.timeline import count_followers
from scorewire.plans import mood
from scorewire.plans.messages import topic_contracts
from scorewire.session import read_table, run_dir

#: Names under which senders of reviews put the contract's fields, the preferred first.
REVIEW_ALIASES = {"clean_text": ("body", "text", "clean_Text"), "id": ("ID",)}


def rescore_repaired_rejects(spark: SparkSession, folder: str, aliases: Mapping[str, Sequence[str]] = REVIEW_ALIASES) -> DataFrame:
    """Score rejected reviews whose fields came under other names, and publish the predictions.

    What stays rejected is saved in a table with its original bytes and reason.
    """
    package = mood.mood_package(spark, folder, mood.NAIVE_BAYES_PACKAGE)
    out = run_dir(spark, "repaired-rejects")
    reviews = read_table(spark, folder, "messages", spread=True).where(F.col("topic") == "reviews")
    kept = ["partition", "offset", "timestamp", "value"]
    rejects = route(reviews.select(kept), package, keep=kept).where("reason is not null")
    fields = package.contract.field_names
    repaired = repair_fields(rejects.select(*kept, "reason"), package.contract, aliases)
    complete = is_complete([*fields, "timestamp", "value"])
    repaired.where(~complete).select(*kept, "reason").write.parquet(f"{out}/rejects")
    scored = score_valid_rows(repaired.where(complete), package, ["partition", "offset"])
    scored.write.parquet(f"{out}/predictions")
    scored = spark.read.parquet(f"{out}/predictions")
    kafka_records(scored, [*fields, "prediction", "timestamp", "prediction_label"]).write.parquet(f"{out}/published")
    return scored.select("partition", "offset", *map(q, fields), "timestamp", "prediction", "prediction_label")


def mood_drift(scored: DataFrame, training: DataFrame) -> DataFrame:
    """Compare each UTC day of scored reviews with the training texts.

    ``scored`` has ``clean_text``, ``timestamp`` and ``prediction_label``; ``training`` has ``text`` and
    ``label``.  Per ``day``: ``messages``, ``unknown_token_share`` (tokens that no training text has; null
    without tokens) and ``label_drift``, the symmetric divergence of the shares of labels, each count raised by 1.
    """
    days = scored.select(F.to_date("timestamp").alias("day"), "clean_text", "prediction_label")
    known = training.agg(F.count("*").alias("all"), *(F.count_if(F.col("label") == name).alias(name) for name in MOOD_LABELS)).first()
    drift = F.lit(0.0)
    for name in MOOD_LABELS:
        p = (F.count_if(F.col("prediction_label") == name) + 1) / (F.count("*") + len(MOOD_LABELS))
        share = (known[name] + 1) / (known["all"] + len(MOOD_LABELS))
        drift += (p - share) * F.ln(p / share)
    labels = days.groupBy("day").agg(F.count("*").alias("messages"), drift.alias("label_drift"))
    # Tokens are counted per day before they meet the vocabulary, so a frequent one is a row per day.
    counts = days.select("day", F.explode(tokens(F.col("clean_text"))).alias("token")).groupBy("day", "token").agg(F.count("*").alias("n"))
    vocabulary = training.select(F.explode(tokens(F.col("text"))).alias("token")).distinct().withColumn("known", F.lit(True))
    unknown = F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)) / F.sum("n")
    words = counts.join(vocabulary, "token", "left").groupBy("day").agg(unknown.alias("unknown_token_share"))
    return labels.join(words, "day", "left").select("day", "messages", "unknown_token_share", "label_drift")


def mood_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """How far are each day's reviews from the texts that the mood model was fitted on?"""
    out = run_dir(spark, "mood-drift")
    # Saved, so that the model runs once for both comparisons.
    mood.score_reviews_mood(spark, folder).select("clean_text", "timestamp", "prediction_label").write.parquet(out)
    return mood_drift(spark.read.parquet(out), mood_rows(mood.labeled_texts(spark, folder)))


def tickets_after_bad_reviews(spark: SparkSession, folder: str, within_s: int = 24 * 3600) -> DataFrame:
    """How many support tickets does the sender of each review predicted bad open within a day?

    Senders are told apart by the message key; reviews without one are left out.
    """
    package = mood.mood_package(spark, folder, mood.NAIVE_BAYES_PACKAGE)
    messages = read_table(spark, folder, "messages", spread=True).where("key is not null")
    place = ["partition", "offset", "key"]
    reviews = route(messages.where("topic = 'reviews'"), package, keep=[*place, "timestamp", "value"]).where("reason is null")
    bad = score_valid_rows(reviews, package, place).where("prediction_label = 'bad'").select(*place, "id", "timestamp")
    tickets = with_reasons(messages.where("topic = 'tickets'"), topic_contracts(spark, folder)).where("reason is null")
    position = place[:2]
    found = count_followers(
        distinct_positions(bad, position), distinct_positions(tickets.select(*place, "timestamp"), position), "key", position, within_s
    )
    return found.withColumnsRenamed({"followers": "tickets", "first_follower_at": "first_ticket_at"})
