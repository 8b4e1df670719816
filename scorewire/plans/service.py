"""The scoring service as jobs: stream a topic, score it, deliver predictions and dead letters.

A topic is scored by its active package (see :mod:`scorewire.models.catalog`).  The package's model
is loaded from ``model_root/<package_name>``; without a ``model_root`` the reviews packages are fitted
from ``labeled_texts`` (see :mod:`scorewire.plans.mood`).

Streaming jobs read the topic's Parquet archive as a file stream with the Kafka envelope schema, run
until everything present is processed (``availableNow``), checkpoint progress under a fresh folder
of the shared folder and return what their sinks hold.  The service takes at most 1,000 offsets per
micro-batch, as :func:`scorewire.sources.envelopes.kafka_stream` does in production, in several streams side by
side (see :mod:`scorewire.streaming.lanes`).  Backfills score the archive as a table, in one job.
"""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorewire.functions.columns import q, utc_hour_start
from scorewire.functions.decode import UNMAPPED_PREDICTION, envelope_column
from scorewire.functions.encode import kafka_records
from scorewire.models.catalog import PackageRefused, catalog_accepted_specs, catalog_active_spec, catalog_active_specs, catalog_spec
from scorewire.models.package import Package, check_against_model, load_saved_package, package_path, stage_names
from scorewire.operators.positions import distinct_positions
from scorewire.operators.refusals import MODEL_REFUSED, score_around_refusals
from scorewire.operators.retries import retry_flags
from scorewire.operators.routing import with_reasons
from scorewire.operators.scoring import route, route_for_scoring, score_valid_rows
from scorewire.plans import mood
from scorewire.sources.envelopes import DEFAULT_MAX_OFFSETS_PER_TRIGGER, archive_stream, sliced_stream, write_slices
from scorewire.streaming.lanes import LANES, lane_names, run_lanes
from scorewire.streaming.progress import BatchProgress
from scorewire.streaming.router import ScoringRouter, run_available_now, score_table
from scorewire.streaming.sinks import BatchFolderSink, FanOutSink, KafkaSink, RecordFolderSink
from scorewire.streaming.dedupe import drop_redelivered
from scorewire.streaming.sends import SendFilter
from scorewire.streaming.windows import hourly_label_counts, rows_behind_watermark
from scorewire.session import ensure_checkpoint_dir, read_table, run_dir

POSITION_COLS = ["topic", "partition", "offset"]


# Archive files one micro-batch may take, so a large archive is worked off in bounded steps.
ARCHIVE_FILES_PER_TRIGGER = 64


def message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = ARCHIVE_FILES_PER_TRIGGER) -> DataFrame:
    """The message archive of ``folder`` read as a stream, in bounded batches.

    ``messages.parquet`` may be one file or a folder of files; the pattern in the path matches both.
    """
    return archive_stream(spark, f"{folder.rstrip('/')}/messages.parquet*", max_files_per_trigger=max_files_per_trigger)


def resolve_package(spark: SparkSession, folder: str, name: str, model_root: str | None = None) -> Package:
    """A package by name: loaded from ``model_root`` when given, else fitted when a recipe exists."""
    if model_root is not None:
        return load_saved_package(spark, catalog_spec(spark, folder, name), model_root)
    return mood.mood_package(spark, folder, name)


def topic_package(spark: SparkSession, folder: str, topic: str, model_root: str | None = None) -> Package:
    spec = catalog_active_spec(spark, folder, topic)
    return resolve_package(spark, folder, spec.name, model_root)


class ServiceRun:
    """One run of the scoring service on a topic: its sinks, checkpoint and package."""

    def __init__(self, spark: SparkSession, folder: str, topic: str, model_root: str | None = None, out: str | None = None):
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.folder = folder
        self.topic = topic
        self.package = topic_package(spark, folder, topic, model_root)
        self.out = out or run_dir(spark, f"service-{topic}")
        self.predictions = BatchFolderSink(f"{self.out}/predictions")
        self.errors = BatchFolderSink(f"{self.out}/errors")
        # What the predictions topic would receive: one unkeyed compact JSON record per prediction.
        published = [*self.package.contract.field_names, "prediction", "timestamp", "prediction_label"]
        self.published = RecordFolderSink(f"{self.out}/published", KafkaSink("", f"{topic}-predictions", published))
        self.router = ScoringRouter(
            self.package, FanOutSink(self.predictions, self.published), self.errors, passthrough=POSITION_COLS
        )

    def run(self, offsets: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER, query_name: str | None = None) -> ServiceRun:
        """Stream the topic's archive, at most ``offsets`` offsets per micro-batch."""
        archive = read_table(self.spark, self.folder, "messages").where(F.col("topic") == F.lit(self.topic))
        write_slices(archive, f"{self.out}/intake", offsets, LANES)
        run_lanes(
            self.spark, f"{self.out}/intake", self.router.score_decoded, f"{self.out}/checkpoint", query_name, self.router.decode
        )
        return self

    def prediction_rows(self) -> DataFrame:
        cols = [*self.package.contract.field_names, "prediction", "timestamp", "prediction_label"]
        return self.prediction_table().select(*[q(c) for c in cols])

    def prediction_table(self) -> DataFrame:
        """What the predictions folder holds, with ``batch_id``; a topic without messages has written nothing."""
        features = [StructField(f.name, f.dataType) for f in self.package.contract.schema().fields]
        rest = StructType.fromDDL("prediction double, timestamp timestamp, prediction_label string")
        return self.predictions.read(self.spark, StructType([*features, *rest.fields]))

    def published_records(self) -> DataFrame:
        """The records delivered for the predictions topic: ``key`` (null) and ``value`` (JSON bytes)."""
        return self.published.read(self.spark, "key string, value string").select("key", "value")

    def error_rows(self) -> DataFrame:
        named = {name: self.router.column(name) for name in ("topic", "partition", "offset", "timestamp", "value", "reason")}
        kinds = ["string", "int", "bigint", "timestamp", "binary", "string"]
        schema = ", ".join(f"{name} {kind}" for name, kind in zip(named.values(), kinds))
        return self.errors.read(self.spark, schema).select(*[q(column).alias(name) for name, column in named.items()])


def stream_score_topic(spark: SparkSession, folder: str, topic: str = "reviews", model_root: str | None = None) -> DataFrame:
    """Stream a topic through its active package; the final content of the predictions output."""
    return ServiceRun(spark, folder, topic, model_root).run().prediction_rows()


def stream_error_topic(spark: SparkSession, folder: str, topic: str = "reviews", model_root: str | None = None) -> DataFrame:
    """Stream a topic through its active package; the final content of the dead-letter output."""
    return ServiceRun(spark, folder, topic, model_root).run().error_rows()


def score_archive(spark: SparkSession, folder: str, topic: str, package: Package, out: str) -> tuple[DataFrame, DataFrame]:
    """Score a topic's archive as a table; returns what the predictions and the error table below ``out`` hold.

    Both have the message's position and ``timestamp``.  Errors keep the original bytes with the first reason
    that applies: those of validation, ``model_refused`` for a row on which the model fails even alone, or
    ``unmapped_prediction``.  A refused row takes no other row with it.
    """
    contract = package.contract
    positions = [envelope_column(name, contract) for name in POSITION_COLS]
    reason = envelope_column("reason", contract)
    messages = read_table(spark, folder, "messages", spread=True).where(F.col("topic") == F.lit(topic))
    routed = route_for_scoring(messages, package, POSITION_COLS)
    scored, refused = score_around_refusals(routed.where(q(reason).isNull()), package, f"{out}/backfill", positions)
    columns = [*positions, "timestamp", "value", *contract.field_names]
    errors = routed.where(q(reason).isNotNull()).select(*map(q, columns), q(reason))
    for rows, why in ((refused, MODEL_REFUSED), (scored.where("prediction_label is null"), UNMAPPED_PREDICTION)):
        errors = errors.unionByName(rows.select(*map(q, columns), F.lit(why).alias(reason)))
    errors.write.parquet(f"{out}/errors")
    return scored.where("prediction_label is not null").drop("value"), spark.read.parquet(f"{out}/errors")


def backfill_score_archive(spark: SparkSession, folder: str, topic: str = "reviews", model_root: str | None = None) -> DataFrame:
    """Score a topic's whole archive in one job; rejects go to an error table."""
    package = topic_package(spark, folder, topic, model_root)
    predictions, _ = score_archive(spark, folder, topic, package, run_dir(spark, f"backfill-{topic}"))
    return predictions.select(*map(q, [*package.contract.field_names, "prediction", "timestamp", "prediction_label"]))


def score_latency_by_batch(
    spark: SparkSession, folder: str, topic: str = "reviews", cap: int = DEFAULT_MAX_OFFSETS_PER_TRIGGER, model_root: str | None = None
) -> DataFrame:
    """Rows taken in, scored and rejected, and wall time in ms, per micro-batch of the scoring service.

    Intake and time come from the running stream's own progress, the others from what its sinks hold.
    """
    run = ServiceRun(spark, folder, topic, model_root)
    name = f"latency-{uuid4().hex}"
    with BatchProgress(spark, lane_names(name)) as progress:
        run.run(cap, name)
    written = run.prediction_table().select("batch_id", F.lit(1).alias("scored"), F.lit(0).alias("rejected")).unionByName(
        run.errors.read(spark, "value binary").select("batch_id", F.lit(0).alias("scored"), F.lit(1).alias("rejected"))
    )
    totals = written.groupBy("batch_id").agg(F.sum("scored").alias("rows_scored"), F.sum("rejected").alias("rows_rejected"))
    return progress.table().join(totals, "batch_id").select("batch_id", "rows_in", "rows_scored", "rows_rejected", "duration_ms")


def file_sink_predictions(spark: SparkSession, folder: str, topic: str = "reviews", model_root: str | None = None) -> DataFrame:
    """Stream a topic into a folder table, one replaceable directory per micro-batch, with batch_id."""
    run = ServiceRun(spark, folder, topic, model_root).run()
    cols = [*run.package.contract.field_names, "prediction", "timestamp", "prediction_label", "batch_id"]
    return run.prediction_table().select(*[q(c) for c in cols])


# ---------------------------------------------------------------- request drops


def _requests_router(spark: SparkSession, folder: str, package: str, model_root: str | None):
    ensure_checkpoint_dir(spark)
    pkg = resolve_package(spark, folder, package, model_root)
    out = run_dir(spark, f"requests-{package}")
    predictions, errors = BatchFolderSink(f"{out}/predictions"), BatchFolderSink(f"{out}/errors")
    return pkg, ScoringRouter(pkg, predictions, errors), predictions, errors


def batch_score_requests(spark: SparkSession, folder: str, package: str = "mood-text-v2", model_root: str | None = None) -> DataFrame:
    """Score a bounded table of request envelopes (``value`` text, ``timestamp`` text) with a package.

    The outer ``id`` column is ignored; the timestamp text is carried, never parsed.  Rejects are
    written to the error output only when there are any.
    """
    pkg, router, predictions, _ = _requests_router(spark, folder, package, model_root)
    score_table(router, read_table(spark, folder, "requests", spread=True).select("value", "timestamp"))
    cols = [*pkg.contract.field_names, "prediction", "timestamp", "prediction_label"]
    return predictions.read(spark).select(*[q(c) for c in cols])


def batch_reject_requests(spark: SparkSession, folder: str, package: str = "mood-text-v2") -> DataFrame:
    """Request rows that fail validation: decoded fields, timestamp text, original value and reason.

    Validation needs only the contract, so no model is loaded.
    """
    spec = catalog_spec(spark, folder, package)
    requests = read_table(spark, folder, "requests", spread=True).select("value", "timestamp")
    routed = route(requests, spec.contract, keep=["timestamp", "value"])
    reason = q(envelope_column("reason", spec.contract))
    return routed.where(reason.isNotNull()).select(*[q(c) for c in spec.contract.field_names], "timestamp", "value", reason)


# ---------------------------------------------------------------- published records


def publish_prediction_records(spark: SparkSession, folder: str) -> DataFrame:
    """Scored reviews as predictions-topic records: null ``key`` and one compact JSON ``value``."""
    scored = mood.score_reviews_mood(spark, folder)
    return kafka_records(scored, ["id", "clean_text", "prediction", "timestamp", "prediction_label"])


# ---------------------------------------------------------------- streaming aggregates


def _complete_table_sink(path: str):
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch_id={int(batch_id)}")

    return write


def _latest_batch(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of the last batch; a stream without input has written none, so an empty batch stands before the first."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{path}/batch_id=-1")
    table = spark.read.parquet(path)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.where(F.col("batch_id") == last).drop("batch_id")


def stream_label_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of predicted moods per UTC hour of the message timestamp, however late."""
    ensure_checkpoint_dir(spark)
    package = mood.mood_package(spark, folder, mood.NAIVE_BAYES_PACKAGE)
    out = run_dir(spark, "label-counts-hourly")
    reviews = message_stream(spark, folder).where(F.col("topic") == "reviews")
    valid = route(reviews.select("value", "timestamp"), package, keep=["timestamp", "value"]).where(F.col("reason").isNull())
    counts = hourly_label_counts(score_valid_rows(valid, package))
    query = (
        counts.writeStream.outputMode("complete").foreachBatch(_complete_table_sink(f"{out}/table"))
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return _latest_batch(spark, f"{out}/table", "window_start timestamp, prediction_label string, messages bigint")


def stream_reject_rate_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming count of messages and rejects per topic and UTC hour, however late the rows arrive."""
    ensure_checkpoint_dir(spark)
    from scorewire.plans.messages import topic_contracts

    out = run_dir(spark, "reject-rate-hourly")
    routed = with_reasons(message_stream(spark, folder), topic_contracts(spark, folder))
    counts = routed.groupBy("topic", utc_hour_start(F.col("timestamp")).alias("window_start")).agg(
        F.count("*").alias("messages"), F.count("reason").alias("rejects")
    )
    query = (
        counts.writeStream.outputMode("complete").foreachBatch(_complete_table_sink(f"{out}/table"))
        .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    table = _latest_batch(spark, f"{out}/table", "topic string, window_start timestamp, messages bigint, rejects bigint")
    return table.withColumn("reject_share", F.col("rejects") / F.col("messages"))


def watermark_dropped_rows(spark: SparkSession, folder: str, delay_s: int = 7200, offsets: int = 250) -> DataFrame:
    """Scored reviews that an hourly streaming count with a watermark would leave out, with that watermark.

    Each micro-batch takes the next ``offsets`` offsets of every partition.
    """
    reviews = read_table(spark, folder, "messages").where(F.col("topic") == "reviews")
    first = reviews.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    batch = F.floor((F.col("offset") - F.col("first_offset")) / offsets).alias("batch")
    scored = mood.score_reviews_mood(spark, folder).select("partition", "offset", "id", "timestamp", "prediction_label")
    taken = scored.join(first, "partition").select(*scored.columns, batch)
    return rows_behind_watermark(taken, delay_s).select(*scored.columns, "batch", "watermark")


# ---------------------------------------------------------------- keyed table upkeep


class LatestByIdTable:
    """A table keyed by ``id`` holding the newest row per id, merged one micro-batch at a time.

    Merge-on-read: each micro-batch writes only its own newest row per id to a delta folder named by
    its batch id (a replay overwrites its own folder), so a merge costs as much as the batch, not the
    table.  Every ``compact_every`` batches the newest rows so far are written as a snapshot; a read
    takes the latest snapshot and only the deltas after it (pruned by the ``batch_id`` partition),
    so reads do not grow with the number of batches.  The newest row is the greatest (timestamp,
    partition, offset), a maximum, so the result is the same whatever order the batches come in and
    an older message never replaces a newer one.
    """

    ORDER = ("timestamp", "partition", "offset")

    def __init__(self, path: str, columns, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.columns = list(columns)
        self.compact_every = compact_every
        self.deltas = BatchFolderSink(f"{self.path}/deltas")
        self.snapshots = f"{self.path}/snapshots"

    def newest(self, rows: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*[q(c) for c in self.columns]), F.struct(*[q(c) for c in self.ORDER]))
        return rows.groupBy("id").agg(newest.alias("row")).select("row.*")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        self.deltas(self.newest(batch.select(*[q(c) for c in self.columns])), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, batch_id, batch.select(*[q(c) for c in self.columns]).schema)

    def compact(self, spark: SparkSession, upto: int, schema) -> None:
        """Write the newest row per id over batches up to ``upto`` as a snapshot."""
        self.read(spark, schema, upto).write.mode("overwrite").parquet(f"{self.snapshots}/upto={int(upto)}")

    def _latest_snapshot(self, spark: SparkSession, upto: int | None):
        try:
            snaps = spark.read.parquet(self.snapshots)
        except Exception:
            return None, None
        if upto is not None:
            snaps = snaps.where(F.col("upto") <= upto)
        last = snaps.agg(F.max("upto")).first()[0]
        if last is None:
            return None, None
        return last, snaps.where(F.col("upto") == last).drop("upto")

    def read(self, spark: SparkSession, schema, upto: int | None = None) -> DataFrame:
        if isinstance(schema, str):
            schema = spark.createDataFrame([], schema).schema
        deltas = self.deltas.read(spark, schema)
        last, snapshot = self._latest_snapshot(spark, upto)
        if last is not None:
            deltas = deltas.where(F.col("batch_id") > last)
        if upto is not None:
            deltas = deltas.where(F.col("batch_id") <= upto)
        rows = deltas.select(*[q(c) for c in self.columns])
        if snapshot is not None:
            rows = snapshot.select(*[q(c) for c in self.columns]).unionByName(rows)
        return self.newest(rows)


def upsert_latest_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Stream scored reviews and merge every micro-batch into a table of the latest prediction per id."""
    ensure_checkpoint_dir(spark)
    package = mood.mood_package(spark, folder, mood.NAIVE_BAYES_PACKAGE)
    out = run_dir(spark, "latest-prediction")
    cols = ["id", "clean_text", "timestamp", "partition", "offset", "prediction", "prediction_label"]
    table = LatestByIdTable(f"{out}/table", cols)
    reviews = message_stream(spark, folder).where(F.col("topic") == "reviews")
    valid = route(reviews.select("partition", "offset", "value", "timestamp"), package, keep=["partition", "offset", "timestamp", "value"])
    scored = score_valid_rows(valid.where(F.col("reason").isNull()), package, passthrough=["partition", "offset"])
    run_available_now(scored, table.merge, f"{out}/checkpoint")
    schema = "id int, clean_text string, timestamp timestamp, partition int, offset bigint, prediction double, prediction_label string"
    return table.read(spark, schema).select(*cols)


# ---------------------------------------------------------------- stream hygiene


def stream_dedupe_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the archive and drop records delivered again at the same (topic, partition, offset).

    The checkpointed state holds, per block of offsets, the intervals of offsets already delivered
    (see :mod:`scorewire.streaming.dedupe`), so copies are dropped across micro-batches and restarts
    while the state stays a few numbers per block.
    """
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "dedupe-positions")
    sink = BatchFolderSink(f"{out}/table")
    stream = drop_redelivered(message_stream(spark, folder))
    run_available_now(stream, sink, f"{out}/checkpoint")
    return sink.read(spark).drop("batch_id").select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def stream_dedupe_retries(spark: SparkSession, folder: str, window_s: int = 900) -> DataFrame:
    """Stream the archive and drop producer retries (same topic, key and payload within 15 minutes).

    Each micro-batch is staged with digests in place of payloads; the retry test then runs over the staged rows with the skew-aware
    operator :func:`scorewire.operators.retries.retry_flags`, so a retry is found even when its
    original arrived in an earlier micro-batch.
    """
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "dedupe-retries")
    staged = BatchFolderSink(f"{out}/staged")
    digest = F.sha2("value", 256).alias("digest")
    messages = message_stream(spark, folder).select("topic", "partition", "offset", "key", digest, "timestamp")
    run_available_now(messages, staged, f"{out}/checkpoint")
    rows = distinct_positions(staged.read(spark).drop("batch_id"))
    flagged = retry_flags(rows, window_s)
    return flagged.where(~F.col("is_retry")).select("topic", "partition", "offset", "key", "timestamp")


def stream_dedupe_retries_incremental(spark: SparkSession, folder: str, offsets: int = 5000) -> DataFrame:
    """Stream all topics and keep one position of each send, with state that forgets old sends.

    See :mod:`scorewire.streaming.sends`; each micro-batch takes ``offsets`` offsets of all partitions.
    """
    ensure_checkpoint_dir(spark)
    out = run_dir(spark, "dedupe-sends")
    sink = BatchFolderSink(f"{out}/table")
    stream = sliced_stream(read_table(spark, folder, "messages"), f"{out}/intake", offsets, in_order=True)
    run_available_now(stream, SendFilter(f"{out}/state", sink), f"{out}/checkpoint")
    return sink.read(spark, "topic string, partition int, offset bigint, key binary, timestamp timestamp").drop("batch_id")


# ---------------------------------------------------------------- package swaps


def compare_package_versions(
    spark: SparkSession,
    folder: str,
    current: str = mood.LOGISTIC_PACKAGE,
    candidate: str = mood.NAIVE_BAYES_PACKAGE,
    model_root: str | None = None,
) -> DataFrame:
    """Score the same valid review messages with two packages and keep the rows where they disagree.

    Both models run in one narrow plan (the second model reads the first one's output), so the
    comparison needs no join and no shuffle.  Columns: partition, offset, id, the two packages'
    predictions and labels.
    """
    first = resolve_package(spark, folder, current, model_root)
    second = resolve_package(spark, folder, candidate, model_root)
    if first.contract != second.contract:
        raise ValueError("packages with different contracts cannot be compared on the same messages")
    valid = mood.valid_reviews(spark, folder, first)
    a = score_valid_rows(valid, first, passthrough=["partition", "offset"]).select(
        "partition", "offset", *[q(c) for c in first.contract.field_names], "timestamp",
        F.col("prediction").alias("current_prediction"), F.col("prediction_label").alias("current_label"),
    )
    b = score_valid_rows(a, second, passthrough=["partition", "offset", "current_prediction", "current_label"])
    return b.where(~F.col("current_prediction").eqNullSafe(F.col("prediction"))).select(
        "partition", "offset", "id", "current_prediction", "current_label",
        F.col("prediction").alias("candidate_prediction"), F.col("prediction_label").alias("candidate_label"),
    )


# ---------------------------------------------------------------- all topics at once


def score_all_topics(spark: SparkSession, folder: str, model_root: str, topics: Sequence[str] | None = None) -> DataFrame:
    """Score every topic, or only ``topics``, with its own active package in one job, in one shape shared by all topics.

    Columns: topic, partition, offset, package_name, id, ``features`` (the decoded features as one
    compact JSON object in declaration order), prediction and prediction_label.  Each topic's rows
    are read with a pushed-down topic filter and scored by a narrow plan; the union adds no shuffle.
    Every valid row is kept; a prediction missing from the label table gets a null label.
    """
    from scorewire.functions.encode import json_record

    messages = read_table(spark, folder, "messages", spread=True)
    parts = []
    for topic, spec in sorted(catalog_active_specs(spark, folder).items()):
        if topics is not None and topic not in topics:
            continue
        package = resolve_package(spark, folder, spec.name, model_root)
        rows = messages.where(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "value", "timestamp")
        positions = [envelope_column(name, package.contract) for name in POSITION_COLS]
        routed = route_for_scoring(rows, package, POSITION_COLS)
        valid = routed.where(q(envelope_column("reason", package.contract)).isNull())
        scored = score_valid_rows(valid, package, passthrough=positions)
        parts.append(
            scored.select(
                *[q(column).alias(name) for name, column in zip(POSITION_COLS, positions)], F.lit(package.name).alias("package_name"), "id",
                json_record(package.contract.feature_names).alias("features"), "prediction", "prediction_label",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_package_models(spark: SparkSession, folder: str, model_root: str) -> DataFrame:
    """Check each accepted package's saved model against its declared contract, before any message.

    One row per accepted package: package_name, status (``ok``, ``refused`` or ``missing``), reason,
    the model's stage classes, whether they match the sidecar's declared ``stages``, and the type of
    the ``prediction`` column.  Package metadata only reaches the driver: one small row per package.
    """
    rows = []
    for spec in catalog_accepted_specs(spark, folder):
        try:
            model = PipelineModel.load(package_path(model_root, spec.name))
        except Exception:
            rows.append((spec.name, "missing", "no_saved_model", None, None, None))
            continue
        stages = stage_names(model)
        matches = stages == list(spec.stages)
        try:
            pred_type = check_against_model(spark, Package(spec, model))
            rows.append((spec.name, "ok", None, stages, matches, pred_type))
        except PackageRefused as err:
            rows.append((spec.name, "refused", err.reason, stages, matches, None))
    return spark.createDataFrame(
        rows,
        "package_name string, status string, reason string, model_stages array<string>, stages_match boolean, prediction_type string",
    )
