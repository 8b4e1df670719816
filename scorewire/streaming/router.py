"""The micro-batch router: score one batch and deliver predictions and rejects to two sinks.

Per batch, in this order:

1. decode and validate the batch once (cached), then score and label its valid rows once (cached);
   counting the rejects fills both caches, so a model failure surfaces here, before any write;
2. if scoring failed (for instance a NaN feature reaching a ``VectorAssembler``), send the whole raw
   batch once to the reject sink with reason ``batch_failed`` and return, so the stream goes on;
3. otherwise write the rejects first, and only if there are any; if there are none, clear what an
   earlier attempt at this batch may have left in a sink that can do so;
4. then write the predictions.

A failing sink is not swallowed: the error propagates, Spark does not commit the batch and the batch
is replayed on restart.  With ``on_sink_error="quarantine"`` a failing predictions sink instead sends
the raw batch to the reject sink and the stream goes on (at-most-once for those predictions).  With a
:class:`~scorewire.streaming.sinks.BatchFolderSink` a replay replaces its own output folders, so replays
never duplicate rows.  The same router serves a static table as
one batch (see :func:`score_table`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.functions.columns import q
from scorewire.functions.decode import BATCH_FAILED, envelope_column
from scorewire.functions.labels import LabelRule
from scorewire.models.package import Package
from scorewire.operators.scoring import label_routed, route_for_scoring, split_labeled

Sink = Callable[[DataFrame, int], None]
log = logging.getLogger(__name__)


class ScoringRouter:
    """A ``foreachBatch`` handler scoring envelopes with one package."""

    def __init__(
        self,
        package: Package,
        predictions: Sink,
        rejects: Sink,
        passthrough: Sequence[str] = (),
        on_unmapped: str = "reject",
        rule: LabelRule | None = None,
        quarantine: bool = True,
        on_sink_error: str = "raise",
    ):
        if on_sink_error not in ("raise", "quarantine"):
            raise ValueError("on_sink_error must be 'raise' or 'quarantine'")
        self.package = package
        self.predictions = predictions
        self.rejects = rejects
        self.passthrough = list(passthrough)
        self.on_unmapped = on_unmapped
        self.rule = rule
        self.quarantine = quarantine
        self.on_sink_error = on_sink_error

    def column(self, name: str) -> str:
        """What the passthrough column ``name``, or ``reason``, is called in the outputs."""
        return envelope_column(name, self.package.contract)

    def decode(self, messages: DataFrame) -> DataFrame:
        """Messages with their decoded fields and ``reason``, the input of :meth:`score_decoded`.

        Applied to a stream, rather than to each of its batches, it leaves a short plan in every batch.  Each of the
        several queries on a batch goes through that plan again, which is much of the work when batches are small.
        """
        return route_for_scoring(messages, self.package, self.passthrough)

    def quarantined(self, routed: DataFrame) -> DataFrame:
        """All messages of a decoded batch as rejects with reason ``batch_failed`` and no decoded fields."""
        cols = [*[q(self.column(c)) for c in self.passthrough], "timestamp", "value"]
        cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in self.package.contract.schema().fields]
        return routed.select(*cols, F.lit(BATCH_FAILED).alias(self.column("reason")))

    def no_predictions(self, routed: DataFrame) -> DataFrame:
        """An empty predictions table for a decoded batch (passthrough columns, contract, prediction, label)."""
        schema = self.package.contract.schema()
        cols = [q(self.column(c)) for c in self.passthrough]
        cols += [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        cols += [F.lit(None).cast("double").alias("prediction"), q("timestamp"), F.lit(None).cast("string").alias("prediction_label")]
        return routed.select(*cols).limit(0)

    def quarantine_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Send the raw batch to the reject sink and empty this batch's predictions.

        A replayed batch may take another route than its first attempt; emptying the batch's
        predictions keeps every row in exactly one output when the sinks replace by batch id.
        """
        self._quarantine(self.decode(batch), batch_id)

    def _quarantine(self, routed: DataFrame, batch_id: int) -> None:
        self.rejects(self.quarantined(routed), batch_id)
        self.predictions(self.no_predictions(routed), batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.score_decoded(self.decode(batch), batch_id)

    def score_decoded(self, routed: DataFrame, batch_id: int) -> None:
        """Score and deliver one batch that :meth:`decode` has decoded."""
        cached: list[DataFrame] = []
        try:
            try:
                routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(routed)
                labeled = label_routed(routed, self.package, self.passthrough, self.on_unmapped, self.rule)
                labeled = labeled.persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(labeled)
                predictions, rejects = split_labeled(routed, labeled, self.package, self.passthrough)
                # Counting reads every cached row, so the model runs on all of them before anything is written.
                has_rejects = rejects.count() > 0
            except Exception as err:
                if not self.quarantine:
                    raise
                log.warning("batch %s failed while scoring (%s); quarantining it whole", batch_id, type(err).__name__)
                self._quarantine(routed, batch_id)
                return
            if has_rejects:
                self.rejects(rejects, batch_id)
            elif hasattr(self.rejects, "clear"):
                self.rejects.clear(rejects, batch_id)
            try:
                self.predictions(predictions, batch_id)
            except Exception as err:
                if self.on_sink_error != "quarantine":
                    raise
                log.warning("batch %s: predictions sink failed (%s); quarantining the batch", batch_id, type(err).__name__)
                self.rejects(self.quarantined(routed), batch_id)
        finally:
            for df in cached:
                df.unpersist()


def score_table(router: ScoringRouter, table: DataFrame, batch_id: int = 0) -> None:
    """Run the router on a bounded table as one batch (backfills and batch requests)."""
    router(table, batch_id)


def run_available_now(stream: DataFrame, handler: Sink, checkpoint: str, query_name: str | None = None):
    """Process everything the source holds now, in micro-batches, then stop; progress is checkpointed.

    Restarting on the same checkpoint continues after the last committed batch.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query
