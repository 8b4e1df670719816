"""Streaming removal of records delivered again at the same (topic, partition, offset).

Offsets inside a Kafka partition are contiguous, so the set of positions already seen compresses to a
handful of offset intervals.  The state kept per (topic, partition, block of offsets) is that
interval list, not one entry per position: it stays a few numbers per block however long the topic
is, and a copy arriving in any later micro-batch, or after a restart, is still recognised.

Rows of a group are processed in Arrow chunks, so a hot partition never has to fit in one task's
memory at once; each micro-batch's size is bounded by the source's intake limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Offsets per state group; bounds the interval list one state entry holds.
STATE_BLOCK = 1 << 20
STATE_SCHEMA = "starts array<bigint>, ends array<bigint>"


def covered(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for each offset inside one of the sorted, disjoint intervals [starts[i], ends[i]]."""
    if len(starts) == 0:
        return np.zeros(len(offsets), dtype=bool)
    idx = np.searchsorted(starts, offsets, side="right") - 1
    inside = idx >= 0
    inside[inside] = offsets[inside] <= ends[idx[inside]]
    return inside


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The interval list extended by ``offsets``, with touching intervals merged."""
    points = np.unique(offsets)
    breaks = np.flatnonzero(np.diff(points) != 1)
    new_starts = np.concatenate([points[:1], points[breaks + 1]]) if len(points) else points
    new_ends = np.concatenate([points[breaks], points[-1:]]) if len(points) else points
    all_starts = np.concatenate([starts, new_starts])
    all_ends = np.concatenate([ends, new_ends])
    order = np.argsort(all_starts, kind="stable")
    all_starts, all_ends = all_starts[order], all_ends[order]
    merged_starts, merged_ends = [], []
    for s, e in zip(all_starts.tolist(), all_ends.tolist()):
        if merged_ends and s <= merged_ends[-1] + 1:
            merged_ends[-1] = max(merged_ends[-1], e)
        else:
            merged_starts.append(s)
            merged_ends.append(e)
    return np.array(merged_starts, dtype=np.int64), np.array(merged_ends, dtype=np.int64)


def _keep_first_delivery(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        stored = state.get
        starts, ends = np.array(stored[0], dtype=np.int64), np.array(stored[1], dtype=np.int64)
    else:
        starts, ends = np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    for chunk in chunks:
        offsets = chunk["offset"].to_numpy(dtype=np.int64)
        fresh = chunk[~covered(offsets, starts, ends)].drop_duplicates("offset")
        if len(fresh):
            starts, ends = add_offsets(starts, ends, fresh["offset"].to_numpy(dtype=np.int64))
            yield fresh.drop(columns=["__block"])
    state.update((starts.tolist(), ends.tolist()))


def drop_redelivered(stream: DataFrame, block: int = STATE_BLOCK) -> DataFrame:
    """Keep the first delivery of every (topic, partition, offset) of a stream; all columns kept."""
    schema = stream.schema
    keyed = stream.withColumn("__block", F.floor(F.col("offset") / F.lit(block)))
    return keyed.groupBy("topic", "partition", "__block").applyInPandasWithState(
        _keep_first_delivery, schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
