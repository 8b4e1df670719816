"""Similarity join of texts by the Jaccard similarity of their word shingles, with exact results.

Texts with equal shingle sets are one node.  If two sets are similar enough, then under any order of all
shingles their first few shingles (their prefixes) share some, and at least a number that follows from
the set sizes.  So the join

1. puts shingles that are very frequent last in all orders, so that common passages make no candidates;
2. links most copies through the very first shingle under several orders, one link per node and order,
   so that a group of many near copies never needs all its pairs;
3. finds all other candidates: pairs whose prefixes share enough shingles under each of two orders;
4. compares the whole sets of the candidates, and takes connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.llm.components import connected_components
from scorewire.llm.shingles import mix, shingle_sets
from scorewire.session import ensure_checkpoint_dir

WIDTH, PERCENT = 5, 80
FIRST_ORDERS, PREFIX_ORDERS = 6, 2
#: Frequent shingles that go last.  Which ones are in the list changes the work, never the result.
FREQUENT = 1 << 16
#: Shingles that are counted together in a task, and prefix shingles that one group compares.
COUNTED, COMPARED = 1 << 21, 1 << 19
#: Groups of prefix shingles even for small inputs, so that several tasks compare them.
LEAST_GROUPS = 16
#: Ids that are broadcast at most; beyond that Spark joins by a shuffle.
BROADCAST_IDS = 4_000_000

_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sizes", pa.int64()), ("rest", pa.int64()), ("ordering", pa.int64()), ("shared", pa.int64())])


def _needed(sizes: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Shared shingles that two sets with ``sizes`` shingles together need: 100 * shared >= percent * union."""
    return -(-percent * sizes // (100 + percent))


def _prefix(size: int | np.ndarray, percent: int) -> int | np.ndarray:
    return size - -(-percent * size // 100) + 1


def _signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per row: ``doc_id``, set size, a hash of the whole set, and the first shingle under each order."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, firsts = [], [], []
            for own in shingle_sets(batch.column(1), width):
                sizes.append(len(own))
                nodes.append(int(mix(mix(own, 99).sum(dtype=np.uint64, keepdims=True), len(own))[0]) - (1 << 63))
                firsts.append([int(mix(own, order).min()) - (1 << 63) for order in range(1, FIRST_ORDERS + 1)] if len(own) else [])
            columns = [batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))]
            yield pa.record_batch(columns, names=["doc_id", "size", "node", "firsts"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, size long, node long, firsts array<long>")


def _frequent(docs: DataFrame, width: int) -> np.ndarray:
    """The most frequent shingles, from those that repeat within the texts that a task counts together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen, total = [], set(), 0

        def counted() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            often = counts >= max(8, len(held) // 500)
            return pa.record_batch([values[often].view(np.int64), counts[often]], names=["shingle", "texts"])

        for batch in batches:
            for own in shingle_sets(batch.column(0), width):
                if len(own) and (key := own[: 8].tobytes() + own[-8:].tobytes()) not in seen:
                    seen.add(key)
                    held.append(own)
                    total += len(own)
                if total > COUNTED:
                    yield counted()
                    held, seen, total = [], set(), 0
        if held:
            yield counted()

    found = docs.select("text").mapInArrow(count, "shingle long, texts long").groupBy("shingle").agg(F.sum("texts").alias("texts"))
    rows = found.orderBy(F.desc("texts"), "shingle").limit(FREQUENT).collect()
    return np.sort(np.array([row.shingle for row in rows], np.int64).view(np.uint64))


def _among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id is in ``ids``, with its other columns; texts stay in place if the ids are few."""
    few = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, "doc_id")


def _verified(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole sets are similar enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                own = pa.array([x.tobytes() for x in shingle_sets(part.column(1), width)], pa.binary())
                yield pa.record_batch([part.column(0), own], names=["doc_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(value.as_buffer(), np.uint64) for value in (left, right))
                both = np.sort(np.concatenate((x, y)), kind="stable")
                keep.append(bool((both[1:] == both[:-1]).sum() >= _needed(len(x) + len(y), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    found = _among(docs, ids).mapInArrow(sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"])
    left, right = (found.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}")) for name in ("a", "b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b")
    return both.mapInArrow(compare, "a long, b long")


def _candidates(docs: DataFrame, nodes: DataFrame, frequent: np.ndarray, groups: int, width: int, percent: int) -> DataFrame:
    """Pairs of nodes in different components whose prefixes share enough shingles under every order.

    ``nodes`` has ``doc_id`` and ``component``.  Sets with too few frequent shingles to be similar by these
    alone must share a rare one, and all their rare ones are in the prefixes (or no frequent ones are).  So
    frequent shingles make no pairs of them, and variants of a common text don't all meet each other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        late = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                rows = []
                for doc_id, component, own in zip(part.column(0).to_pylist(), part.column(2).to_pylist(), shingle_sets(part.column(1), width)):
                    length = _prefix(len(own), percent)
                    last = late[np.minimum(np.searchsorted(late, own), len(late) - 1)] == own if len(late) else np.zeros(len(own), bool)
                    common = int(last.sum())
                    rare = min(length, len(own) - common)
                    for ordering in range(PREFIX_ORDERS):
                        keys = mix(own, 11 + ordering)
                        first = np.sort(keys[~last])[:length]
                        if len(first) < length:
                            first = np.concatenate((first, np.sort(keys[last])[: length - len(first)]))
                        if 100 * common < percent * len(own):
                            first = first[:rare]
                        group = first % np.uint64(groups)
                        order = np.argsort(group, kind="stable")
                        present, starts = np.unique(group[order], return_index=True)
                        rows += [
                            (int(number) * PREFIX_ORDERS + ordering, doc_id, component, len(own), common, int((places < rare).sum()), first[places].tobytes())
                            for number, places in zip(present, np.split(order, starts[1:]))
                        ]
                columns = zip(*rows) if rows else [()] * 7
                kinds = [pa.int64()] * 6 + [pa.binary()]
                names = ["part", "doc_id", "component", "size", "frequent", "rare", "shingles"]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def meet(group: pa.Table) -> pa.Table:
        docs_, components, sizes, often, rare = (group.column(name).to_numpy() for name in ("doc_id", "component", "size", "frequent", "rare"))
        blobs = group.column("shingles").combine_chunks()
        counts = np.array([len(x.as_buffer()) // 8 for x in blobs])
        shingles = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in blobs])
        owners = np.repeat(np.arange(len(counts)), counts)
        is_rare = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts) < rare[owners]
        order = np.lexsort((components[owners], shingles))
        shingles, owners, is_rare = shingles[order], owners[order], is_rare[order]
        # Where each shingle's rows end, and where those of the same component among them end.
        new = np.append(shingles[1:] != shingles[:-1], True)
        new_part = new | np.append(components[owners[1:]] != components[owners[:-1]], True)
        ends = np.flatnonzero(new)[np.searchsorted(np.flatnonzero(new), np.arange(len(new)))] + 1
        part_ends = np.flatnonzero(new_part)[np.searchsorted(np.flatnonzero(new_part), np.arange(len(new)))] + 1
        others = ends - part_ends
        totals = np.cumsum(others)
        codes, begin = [np.empty(0, np.int64)], 0
        while begin < len(others):
            end = max(begin + 1, int(np.searchsorted(totals, (totals[begin - 1] if begin else 0) + (1 << 21), side="right")))
            own = others[begin:end]
            left = np.repeat(np.arange(begin, end), own)
            right = part_ends[left] + np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own)
            x, y = owners[left], owners[right]
            fits = 100 * np.minimum(sizes[x], sizes[y]) >= percent * np.maximum(sizes[x], sizes[y])
            fits &= is_rare[left] | (np.minimum(often[x], often[y]) >= _needed(sizes[x] + sizes[y], percent))
            x, y = x[fits], y[fits]
            codes.append(np.minimum(x, y) * len(counts) + np.maximum(x, y))
            begin = end
        pairs, found = np.unique(np.concatenate(codes), return_counts=True)
        x, y = pairs // len(counts), pairs % len(counts)
        lengths = _prefix(sizes, percent)
        rest = np.maximum((sizes - lengths)[x], (sizes - lengths)[y])
        # Frequent shingles in both prefixes that made no pairs may all be shared.
        left_out = np.minimum(often[x], often[y]) < _needed(sizes[x] + sizes[y], percent)
        spare = np.maximum(0, lengths - (sizes - often))
        rest += np.where(left_out, np.minimum(spare[x], spare[y]), 0)
        columns = [
            np.minimum(docs_[x], docs_[y]), np.maximum(docs_[x], docs_[y]), sizes[x] + sizes[y],
            rest, np.full(len(x), int(group.column("part")[0].as_py()) % PREFIX_ORDERS), found,
        ]
        return pa.table(columns, schema=_PAIRS)

    rows = _among(docs, nodes).select("doc_id", "text", "component")
    prefixes = rows.mapInArrow(emit, "part long, doc_id long, component long, size long, frequent long, rare long, shingles binary")
    met = prefixes.groupBy("part").applyInArrow(meet, "a long, b long, sizes long, rest long, ordering long, shared long")
    enough = lambda ordering: F.sum(F.when(F.col("ordering") == ordering, F.col("shared")).otherwise(0))
    needed = F.greatest(F.lit(1), F.ceil(percent * F.col("sizes") / (100 + percent)) - F.col("rest"))
    pairs = met.groupBy("a", "b", "sizes", "rest").agg(F.least(*map(enough, range(PREFIX_ORDERS))).alias("shared"))
    return pairs.where(F.col("shared") >= needed).select("a", "b")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Returns ``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (the smallest linked
    ``doc_id``, itself included), one row for every row of ``docs``.

    Words are runs without white space and A-Z count as a-z.  A text with fewer than ``width`` words is
    one shingle; a null or blank text has none and is linked with nothing, as is a row without
    ``doc_id``.  Repeated rows are copies of each other.  Other columns are ignored, and an empty table
    gives no rows.  Two sets link if 100 * shared >= ``percent`` * union.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs, width).checkpoint()
    full = signed.where((F.col("size") > 0) & F.col("doc_id").isNotNull())
    nodes = full.groupBy("node", "size").agg(F.min("doc_id").alias("doc_id"), F.first("firsts").alias("firsts"))

    # Link each node to the most typical one with the same first shingle; two orders have to agree.  Near
    # copies of one text differ most from each other and least from it, and it shares most first shingles.
    firsts = nodes.select("doc_id", F.posexplode("firsts").alias("ordering", "first"))
    shares = firsts.groupBy("ordering", "first").agg(F.count("*").alias("n")).where("n > 1")
    firsts = firsts.join(shares, ["ordering", "first"]).checkpoint()
    typical = firsts.groupBy("doc_id").agg(F.sum("n").alias("typical"))
    heads = firsts.join(typical, "doc_id").groupBy("ordering", "first").agg(F.max(F.struct("typical", (-F.col("doc_id")).alias("least"))).alias("head"))
    heads = heads.select("ordering", "first", (-F.col("head.least")).alias("a"))
    pairs = firsts.join(heads, ["ordering", "first"]).where("a != doc_id").groupBy("a", F.col("doc_id").alias("b")).count()
    links = _verified(docs, pairs.where("count > 1").select("a", "b").checkpoint(), width, percent).checkpoint()
    joined = connected_components(links)

    labelled = nodes.select("doc_id").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.select("doc_id", F.coalesce("component", "doc_id").alias("component")).checkpoint()
    total = full.agg(F.sum("size")).first()[0] or 0
    groups = max(LEAST_GROUPS, total * (100 - percent) // 100 // COMPARED)
    more = _candidates(docs, labelled, _frequent(docs, width), groups, width, percent).checkpoint()
    links = links.unionByName(_verified(docs, more, width, percent))
    found = connected_components(links)

    of_node = nodes.select("node", "size", "doc_id").join(found.withColumnRenamed("node", "doc_id"), "doc_id")
    of_node = of_node.select("node", "size", F.col("component"))
    copies = nodes.select("node", "size", F.col("doc_id").alias("least"))
    grouped = copies.join(of_node, ["node", "size"], "left").select("node", "size", F.coalesce("component", "least").alias("component_id"))
    result = signed.join(grouped, ["node", "size"], "left")
    alone = (F.col("size") == 0) | F.col("doc_id").isNull()
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
