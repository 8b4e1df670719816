"""Group spelling variants: words one edit apart, found in sorted lists with shared edit-distance rows.

Two words one edit apart agree before and after the edit.  So each word is dealt to lists by its length, its
beginning and its end, once for every stretch of ``STRETCH`` characters that the edit may lie in.  A list's
words differ in that stretch only, which keeps every list short whatever the vocabulary.

In a sorted list, words with a common beginning are neighbours and share the rows of the edit-distance
matrix for it.  All lists of a batch are scanned together, character by character: a range of words with one
beginning has one row, of which only the three cells around the diagonal can stay within one edit.  Ranges
whose cells all exceed one edit are skipped, with all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewire.session import ensure_checkpoint_dir

#: Characters in which the words of a list may differ.
STRETCH = 3
#: Words of fewer characters, or that occur less often, are left out.
LEAST_LENGTH, LEAST_COUNT = 7, 2
#: How many times as frequent as a word its form is at least.
FORM_FACTOR = 10

_FAR = 2  # stands for every distance above one edit


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``LEAST_LENGTH`` Latin letters, with A to Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{LEAST_LENGTH},}}"), F.lit(0))
    low, high = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", high, low))


def near_pairs(lists: np.ndarray, codes: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one list, exactly one edit apart, the first of them ``short``.

    ``lists`` numbers each row's list and ``codes`` has its characters, filled up with zeros; rows are sorted
    by both, and no two are equal.  ``short`` rows have the list's smaller length, the others one character more.
    """
    rows, width = codes.shape
    lengths, padded = (codes > 0).sum(1), np.pad(codes, ((0, 0), (1, 2)))
    new, ends = np.zeros(rows + 1, bool), []  # ends[d][i]: end of the range that shares list and d characters with row i
    new[[0, -1]] = True
    for depth in range(width + 1):
        new[1:-1] |= (codes[1:, depth - 1] != codes[:-1, depth - 1]) if depth else lists[1:] != lists[:-1]
        edges = np.flatnonzero(new)
        ends.append(edges[np.cumsum(new[:-1])])
        if not depth:
            low = np.maximum.accumulate(np.where(new[:-1], np.arange(rows), 0))
    word = np.flatnonzero(short & (ends[0] - low > 1))
    low, high = low[word], ends[0][word]
    # Cells before, on and after the diagonal of the row for the empty beginning.
    cells = np.tile(np.array([_FAR, 0, 1], np.int8), (len(word), 1))
    firsts, seconds = [], []
    for depth in range(width + 1):
        # A word that ends here stands first in its range; the cell for all of ``word`` is its distance.
        ended, cell = lengths[low] == depth, lengths[word] - depth + 1
        hits = np.flatnonzero(ended & (cell >= 0) & (cell <= 2))
        hits = hits[cells[hits, cell[hits]] == 1]
        firsts.append(word[hits])
        seconds.append(low[hits])
        if depth == width:
            break
        at, own, ranges = low + ended, np.arange(len(word)), []
        while len(own := own[going := at < high[own]]):  # the next range of each, by its next character
            at = at[going]
            char, row, mine = codes[at, depth], cells[own], word[own]
            before = np.minimum(row[:, 0] + (padded[mine, depth] != char), row[:, 1] + 1)
            on = np.minimum(np.minimum(row[:, 1] + (padded[mine, depth + 1] != char), row[:, 2] + 1), before + 1)
            after = np.minimum(row[:, 2] + (padded[mine, depth + 2] != char), on + 1)
            row = np.minimum(np.stack((before, on, after), 1), _FAR).astype(np.int8)
            near, stop = row.min(1) < _FAR, ends[depth + 1][at]
            ranges.append((mine[near], at[near], stop[near], row[near]))
            at = stop
        if not ranges:
            break
        word, low, high, cells = map(np.concatenate, zip(*ranges))
    return np.concatenate(firsts), np.concatenate(seconds)


def _near_words(batch: pa.Table) -> pa.RecordBatch:
    """How many near words each word has in whole lists, and the most frequent of them.

    Words without any are returned from their ``own`` list only, so that each word comes up once at least.
    """
    columns = {name: batch[name].combine_chunks() for name in batch.column_names}
    lists = columns["list"].dictionary_encode().indices.to_numpy()
    codes = np.array(columns["stretch"].to_pylist(), f"<U{STRETCH + 1}").view("<u4").reshape(-1, STRETCH + 1).astype(np.int64)
    short, last, own = (columns[name].to_numpy(zero_copy_only=False) for name in ("short", "last", "own"))
    first, second = near_pairs(lists, codes, short)
    # A letter added behind the stretch is found in a later one too, and counts there.
    size = (codes[first] > 0).sum(1)
    same = np.arange(STRETCH + 1) >= size[:, None]
    counts = short[second] | last[first] | ~((codes[first] == codes[second]) | same).all(1)
    first, second = first[counts], second[counts]
    back = ~short[second]  # pairs of equal length are found from both sides
    first, second = np.concatenate((first, second[back])), np.concatenate((second, first[back]))
    order = pc.sort_indices(pa.table({"n": columns["n"], "word": columns["word"]}), [("n", "descending"), ("word", "ascending")]).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    best = np.full(len(order), len(order))
    np.minimum.at(best, first, place[second])
    found = np.bincount(first, minlength=len(order))
    kept = np.flatnonzero((found > 0) | own)
    near = pa.array(order[np.minimum(best[kept], len(order) - 1)], mask=found[kept] == 0)
    values = [columns["word"].take(pa.array(kept)), columns["n"].take(pa.array(kept)), pa.array(found[kept]), columns["n"].take(near), columns["word"].take(near)]
    return pa.record_batch(values, names=["word", "n", "n_near", "near_n", "near"])


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted lists; one that goes on in the next batch waits for it."""
    waiting = None
    for batch in batches:
        if batch.num_rows:
            table = pa.concat_tables([*([waiting] if waiting else []), pa.Table.from_batches([batch])])
            start = pc.index(table["list"], table["list"][-1]).as_py()
            if start:
                yield _near_words(table.slice(0, start))
            waiting = table.slice(start)
    if waiting:
        yield _near_words(waiting)


def count_near_words(counts: DataFrame) -> DataFrame:
    """For each different ``word`` with its count ``n``: its near words (``n_near``), and the most frequent, ``near``.

    Of equally frequent near words the first in code-point order counts.
    """
    # A list has words of ``size`` characters and of one more.
    sizes = F.filter(F.array(F.length("word"), F.length("word") - 1), lambda size: size >= LEAST_LENGTH)
    dealt = counts.select("word", "n", F.explode(sizes).alias("size"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(STRETCH))).alias("begin"))
    after = F.greatest(F.col("size") - F.col("begin") - STRETCH, F.lit(0))
    end, short = F.length("word") - after, F.length("word") == F.col("size")
    lists = dealt.select(
        "word", "n",
        F.concat_ws(" ", "size", "begin", F.substr("word", F.lit(1), "begin"), F.substr("word", end + 1)).alias("list"),
        F.substr("word", F.col("begin") + 1, end - F.col("begin")).alias("stretch"),
        short.alias("short"), (after == 0).alias("last"), (short & (F.col("begin") == 0)).alias("own"),
    )
    columns = "word string, n long, n_near long, near_n long, near string"
    found = lists.repartition("list").sortWithinPartitions("list", "stretch").mapInArrow(_scan_lists, columns)
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))))
    words = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    return words.select("word", "n", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the way from word to ``form``, for every word that has a form.

    A form is more frequent than its word, so ways end.  Each round doubles the steps taken.
    """
    ensure_checkpoint_dir(forms.sparkSession)
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, path: str) -> DataFrame:
    """Lead every word of a corpus to its usual spelling.

    ``words`` has one row per occurrence of a ``word``.  Words of at least ``LEAST_LENGTH`` characters that
    occur ``LEAST_COUNT`` times or more are returned once: ``word``, its count ``n``, its ``form`` (the most
    frequent word one edit away, if that is at least ``FORM_FACTOR`` times as frequent), ``root`` (where forms
    lead in the end; the word itself if it has none), ``n_near`` (words one edit away) and ``form_n``.

    Null words are left out, as are other columns; an empty table gives no rows.  Counts of near words are
    saved in ``path``, a new folder.
    """
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_COUNT)
    count_near_words(counts).write.parquet(path)
    known = F.col("near_n") >= FORM_FACTOR * F.col("n")
    found = words.sparkSession.read.parquet(path).select(
        "word", "n", "n_near", F.when(known, F.col("near")).alias("form"), F.when(known, F.col("near_n")).alias("form_n")
    )
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
