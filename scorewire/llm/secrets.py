"""Find secrets in texts: fixed patterns, and strings that look random to a character Markov model.

Two first-order Markov models, one of random strings and one of ordinary identifiers, are fitted from
labelled samples.  A candidate string is a secret if the random model explains it better by more than a
margin per character.  Everything runs as Spark expressions.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewire.llm.expressions import let

#: Fixed patterns by kind, in the order in which spans with the same start are listed.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
SHORTEST_VALUE = 8
#: Stands for every character that a fixed pattern found, so that no candidate touches it.
_COVER = "\x01"
#: Candidates for the Markov models: runs of 20 or more of these characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=\x01-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{20,}+(?!\x01)"
MARGIN = 0.5
#: Documents that the samples of ordinary identifiers and random strings are taken from.
SAMPLE_DOCUMENTS = 2000


def _all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _sums_before(values: Column, block: int = 256) -> Column:
    """For each of many numbers the sum of all before it.

    Spark copies an array whenever an element is added, so sums are listed per block, and blocks joined.
    """

    def listed(own: Column, size: Callable[[Column], Column]) -> Column:
        start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(own, start, lambda state, x: F.struct((state["sum"] + size(x)).alias("sum"), F.array_append(state["before"], state["sum"]).alias("before")))

    numbers = F.sequence(F.lit(0), F.floor(F.size(values) / block).cast("int"))
    blocks = F.transform(numbers, lambda number: listed(F.slice(values, number * block + 1, F.lit(block)), lambda x: x))
    shifted = lambda own: F.zip_with(own, listed(own, lambda x: x["sum"])["before"], lambda x, shift: F.transform(x["before"], lambda sum_: sum_ + shift))
    return F.flatten(let(blocks, shifted))


def _spans(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """Where the matches ``found`` stand: the text between them gives their distances."""
    gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(found))
    steps = F.zip_with(gaps, found, lambda gap, match: gap + F.length(match))

    def span(item: Column) -> Column:
        match, start = item["match"], item["before"] + item["gap"]
        value = F.regexp_extract(match, pattern, 2) if kind == "assign" else match
        end = start + F.length(match)
        rank = F.lit([*PATTERNS, "markov"].index(kind))
        return F.struct(
            start.alias("start"), rank.alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), (end - F.length(value)).alias("value")
        )

    items = F.arrays_zip(found.alias("match"), let(steps, lambda own: _sums_before(own)).alias("before"), gaps.alias("gap"))
    return F.when(F.size(found) > 0, F.transform(items, span))


def _covered(text: Column, found: Column, pattern: str, kind: str) -> Column:
    """The text with ``_COVER`` for every character of the matches ``found``."""
    cover = lambda match: F.repeat(F.lit(_COVER), F.length(match))
    if kind == "assign":
        long = lambda match: F.length(F.regexp_extract(match, pattern, 2)) >= SHORTEST_VALUE
        covers = F.transform(found, lambda match: F.when(long(match), cover(match)).otherwise(match))
    else:
        covers = F.transform(found, cover)
    pieces = F.zip_with(F.split(text, pattern, -1), covers, lambda gap, match: F.concat(gap, F.coalesce(match, F.lit(""))))
    return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)


def _pairs(value: Column) -> Column:
    """The character pairs of an ASCII string as numbers below 2**14."""
    code = lambda at: F.ascii(F.substring(value, at, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: code(at) * 128 + code(at + 1))


def labelled_strings(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples to fit on: ``value`` and ``random``.

    Ordinary identifiers are the long words of up to ``documents`` documents, chosen by a hash of the
    id, without what the fixed patterns find.  Random strings are digests of those documents' ids, as
    base64 and hexadecimal, and the values that the patterns find there.
    """
    chosen = docs.select("doc_id").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    text = F.coalesce("text", F.lit(""))
    secret = F.concat(*(_all(text, PATTERNS[kind]) for kind in ("access", "hex")))
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    random = F.concat(secret, F.array(digest, F.regexp_replace(F.base64(F.unhex(digest)), r"[^A-Za-z0-9+/=]", "")))
    plain = F.regexp_replace(text, "|".join(PATTERNS.values()), " ")
    return texts.select(F.explode(random).alias("value"), F.lit(True).alias("random")).unionByName(
        texts.select(F.explode(_all(plain, r"[A-Za-z0-9+/_=-]{8,}")).alias("value"), F.lit(False).alias("random"))
    )


def train_markov(samples: DataFrame) -> str:
    """Log-likelihood ratio of every character pair, separated by commas; at most 2**15 counts reach the driver."""
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts: dict[bool, Counter] = {True: Counter(), False: Counter()}
    for row in pairs.where(F.col("pair").between(0, 2**14 - 1)).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]
    totals = {kind: Counter() for kind in counts}
    for kind, own in counts.items():
        for pair, count in own.items():
            totals[kind][pair // 128] += count

    def likely(kind: bool, pair: int) -> float:
        return math.log((counts[kind][pair] + 0.5) / (totals[kind][pair // 128] + 0.5 * 66))

    return ",".join(f"{likely(True, pair) - likely(False, pair):.4f}D" for pair in range(2**14))


def find_secrets(docs: DataFrame, markov: str, margin: float = MARGIN) -> DataFrame:
    """Add ``secrets`` to every row: spans (``start``, ``end``, ``kind``, ``value``) in the order of the text.

    Positions count code points from 0, ``end`` is exclusive, and the secret itself lies from ``value``
    to ``end``.  Matches of a kind never overlap; those of different kinds may, except that the Markov
    models only report what no pattern touches.  A null or empty text has no spans.  All rows and
    columns are kept; a column already named ``secrets`` is replaced.  An empty table stays empty, and time grows
    with the length of a text, however many secrets it has.
    """
    text, ratios = F.coalesce("text", F.lit("")), F.expr(f"array({markov})")
    found = docs.withColumns({f"__{kind}": _all(text, pattern) for kind, pattern in PATTERNS.items()}).withColumn("__free", text)
    for kind, pattern in PATTERNS.items():
        # What an earlier kind covers is found no more, and what remains of it touches the cover.
        free = F.col("__free")
        found = found.withColumn("__free", F.when(F.size(f"__{kind}") > 0, _covered(free, _all(free, pattern), pattern, kind)).otherwise(free))
    found = found.withColumn("__markov", _all(F.col("__free"), CANDIDATE))

    def random(value: Column) -> Column:
        ratio = F.aggregate(_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))
        return ratio > margin * (F.length(value) - 1)

    placed = F.zip_with(_spans(F.col("__free"), F.col("__markov"), CANDIDATE, "markov"), "__markov", lambda span, value: F.when(random(value), span))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int,value:int>>")
    spans = {kind: F.coalesce(_spans(text, F.col(f"__{kind}"), pattern, kind), none) for kind, pattern in PATTERNS.items()}
    spans["assign"] = F.filter(spans["assign"], lambda span: span["end"] - span["value"] >= SHORTEST_VALUE)
    every = F.concat(*spans.values(), F.coalesce(F.filter(placed, F.isnotnull), none))
    return found.withColumn("secrets", F.array_sort(every)).drop("__free", "__markov", *(f"__{kind}" for kind in PATTERNS))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Put ``mark`` for every secret in ``text``, once for those that overlap, and drop ``secrets``."""
    text, spans = F.col("text"), F.array_sort(F.transform("secrets", lambda s: F.struct(s["value"].alias("start"), s["end"].alias("end"))))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        joined = F.when(span["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], gap, F.lit(mark)))
        return F.struct(joined.alias("text"), F.greatest(state["at"], span["end"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate(spans, start, step, lambda end: F.concat(end["text"], F.substring(text, end["at"] + 1, F.length(text))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, clean).otherwise(text)).drop("secrets")
