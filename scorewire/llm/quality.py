"""Quality rules as a ledger: measure every text once, keep one bit per failed rule, decide afterwards.

A policy is a set of rules.  As the ledger holds all failures, a new policy, or the effect of leaving a
rule out, needs only bit operations on small numbers and never the texts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewire.llm.expressions import let

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words in a window; a window that occurs twice marks all its words as repeated.
WINDOW = 8



def _rules() -> dict[str, Column]:
    """Every rule as a condition that failing texts meet.  Bits follow this order: add new rules at the end."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "few_words": words < 20,
        "repeated_words": 100 * F.col("n_repeat_words") > 30 * words,
        "symbols": 10 * F.col("n_symbols") > chars,
        "repeated_lines": 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
        "capitals": 10 * F.col("n_capitals") > 5 * chars,
        "long_words": chars > 40 * words,
    }


#: Policies by version: the rules whose failure removes a text.
POLICIES = {
    1: ("few_words", "repeated_words"),
    2: ("few_words", "repeated_words", "symbols", "repeated_lines", "capitals", "long_words"),
}


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    names = list(_rules())
    return sum(1 << names.index(rule) for rule in rules)


def _windows(words: Column) -> Column:
    """A hash of every window, in text order; null for texts with fewer than two."""
    last = F.size(words) - WINDOW + 1
    return F.when(last > 1, F.transform(F.sequence(F.lit(1), last), lambda at: F.xxhash64(F.slice(words, at, WINDOW))))


def _repeated_words(windows: Column) -> Column:
    """Words in windows found twice or more; most texts have none, and then two array sizes say so."""
    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, _covered(windows)).otherwise(0)


def _covered(windows: Column) -> Column:
    """How many words the repeated ones of ``windows`` (hashes in text order) cover together."""
    ranked = F.array_sort(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))

    def repeated(items: Column) -> Column:
        value = lambda at: F.get(items, at)["value"]
        alike = lambda item, at: (item["value"] == value(at + 1)) | (item["value"] == value(at - 1))
        return F.filter(items, lambda item, at: F.coalesce(alike(item, at), F.lit(False)))

    starts = F.array_sort(F.transform(let(ranked, repeated), lambda item: item["at"]))
    state = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
    return F.aggregate(
        starts,
        state,
        lambda s, at: F.struct((s["words"] + F.least(at - s["last"], F.lit(WINDOW))).alias("words"), at.alias("last")),
        lambda s: s["words"],
    )


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure ``text`` of every row and add the measurements and ``failed``, one bit for each rule.

    A null or empty text has no words and fails only for having too few.  All rows and columns are
    kept, columns named like a measurement are replaced, and an empty table stays empty.
    """
    text = F.coalesce("text", F.lit(""))
    count = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    of_words = let(words, lambda w: F.struct(F.size(w).alias("words"), let(_windows(w), _repeated_words).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeated")))
    measured = docs.withColumns({"__words": of_words, "__lines": of_lines}).withColumns({
        "n_words": F.col("__words.words").cast("long"),
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": count(SYMBOLS).cast("long"),
        "n_capitals": count(CAPITALS).cast("long"),
        "n_lines": F.col("__lines.lines").cast("long"),
        "n_dup_lines": F.col("__lines.repeated").cast("long"),
        "n_repeat_words": F.col("__words.repeated").cast("long"),
    }).drop("__words", "__lines")
    bits = [F.when(fails, 1 << bit).otherwise(0).cast("long") for bit, fails in enumerate(_rules().values())]
    return measured.withColumn("failed", reduce(add, bits))


def apply_policy(ledger: DataFrame, version: int) -> DataFrame:
    """Add ``kept``: whether a text fails none of the policy's rules."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(POLICIES[version])) == 0)


def ablation(ledger: DataFrame, version: int) -> DataFrame:
    """For each rule of a policy: texts that fail it, and texts that would stay without it.

    One pass adds up bits; a text stays without a rule if that is the policy's only rule it fails.
    """
    rules = POLICIES[version]
    failed = F.col("failed").bitwiseAND(policy_mask(rules))
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.count_if(failed.bitwiseAND(policy_mask((rule,))) != 0).alias("fails"),
            F.count_if(failed == policy_mask((rule,))).alias("regained"),
        )
        for rule in rules
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
