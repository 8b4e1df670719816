"""Label rules: turn a model's ``prediction`` into the display ``prediction_label`` (always a string).

* :class:`DictionaryLabels`: a label table whose keys are decimal numbers; a prediction takes the label
  of the key equal to it as a number (``0.0`` matches ``"0"``, ``1.5`` matches neither 1 nor 2).
* :class:`IdentityLabels`: the prediction's own text (``2.0`` gives ``"2.0"``); an empty label table
  selects it.
* :class:`CustomLabels`: any ``Column -> Column`` function supplied by the caller, or a plain Python
  function run as a vectorized pandas UDF.

All rules are Spark expressions; only a plain Python custom rule leaves the JVM.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A label key must be a decimal number: optional minus, digits, optional fraction.
DECIMAL_KEY = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
DECIMAL_KEY_SQL = r"^-?[0-9]+(\.[0-9]+)?$"


class LabelTableError(ValueError):
    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


class LabelRule:
    name = "custom"

    def label(self, prediction: Column) -> Column:
        raise NotImplementedError

    def is_mapped(self, prediction: Column) -> Column:
        """True where the rule has a label for the prediction."""
        return F.lit(True)


@dataclass(frozen=True)
class DictionaryLabels(LabelRule):
    """Label table with numeric keys, kept as (key, label) pairs in table order."""

    entries: tuple[tuple[float, str], ...]
    name = "dictionary"

    @classmethod
    def from_table(cls, table: Mapping[str, object]) -> DictionaryLabels:
        """Read keys as decimal numbers; refuse other keys and keys that are equal as numbers.

        The caller's mapping is left unchanged.
        """
        seen: dict[float, str] = {}
        entries = []
        for key, label in table.items():
            key_text = str(key)
            if not DECIMAL_KEY.match(key_text):
                raise LabelTableError("bad_label_key", f"label key {key_text!r} is not a decimal number")
            number = float(key_text)
            if number in seen:
                raise LabelTableError(
                    "label_collision", f"label keys {seen[number]!r} and {key_text!r} are equal as numbers"
                )
            seen[number] = key_text
            entries.append((number, str(label)))
        return cls(tuple(entries))

    def label(self, prediction: Column) -> Column:
        expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for key, label in self.entries:
            expr = expr.when(prediction == F.lit(key), F.lit(label))
        return expr.otherwise(F.lit(None).cast("string"))

    def is_mapped(self, prediction: Column) -> Column:
        if not self.entries:
            return F.lit(False)
        return prediction.isin([F.lit(key) for key, _ in self.entries])


class IdentityLabels(LabelRule):
    """The prediction written as text, as Spark casts a double (``2.0`` -> ``"2.0"``)."""

    name = "identity"

    def label(self, prediction: Column) -> Column:
        return prediction.cast("string")

    def __eq__(self, other: object) -> bool:
        return isinstance(other, IdentityLabels)

    def __hash__(self) -> int:
        return hash(self.name)


class CustomLabels(LabelRule):
    """A caller's rule: a ``Column -> Column`` function, or a plain Python function on one value."""

    name = "custom"

    def __init__(self, rule: Callable, python: bool = False):
        self._rule = rule
        self._python = python

    def label(self, prediction: Column) -> Column:
        if not self._python:
            return self._rule(prediction).cast("string")
        rule = self._rule

        @F.pandas_udf("string")
        def apply_rule(p: pd.Series) -> pd.Series:
            return p.map(lambda v: None if pd.isna(v) else rule(v)).astype(object)

        return apply_rule(prediction)


def rule_for_table(table: Mapping[str, object]) -> LabelRule:
    """The rule a sidecar's ``output_labels`` selects: identity when empty, dictionary otherwise."""
    if len(table) == 0:
        return IdentityLabels()
    return DictionaryLabels.from_table(table)


def whole_number_class(prefix: str = "class_") -> Callable[[Column], Column]:
    """A custom rule writing a prediction as ``<prefix><whole number>`` (2.0 -> class_2)."""

    def rule(prediction: Column) -> Column:
        return F.when(prediction.isNotNull(), F.concat(F.lit(prefix), F.format_string("%.0f", prediction)))

    return rule
