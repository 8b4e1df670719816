"""Message contracts: the typed fields a package's model reads from each JSON payload.

A contract is ``id INT`` followed by the package's declared features, in declaration order.  Feature
types are named in the sidecar with exactly ``STRING``, ``INTEGER`` or ``DOUBLE``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructField, StructType

# Sidecar type names and the Spark type each one decodes to.
TYPE_NAMES: dict[str, DataType] = {
    "STRING": StringType(),
    "INTEGER": IntegerType(),
    "DOUBLE": DoubleType(),
}

# Column names that the scoring output already uses; a feature may not take one (compared ignoring case).
RESERVED_NAMES = ("id", "value", "timestamp", "prediction", "prediction_label")


class ContractError(ValueError):
    """A sidecar declares a contract that cannot be decoded safely."""

    def __init__(self, reason: str, detail: str):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


@dataclass(frozen=True)
class Contract:
    """The ordered features of a message payload; ``id`` is implicit and always first."""

    features: tuple[tuple[str, str], ...]

    @classmethod
    def from_pairs(cls, pairs: Iterable[tuple[str, str]]) -> Contract:
        """Build from (feature name, sidecar type name) pairs, refusing unknown types and reserved names."""
        checked = []
        for name, type_name in pairs:
            if type_name not in TYPE_NAMES:
                raise ContractError("bad_type", f"feature {name!r} has type {type_name!r}")
            if name.lower() in RESERVED_NAMES:
                raise ContractError("reserved_name", f"feature {name!r} collides with an output column")
            checked.append((name, type_name))
        return cls(tuple(checked))

    @classmethod
    def from_mapping(cls, input_schema: Mapping[str, str]) -> Contract:
        return cls.from_pairs(input_schema.items())

    @property
    def feature_names(self) -> list[str]:
        return [name for name, _ in self.features]

    @property
    def field_names(self) -> list[str]:
        return ["id", *self.feature_names]

    def double_features(self) -> list[str]:
        return [name for name, type_name in self.features if type_name == "DOUBLE"]

    def schema(self) -> StructType:
        """The decoded message schema: ``id`` int, then each feature with its Spark type; all nullable."""
        fields = [StructField("id", IntegerType(), True)]
        fields += [StructField(name, TYPE_NAMES[type_name], True) for name, type_name in self.features]
        return StructType(fields)
