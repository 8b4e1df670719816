"""Decode JSON payloads by a contract and tell valid rows from rejects.

Decoding uses Spark's ``from_json`` in PERMISSIVE mode, so bad input gives nulls rather than errors:

* the payload is read as UTF-8 text (invalid bytes become U+FFFD); single-quoted JSON is accepted;
  field names match exactly; unknown fields are ignored; a repeated field keeps its last value, or is null
  if its type refuses that; text after the object is ignored;
* a field whose value its type refuses (``"12"`` or ``12.0`` for an INTEGER, ``"1.5"`` for a DOUBLE,
  an id beyond 32 bits) is null while the other fields keep their values;
* a null, empty, or non-object payload (truncated text, ``{oops}``, an array, ``42``) nulls every field.

A row is valid when ``id``, every feature, the envelope ``timestamp`` and the raw ``value`` are all
non-null.  Empty strings, NaN and repeated ids are valid.  An invalid row carries the first reason that
applies: ``empty_payload``, ``corrupt_record``, ``null_field``.

The decoded struct is flattened with ``inline``.  The generator is a plan barrier, so later
filters on several fields reuse one parse instead of re-parsing the payload once per field.

Building these expressions takes longer than decoding a small micro-batch, so they are built once per contract.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType, StructField, StructType, VariantType

from scorewire.functions.columns import q
from scorewire.functions.contract import Contract

# Hidden columns added by decode_messages; both are dropped by the split helpers.
CORRUPT_COL = "__scorewire_corrupt"
PARSED_COL = "__scorewire_parsed"

# Strings that a DOUBLE field takes.
DOUBLE_WORDS = ("NaN", "Infinity", "+Infinity", "+INF", "-Infinity", "-INF")

EMPTY_PAYLOAD = "empty_payload"
CORRUPT_RECORD = "corrupt_record"
NULL_FIELD = "null_field"
UNMAPPED_PREDICTION = "unmapped_prediction"
BATCH_FAILED = "batch_failed"

# Reject reasons in the order they are tested.
REASONS = (EMPTY_PAYLOAD, CORRUPT_RECORD, NULL_FIELD, UNMAPPED_PREDICTION, BATCH_FAILED)


def payload_schema(contract: Contract) -> StructType:
    """The contract's schema plus the column that Spark fills with a payload it could not fully decode."""
    return StructType([*contract.schema().fields, StructField(CORRUPT_COL, StringType(), True)])


def decode_payload(value: Column, contract: Contract) -> Column:
    """A struct of the contract's fields decoded from a binary or string payload column."""
    return F.from_json(
        value.cast("string"),
        payload_schema(contract),
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COL},
    )


def _last_value_fits(name: str, kind: DataType, found: Column, value: Column) -> Column:
    """Whether the last value of a field has its type, given the value ``found`` by the contract."""
    last = F.from_json(value.cast("string"), StructType([StructField(name, VariantType())]), {"mode": "PERMISSIVE"}).getField(name)
    shape = F.schema_of_variant(last)
    if isinstance(kind, IntegerType):
        return (shape == "BIGINT") & (F.try_variant_get(last, "$", "bigint") == found)
    text = F.try_variant_get(last, "$", "string")
    return shape.isin("BIGINT", "DOUBLE") | shape.startswith("DECIMAL") | ((shape == "STRING") & text.isin(*DOUBLE_WORDS))


def settled_field(parsed: Column, name: str, kind: DataType, value: Column) -> Column:
    """A field of a decoded struct, null if its last value was refused.

    ``from_json`` keeps the value before it then.  It marks such payloads, so only these are read again.
    """
    found = parsed.getField(name)
    if isinstance(kind, StringType):
        return found
    doubtful = parsed.getField(CORRUPT_COL).isNotNull() & found.isNotNull()
    return F.when(~F.coalesce(doubtful, F.lit(False)), found).when(_last_value_fits(name, kind, found, value), found)


def settled_payload(parsed: Column, contract: Contract, value: Column) -> Column:
    """The decoded struct with every field as :func:`settled_field` gives it."""
    fields = [settled_field(parsed, f.name, f.dataType, value).alias(f.name) for f in contract.schema().fields]
    return F.when(parsed.isNotNull(), F.struct(*fields, parsed.getField(CORRUPT_COL).alias(CORRUPT_COL)))


def decode_messages(
    df: DataFrame,
    contract: Contract,
    keep: Sequence[str] | None = None,
    value_col: str = "value",
) -> DataFrame:
    """Flatten each payload into ``id`` and the features beside the ``keep`` columns.

    Adds two hidden columns used by :func:`with_route`: whether the payload parsed at all, and the
    corrupt-record text.  ``keep`` defaults to every input column.
    """
    keep = list(df.columns if keep is None else keep)
    clash = sorted(set(keep) & set(contract.field_names))
    if clash:
        raise ValueError(f"envelope columns {clash} collide with decoded fields; rename them before decoding")
    payload, decoded = _payload_columns(contract, value_col)
    kept = [q(c) for c in keep]
    return df.select(*kept, payload).select(*kept, *decoded)


@lru_cache(maxsize=256)
def _payload_columns(contract: Contract, value_col: str) -> tuple[Column, tuple[Column, ...]]:
    """The generator that decodes a payload, and the columns that its struct is flattened into."""
    parsed = F.array(decode_payload(q(value_col), contract))
    settled = F.transform(parsed, lambda d: F.struct(settled_payload(d, contract, q(value_col)).alias(PARSED_COL)))
    decoded = [F.col(f"{PARSED_COL}.`{name}`").alias(name) for name in contract.field_names]
    decoded += [F.col(PARSED_COL).isNotNull().alias(PARSED_COL), F.col(f"{PARSED_COL}.{CORRUPT_COL}").alias(CORRUPT_COL)]
    return F.inline(settled), tuple(decoded)


def envelope_column(name: str, contract: Contract) -> str:
    """What the message column ``name`` is called beside the decoded fields.

    A feature keeps its name; a message column (or ``reason``) of the same name is called ``message_<name>``.
    """
    taken = {field.lower() for field in contract.field_names}
    while name.lower() in taken:
        name = f"message_{name}"
    return name


def is_complete(names: Sequence[str]) -> Column:
    """True when every named column is non-null (NaN counts as a value)."""
    return reduce(lambda a, b: a & b, [q(n).isNotNull() for n in names])


@lru_cache(maxsize=256)
def reject_reason(contract: Contract, value_col: str = "value", ts_col: str = "timestamp") -> Column:
    """The first reason that applies to a decoded row, or null when the row is valid."""
    value = q(value_col)
    required = [*contract.field_names, ts_col, value_col]
    return (
        F.when(is_complete(required), F.lit(None).cast("string"))
        .when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY_PAYLOAD))
        .when(~F.col(PARSED_COL) | F.col(CORRUPT_COL).isNotNull(), F.lit(CORRUPT_RECORD))
        .otherwise(F.lit(NULL_FIELD))
    )


def with_route(
    decoded: DataFrame, contract: Contract, value_col: str = "value", ts_col: str = "timestamp"
) -> DataFrame:
    """Add ``reason`` (null when valid; see :func:`envelope_column`) and drop the hidden decode columns."""
    return decoded.withColumn(envelope_column("reason", contract), reject_reason(contract, value_col, ts_col)).drop(
        PARSED_COL, CORRUPT_COL
    )


def route_label(reason: Column) -> Column:
    """``prediction`` for a valid row, ``reject`` otherwise."""
    return F.when(reason.isNull(), F.lit("prediction")).otherwise(F.lit("reject"))
