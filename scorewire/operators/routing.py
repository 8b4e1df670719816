"""Route a multi-topic message table in one pass, each topic by its own package contract.

The reason expression parses each payload once: the decoded struct is bound to a lambda variable
(``transform(array(from_json(...)), d -> ...)``), so the several null tests read the same parse, and a
``CASE`` on ``topic`` evaluates only the branch of the row's topic.  A message whose topic has no
active package is rejected with reason ``no_package``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewire.functions.contract import Contract
from scorewire.functions.decode import CORRUPT_COL, CORRUPT_RECORD, EMPTY_PAYLOAD, NULL_FIELD, decode_payload, settled_payload

NO_PACKAGE = "no_package"


def classify_payload(d: Column, contract: Contract, value: Column, timestamp: Column) -> Column:
    """Reject reason of a decoded payload struct ``d`` (null when valid)."""
    complete = d.isNotNull() & timestamp.isNotNull() & value.isNotNull()
    for name in contract.field_names:
        complete = complete & d.getField(name).isNotNull()
    return (
        F.when(complete, F.lit(None).cast("string"))
        .when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY_PAYLOAD))
        .when(d.isNull() | d.getField(CORRUPT_COL).isNotNull(), F.lit(CORRUPT_RECORD))
        .otherwise(F.lit(NULL_FIELD))
    )


def with_parsed(contract: Contract, value: Column, build) -> Column:
    """``build(decoded_struct)`` evaluated on one parse of the payload (the struct is a lambda variable)."""
    parsed = F.transform(F.array(decode_payload(value, contract)), lambda d: settled_payload(d, contract, value))
    return F.element_at(F.transform(parsed, build), 1)


def reason_expr(contract: Contract, value: Column, timestamp: Column) -> Column:
    """Reject reason of one payload under a contract (null when valid), with a single parse."""
    return with_parsed(contract, value, lambda d: classify_payload(d, contract, value, timestamp))


def _bind(build, contract: Contract):
    # transform() reads the lambda's arity, so the contract is bound in a one-argument closure.
    def one(d: Column) -> Column:
        return build(d, contract)

    return one


def per_topic(contracts: Mapping[str, Contract], build, otherwise: Column, topic: Column | None = None) -> Column:
    """One value per message from its own topic's contract, in one pass over a multi-topic table.

    ``build(d, contract)`` turns the row's decoded struct into a value whose type must be the same for
    every topic; only the branch of the row's topic runs, and it parses the payload once.
    """
    topic = F.col("topic") if topic is None else topic
    value = F.col("value")
    expr = None
    for name, contract in contracts.items():
        branch = with_parsed(contract, value, _bind(build, contract))
        expr = F.when(topic == F.lit(name), branch) if expr is None else expr.when(topic == F.lit(name), branch)
    return otherwise if expr is None else expr.otherwise(otherwise)


def validity_and_id(contracts: Mapping[str, Contract]) -> Column:
    """``struct(reason, id)`` per message: its reject reason (null when valid) and its decoded id."""
    value, timestamp = F.col("value"), F.col("timestamp")

    def build(d: Column, contract: Contract) -> Column:
        return F.struct(classify_payload(d, contract, value, timestamp).alias("reason"), d.getField("id").alias("id"))

    missing = F.struct(F.lit(NO_PACKAGE).alias("reason"), F.lit(None).cast("int").alias("id"))
    return per_topic(contracts, build, missing)


def topic_reason(contracts: Mapping[str, Contract], topic: Column | None = None) -> Column:
    """Reject reason of a message given the contract of each topic."""
    value, timestamp = F.col("value"), F.col("timestamp")
    return per_topic(contracts, lambda d, c: classify_payload(d, c, value, timestamp), F.lit(NO_PACKAGE), topic)


def with_generated(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns through a generator.

    The generator is a plan barrier: a later filter on these columns cannot be pushed below it and
    copy the payload parse into the filter, so each payload is parsed exactly once.
    """
    return df.select("*", F.inline(F.array(struct)))


def with_reasons(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Add ``reason`` (null when valid) to every message row."""
    return with_generated(messages, F.struct(topic_reason(contracts).alias("reason")))


def null_fields_expr(contract: Contract, value: Column, timestamp: Column) -> Column:
    """Names of the contract fields (and ``timestamp``) that are null in a parsed payload, in order.

    Empty for a valid row and for a payload that is empty or not one JSON object; one parse per row.
    """

    def missing(d: Column) -> Column:
        names = [F.when(d.getField(n).isNull(), F.lit(n)) for n in contract.field_names]
        names.append(F.when(timestamp.isNull(), F.lit("timestamp")))
        parsed = d.isNotNull() & d.getField(CORRUPT_COL).isNull() & value.isNotNull() & (F.octet_length(value) > 0)
        return F.when(parsed, F.filter(F.array(*names), lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))

    return with_parsed(contract, value, missing)


def unknown_fields(messages: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """Per (topic, field): message rows whose payload object carries a top-level field the topic's
    contract does not declare (names compare exactly; a field repeated in one object counts once).

    Payloads that are not one JSON object are left out.  Counting is one aggregation with map-side
    combine, so a topic where every row carries the same stray field costs one row per task.
    """
    known = F.when(F.lit(False), F.array().cast("array<string>"))
    for topic, contract in contracts.items():
        known = known.when(F.col("topic") == F.lit(topic), F.array(*[F.lit(c) for c in contract.field_names]))
    known = known.otherwise(F.array(F.lit("id")))
    # Read as decoding reads it, so the same payloads count as objects.
    keys = F.array_distinct(F.map_keys(F.from_json(F.col("value").cast("string"), "map<string,string>")))
    rows = messages.select("topic", known.alias("known"), keys.alias("keys")).where(F.col("keys").isNotNull())
    fields = rows.select("topic", F.explode(F.array_except("keys", "known")).alias("field"))
    return fields.groupBy("topic", "field").agg(F.count("*").alias("messages"))
