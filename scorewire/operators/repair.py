"""Repair payloads whose fields came under other names, keeping the types of their values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from scorewire.functions.columns import q
from scorewire.functions.contract import Contract

_PLAIN, _TYPED = "__plain", "__typed"


def _parsed(value: Column, names: Sequence[str], types: Sequence) -> Column:
    """The payload's fields by place, as Spark can't tell names apart that differ in case only."""
    schema = StructType([StructField(name, kind) for name, kind in zip(names, types)])
    places = StructType([StructField(f"f{at}", kind) for at, kind in enumerate(types)])
    return F.from_json(value.cast("string"), schema, {"mode": "PERMISSIVE"}).cast(places)


def repair_fields(rejects: DataFrame, contract: Contract, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Fill contract fields that are missing or null from the first of their aliases that isn't.

    ``rejects`` has the payload ``value``; columns named like a contract field are replaced.  A field that is
    there with a value its type refuses stays null, as does one whose alias has such a value.  Names match
    exactly, and a payload that isn't one JSON object has only nulls.
    """
    names, types, places = [], [], {}
    for field in contract.schema().fields:
        places[field.name] = []
        for name in (field.name, *aliases.get(field.name, ())):
            places[field.name].append(f"f{len(names)}")
            names.append(name)
            types.append(field.dataType)
    value = q("value")
    # Any JSON value can be read as text, so the plain fields say what is there.
    both = F.struct(_parsed(value, names, [StringType()] * len(names)).alias(_PLAIN), _parsed(value, names, types).alias(_TYPED))
    rows = rejects.drop(*contract.field_names).select("*", F.inline(F.array(both)))

    def first_present(own: Sequence[str]) -> Column:
        found = F.when(F.lit(False), F.col(f"{_TYPED}.{own[0]}"))
        for place in own:
            found = found.when(F.col(f"{_PLAIN}.{place}").isNotNull(), F.col(f"{_TYPED}.{place}"))
        return found

    return rows.select("*", *(first_present(own).alias(name) for name, own in places.items())).drop(_PLAIN, _TYPED)
