"""Column expressions: contract decoding, reject reasons, label rules and JSON encoding."""

from scorewire.functions.contract import RESERVED_NAMES, TYPE_NAMES, Contract, ContractError
from scorewire.functions.decode import (
    BATCH_FAILED,
    CORRUPT_RECORD,
    EMPTY_PAYLOAD,
    NULL_FIELD,
    UNMAPPED_PREDICTION,
    decode_messages,
    decode_payload,
    reject_reason,
    route_label,
    with_route,
)
from scorewire.functions.labels import (
    CustomLabels,
    DictionaryLabels,
    IdentityLabels,
    LabelRule,
    LabelTableError,
    rule_for_table,
    whole_number_class,
)

__all__ = [
    "BATCH_FAILED",
    "CORRUPT_RECORD",
    "EMPTY_PAYLOAD",
    "NULL_FIELD",
    "RESERVED_NAMES",
    "TYPE_NAMES",
    "UNMAPPED_PREDICTION",
    "Contract",
    "ContractError",
    "CustomLabels",
    "DictionaryLabels",
    "IdentityLabels",
    "LabelRule",
    "LabelTableError",
    "decode_messages",
    "decode_payload",
    "reject_reason",
    "route_label",
    "rule_for_table",
    "whole_number_class",
    "with_route",
]
