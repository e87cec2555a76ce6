"""Column expressions: attribute parsing, name-based session ids and event order."""

from clickcredit.functions.attributes import (
    attribute,
    parse_attributes_direct,
    parse_attributes_swapped,
    swap_quotes,
)
from clickcredit.functions.ordering import EVENT_ORDER, event_type_rank, time_floor
from clickcredit.functions.uuids import name_uuid3

__all__ = [
    "EVENT_ORDER",
    "attribute",
    "event_type_rank",
    "name_uuid3",
    "parse_attributes_direct",
    "parse_attributes_swapped",
    "swap_quotes",
    "time_floor",
]
