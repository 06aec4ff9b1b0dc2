"""Column expressions shared by the operators."""

from streamkeep.functions.binary import int32_bytes, int32_from_bytes, utf8_bytes
from streamkeep.functions.json import corrupt_or_not_object, parse_record
from streamkeep.functions.text import (
    CONTROL_AND_SPACE,
    bad_int32_text,
    int32_text,
    is_blank_payload,
    split_spaces,
    trim_controls,
    utf8_text,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "bad_int32_text",
    "corrupt_or_not_object",
    "int32_bytes",
    "int32_from_bytes",
    "int32_text",
    "is_blank_payload",
    "parse_record",
    "split_spaces",
    "trim_controls",
    "utf8_bytes",
    "utf8_text",
]
