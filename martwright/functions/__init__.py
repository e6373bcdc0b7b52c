"""Column expression helpers that use only Spark built-ins to benefit from code generation."""

from martwright.functions.keys import surrogate_key, version_id
from martwright.functions.money import total
from martwright.functions.names import as_list, quoted, struct_of, text_literal
from martwright.functions.text import lower_case, parse_flag, parse_text, zero_pad
from martwright.functions.times import epoch_micros, instant, micros_between

__all__ = [
    "as_list",
    "epoch_micros",
    "instant",
    "lower_case",
    "micros_between",
    "parse_flag",
    "parse_text",
    "quoted",
    "struct_of",
    "surrogate_key",
    "text_literal",
    "total",
    "version_id",
    "zero_pad",
]
