"""Column expressions: name keys, list handling, year and integer parsing, ordering."""

from easel.functions.names import ACCENTED, UNACCENTED, name_key
from easel.functions.text import (
    first_year,
    list_item,
    list_items,
    list_length,
    list_position,
    list_tail,
    non_blank,
    whole_number,
    whole_number_text,
)
from easel.functions.aggregates import concat_distinct_names

__all__ = [
    "ACCENTED",
    "UNACCENTED",
    "name_key",
    "first_year",
    "list_item",
    "list_items",
    "list_length",
    "list_position",
    "list_tail",
    "non_blank",
    "whole_number",
    "whole_number_text",
    "concat_distinct_names",
]
