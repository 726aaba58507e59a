"""Text helpers for comma-separated list cells, free-text years and integer text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from easel.functions.names import name_key

# A whole number, optionally written with a trailing ".0" (as spreadsheets export it).
# \z, not $: in Java patterns $ also matches before a final line break.
WHOLE_NUMBER = r"^[0-9]+(\.0)?\z"
# The first run of four consecutive digits in a free-text date.
FOUR_DIGITS = r"[0-9]{4}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_text(c: Column | str) -> Column:
    """True when the text, without surrounding spaces, is a whole number (optionally '.0')."""
    return F.trim(_col(c)).rlike(WHOLE_NUMBER)


def whole_number(c: Column | str) -> Column:
    """Integer from whole-number text; blank, NULL, malformed or too large gives NULL. 0 stays 0."""
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^([0-9]+)", 1)
    return F.when(t.rlike(WHOLE_NUMBER), digits.try_cast("int"))


def first_year(c: Column | str) -> Column:
    """First run of four digits as an integer: 'c. 1590' -> 1590, '12345' -> 1234, 'n.d.' -> NULL."""
    return F.regexp_substr(_col(c), F.lit(FOUR_DIGITS)).try_cast("int")


def list_items(c: Column | str, trim: bool = False) -> Column:
    """Array of the comma-separated items of a cell; every comma splits, '' gives ['']."""
    items = F.split(_col(c), ",", -1)
    return F.transform(items, lambda x: F.trim(x)) if trim else items


def list_item(c: Column | str, n: int) -> Column:
    """The n-th item (1-based); past the end it repeats the last item."""
    return F.substring_index(F.substring_index(_col(c), ",", n), ",", -1)


def list_length(c: Column | str) -> Column:
    """Number of items: commas plus one; '' counts as one item, NULL stays NULL."""
    col = _col(c)
    return (F.length(col) - F.length(F.replace(col, F.lit(","), F.lit(""))) + 1).cast("int")


def list_position(item: Column | str, c: Column | str) -> Column:
    """1-based position of an item in a list by name key, 0 when absent; items are not trimmed."""
    return F.find_in_set(name_key(item), name_key(c))


def list_tail(c: Column | str) -> Column:
    """The list without its first item, trimmed; '' when there is one item only."""
    col = _col(c)
    pos = F.locate(",", col)
    return F.when(pos > 0, F.trim(F.substring(col, pos + 1, 1 << 30))).when(col.isNotNull(), F.lit(""))


def non_blank(c: Column | str) -> Column:
    """`c != ''`: false for '' and unknown (NULL) for NULL, so filters drop both."""
    return _col(c) != F.lit("")
