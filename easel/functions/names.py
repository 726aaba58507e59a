"""Name keys: the warehouse compares names ignoring case and Latin accents.

Two spellings are the same name when their keys are equal.  The key is the
lower-cased text with accents removed from Latin letters; every other
character, spaces included, still counts.  Only the key is used for joins,
grouping and ordering; the stored text keeps its original spelling.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters that carry accents, and their bare letters.

    Built by rule from Unicode: every code point of the Latin-1 Supplement,
    Latin Extended-A/B and Latin Extended Additional blocks whose lower-case
    form decomposes (NFD) into one ASCII letter plus combining marks.
    """
    accented, bare = [], []
    blocks = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in blocks:
        low = chr(cp).lower()
        if len(low) != 1 or low in accented:
            continue
        parts = unicodedata.normalize("NFD", low)
        if (
            len(parts) > 1
            and parts[0].isascii()
            and parts[0].isalpha()
            and all(unicodedata.combining(c) for c in parts[1:])
        ):
            accented.append(low)
            bare.append(parts[0])
    return "".join(accented), "".join(bare)


ACCENTED, UNACCENTED = _accent_table()


def name_key(c: Column | str) -> Column:
    """The comparison key of a name: lower case, Latin accents removed.

    Text with as many bytes as characters is ASCII and has no accents, which
    saves most names the search for them.
    """
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(col)
    return F.when(F.octet_length(col) == F.length(col), low).otherwise(F.translate(low, ACCENTED, UNACCENTED))


def sort_names(df: DataFrame, spec: list) -> DataFrame:
    """Total order for output.  `spec` items: a column name sorted as a name (key, then
    binary, NULL first), or (column, "asc" | "desc") for a plain column.

    Name keys are computed once per row as columns before the sort; sorting on the
    expressions themselves would recompute them in every comparison.
    """
    keyed, order, helpers = df, [], []
    for item in spec:
        if isinstance(item, str):
            helper = f"_sort_key_{len(helpers)}"
            keyed = keyed.withColumn(helper, name_key(item))
            helpers.append(helper)
            order += [F.col(helper).asc_nulls_first(), F.col(item).asc_nulls_first()]
        else:
            col, direction = item
            order.append(F.col(col).desc() if direction == "desc" else F.col(col).asc())
    return keyed.orderBy(*order).drop(*helpers)
