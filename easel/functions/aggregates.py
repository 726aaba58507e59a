"""Aggregate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from easel.functions.names import name_key


def concat_distinct_names(c: Column | str, sep: str = ", ") -> Column:
    """Distinct non-NULL names of a group, sorted by name key then binary, joined by `sep`.

    Names equal by key count once, keeping the binary-smallest spelling.  '' is
    a value, so ', France' can occur; a group without values gives NULL.  Uses
    collect_set, which Spark can combine partially before the shuffle, and keeps
    several such lists in one aggregation.  Keys are made after it, so that only names are shuffled,
    and only where there are names to compare.
    """
    names = F.collect_set(F.col(c) if isinstance(c, str) else c)
    entries = F.sort_array(F.transform(names, lambda v: F.struct(name_key(v).alias("k"), v.alias("v"))))

    def join_names(e: Column) -> Column:
        # After sorting, the first entry of each key is its binary-smallest spelling.
        firsts = F.filter(e, lambda x, i: (i == 0) | (x["k"] != F.get(e, i - 1)["k"]))
        return F.array_join(F.transform(firsts, lambda x: x["v"]), sep)

    # As an array's only item, the sorted entries are made once and not anew for each of them.
    return F.when(F.size(names) > 1, F.get(F.transform(F.array(entries), join_names), F.lit(0))).otherwise(F.get(names, F.lit(0)))
