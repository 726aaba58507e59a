"""Data marts over the wide fact table.

Each mart is a lazy DataFrame that can be registered as a named view.  The
count marts aggregate with partial (map-side) counts, so a prolific artist
or a frequent pair never concentrates its rows in one task; ordered marts
sort once at the output, names by key then binary value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from easel.functions.aggregates import concat_distinct_names
from easel.functions.names import name_key, sort_names
from easel.operators.relational import count_by, count_entities, differ, page, require
from easel.operators.storage import Warehouse, define_view

# View names of the seven marts.
VIEWS = {
    "grouped_paintings": "GroupedPaintData",
    "styles_per_institution": "StylesPerInstitution",
    "styles_per_movement": "StylesPerMovement",
    "movements_per_style": "MovementsPerStyle",
    "movement_style_pairs": "MovementStylePairs",
    "paintings_per_artist": "PaintingsPerArtist",
    "paintings_per_movement": "PaintingsPerMovement",
}
PAINTING_LEVEL = [
    "Artist", "Gender", "BirthYear", "Nationality", "Citizenship", "Movement",
    "EarliestYearOfMovement", "MovementOrigin",
]


def grouped_paintings(facts: DataFrame, carry: list[str] = ()) -> DataFrame:
    """One row per painting with its institutions, locations, styles and origins as sorted text.

    The fact rows are dealt by painting before they are grouped: rows of one painting follow each
    other and differ little, so they pack better than its half-made lists, which would also spill.
    """
    return facts.repartition("PaintingID").groupBy("PaintingID", *carry).agg(
        F.any_value(F.struct(*PAINTING_LEVEL, "TagsOfPainting")).alias("_painting"),
        concat_distinct_names("Institution").alias("Institutions"),
        concat_distinct_names("InstitutionLocation").alias("InstitutionLocations"),
        concat_distinct_names("Style").alias("Styles"),
        concat_distinct_names("StyleOrigin").alias("StyleOrigins"),
    ).select(
        "PaintingID", *carry, *[F.col("_painting")[c].alias(c) for c in PAINTING_LEVEL],
        "Institutions", "InstitutionLocations", "Styles", "StyleOrigins", F.col("_painting")["TagsOfPainting"].alias("TagsOfPainting"),
    )


def styles_per_institution(facts: DataFrame) -> DataFrame:
    """Fact rows per (Institution, Style); institutions ascending, most common styles first."""
    counts = count_by(facts.where(require(["Institution", "Style"])), ["Institution", "Style"], "Count")
    return sort_names(counts, ["Institution", ("Count", "desc"), "Style"])


def movement_style_counts(facts: DataFrame, distinct_paintings: bool = False) -> DataFrame:
    """Fact rows (or distinct paintings) per (Movement, Style) whose names differ by key.

    Fact rows count a painting once per institution of its artist; pass
    `distinct_paintings` to count each painting once.
    """
    pairs = facts.where(require(["Movement", "Style"]) & differ("Movement", "Style"))
    if distinct_paintings:
        return count_entities(pairs, "PaintingID", ["Movement", "Style"], "Paintings")
    return count_by(pairs, ["Movement", "Style"], "Amount")


def styles_per_movement(facts: DataFrame) -> DataFrame:
    return sort_names(movement_style_counts(facts), ["Movement", ("Amount", "desc"), "Style"])


def movements_per_style(facts: DataFrame) -> DataFrame:
    return sort_names(movement_style_counts(facts), ["Style", ("Amount", "desc"), "Movement"])


def movement_style_pairs(facts: DataFrame) -> DataFrame:
    pairs = movement_style_counts(facts).select("Style", "Movement", "Amount")
    return sort_names(pairs, [("Amount", "desc"), "Style", "Movement"])


def styles_per_movement_distinct_paintings(facts: DataFrame) -> DataFrame:
    return sort_names(movement_style_counts(facts, distinct_paintings=True), ["Movement", ("Paintings", "desc"), "Style"])


def paintings_per_artist(facts: DataFrame) -> DataFrame:
    """Paintings per known artist, each painting once; most paintings first."""
    counts = count_entities(facts.where(F.col("Artist").isNotNull()), "PaintingID", ["Artist"])
    return sort_names(counts, [("Amount", "desc"), "Artist"])


def paintings_per_movement(facts: DataFrame) -> DataFrame:
    """Paintings per movement of their artist, each painting once; fewest first."""
    counts = count_entities(facts.where(F.col("Movement").isNotNull()), "PaintingID", ["Movement"])
    return sort_names(counts, [("Amount", "asc"), "Movement"])


MART_BUILDERS = {
    "grouped_paintings": grouped_paintings,
    "styles_per_institution": styles_per_institution,
    "styles_per_movement": styles_per_movement,
    "movements_per_style": movements_per_style,
    "movement_style_pairs": movement_style_pairs,
    "paintings_per_artist": paintings_per_artist,
    "paintings_per_movement": paintings_per_movement,
}


# ---- stored marts -------------------------------------------------------------
#
# Each batch stores what it adds to the marts: the counts of its own fact rows and its
# paintings with their lists.  A painting's fact rows all belong to one batch, so the counts of
# all batches sum to a full recount, whatever the sequence of batches.

# The count marts with the columns that name a row and the column that counts.
COUNT_MARTS = {
    "styles_per_institution": (["Institution", "Style"], "Count"),
    "styles_per_movement": (["Movement", "Style"], "Amount"),
    "movements_per_style": (["Movement", "Style"], "Amount"),
    "movement_style_pairs": (["Movement", "Style"], "Amount"),
    "paintings_per_artist": (["Artist"], "Amount"),
    "paintings_per_movement": (["Movement"], "Amount"),
}


def keeps_marts(commits: list) -> bool:
    """Whether the warehouse with these commits has stored marts, which every batch then adds to."""
    return any((c.added or {}).get("MartCounts") is not None for c in commits)


def write_marts(wh: Warehouse, batches: list[int], facts: DataFrame | None = None) -> None:
    """Store what the fact rows of `batches` (or `facts`, with a batch column) add to the marts, in the same batches."""
    facts = wh.read("PaintData", batches=batches) if facts is None else facts
    wh.write("GroupedPaintings", grouped_paintings(facts, ["batch"]))
    paintings = wh.read("GroupedPaintings", batches=batches)  # a row each, so that nothing need be made distinct

    def counts(rows: DataFrame, names: list[str], marts: list[str]) -> DataFrame:
        """Rows per batch and names, once for each of the marts that show them."""
        style = F.col(names[1]) if len(names) > 1 else F.lit(None).cast("string")
        counted = count_by(rows, ["batch", *names], "amount")
        return counted.select("batch", F.explode(F.array(*[F.lit(m) for m in marts])).alias("mart"), F.col(names[0]).alias("name"), style.alias("style"), "amount")

    pairs = facts.where(require(["Movement", "Style"]) & differ("Movement", "Style"))
    parts = [
        counts(facts.where(require(["Institution", "Style"])), ["Institution", "Style"], ["styles_per_institution"]),
        counts(pairs, ["Movement", "Style"], ["styles_per_movement", "movements_per_style", "movement_style_pairs"]),
        counts(paintings.where(F.col("Artist").isNotNull()), ["Artist"], ["paintings_per_artist"]),
        counts(paintings.where(F.col("Movement").isNotNull()), ["Movement"], ["paintings_per_movement"]),
    ]
    wh.write("MartCounts", parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]))


def store_marts(wh: Warehouse) -> None:
    """Begin to keep stored marts, with all fact rows committed by now."""
    commits = wh.commits()
    if not keeps_marts(commits):
        b = wh.next_batch()
        write_marts(wh, [b], wh.read("PaintData", commits=commits).withColumn("batch", F.lit(b)))
        wh.commit_all([{"batch": b, "writer": "marts", "source": b}], seen=len(commits))


def stored_mart(wh: Warehouse, name: str) -> DataFrame:
    """A mart as stored: the rows and columns that its function of the same name gives over all fact rows."""
    if name == "grouped_paintings":
        return wh.read("GroupedPaintings").drop("batch")
    columns, count = COUNT_MARTS[name]
    rows = wh.read("MartCounts").where(F.col("mart") == name).groupBy("name", "style").agg(F.sum("amount").alias(count))
    order = {"movement_style_pairs": ["Style", "Movement", count], "movements_per_style": ["Movement", "Style", count]}
    return rows.withColumnsRenamed(dict(zip(["name", "style"], columns))).select(*order.get(name, [*columns, count]))


def mart_changes(wh: Warehouse) -> DataFrame:
    """(batch, mart, name, style, amount_before, amount_after): what each batch changed in the count marts.

    batch is the warehouse's own number; a row stands for one name of one mart.
    """
    before = Window.partitionBy("mart", "name", "style").orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    rows = wh.read("MartCounts").withColumn("amount_before", F.coalesce(F.sum("amount").over(before), F.lit(0)))
    return rows.select("batch", "mart", "name", "style", "amount_before", (F.col("amount_before") + F.col("amount")).alias("amount_after"))


def define_marts(facts: DataFrame) -> dict[str, DataFrame]:
    """Define (or refresh) all seven marts as named views over `facts`."""
    return {VIEWS[name]: define_view(build(facts), VIEWS[name]) for name, build in MART_BUILDERS.items()}


def refresh_marts(wh: Warehouse) -> dict[str, DataFrame]:
    """Define all seven marts anew over the fact rows committed by now."""
    return define_marts(wh.read("PaintData").drop("seq", "batch"))


def mart_sizes(views: dict[str, DataFrame]) -> DataFrame:
    """One row per mart view with its current row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows") for v, df in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def styles_per_institution_page(facts: DataFrame, offset: int = 35, n: int = 20) -> DataFrame:
    """Rows offset+1 .. offset+n of the styles-per-institution order, with `pos`."""
    counts = count_by(facts.where(require(["Institution", "Style"])), ["Institution", "Style"], "Count")
    keyed = counts.withColumns({"_ki": name_key("Institution"), "_ks": name_key("Style")})
    order = [F.col("_ki"), F.col("Institution"), F.col("Count").desc(), F.col("_ks"), F.col("Style")]
    return page(keyed, order, offset, n).select("pos", "Institution", "Style", "Count")


def multi_style_paintings(grouped: DataFrame) -> DataFrame:
    """Collapsed paintings linked to two or more styles."""
    return grouped.where(F.col("Styles").contains(",")).select("PaintingID", "Artist", "Styles", "StyleOrigins")


def paint_data_preview(facts: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` fact rows by painting, institution and style, numbered from 1."""
    keyed = facts.withColumns({"_ki": name_key("Institution"), "_ks": name_key("Style")})
    order = [
        F.col("PaintingID").asc(), F.col("_ki").asc_nulls_first(), F.col("Institution").asc_nulls_first(),
        F.col("_ks").asc_nulls_first(), F.col("Style").asc_nulls_first(),
    ]
    top = keyed.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), *facts.columns)


def approx_paintings_per_style(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct paintings per style, estimated with HyperLogLog++ (relative s.d. `rsd`)."""
    return facts.where(F.col("Style").isNotNull()).groupBy("Style").agg(
        F.approx_count_distinct("PaintingID", rsd).cast("double").alias("paintings_estimate")
    )


def approx_artists_per_institution(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct artists per institution, estimated with HyperLogLog++ (relative s.d. `rsd`)."""
    return facts.where(require(["Institution", "Artist"])).groupBy("Institution").agg(
        F.approx_count_distinct("Artist", rsd).cast("double").alias("artists_estimate")
    )
