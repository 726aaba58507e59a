"""Deletes runs of lines that stand earlier in the corpus already."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.expressions import let
from easel.llm.tables import grows, read_table, saved

# Characters from which on a repeated run is worth deleting: about 35 words, so
# that headings, licence lines and other short lines stay wherever they recur.
LEAST_CHARS = 200
# Stands for a document without an id.
NO_ID = -(1 << 63)


def _keys() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("version")]


def named_lines(docs: DataFrame, levels: int) -> DataFrame:
    """The lines that hold text, each with names of the runs of 1, 2, 4, ... lines that it begins.

    Prefix doubling: the name of a run is made of the names of its two halves,
    so runs are equal where their names are. A name is null where the document
    ends within the run.
    """
    line = F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(x).alias("name"), F.char_length(x).alias("chars"), x.rlike("\\S").alias("full")))
    lines = docs.select(*_keys(), F.posexplode(line).alias("line", "x")).where("x.full").select("doc", "version", "line", "x.chars", F.col("x.name").alias("name0"))
    # Rows that repeat a whole document count once.
    lines = lines.repartition("doc", "version").dropDuplicates(["doc", "version", "line"])
    order = Window.partitionBy("doc", "version").orderBy("line")
    lines = lines.withColumn("at", F.row_number().over(order)).withColumn("end", F.sum("chars").over(order))
    for level in range(levels):
        after = F.lead(f"name{level}", 1 << level).over(order)
        lines = lines.withColumn(f"name{level + 1}", F.when(after.isNotNull(), F.xxhash64(f"name{level}", after)))
    names = F.array(*[f"name{level}" for level in range(levels + 1)]).alias("names")
    return lines.select("doc", "version", "line", "at", (F.col("end") - F.col("chars")).alias("start"), "end", names)


def threshold_runs(lines: DataFrame, least_chars: int) -> DataFrame:
    """Named runs (doc, version, first, last, name) that just reach the threshold.

    From each line on, and back from each line, the fewest lines that have
    least_chars together. Suffixes that agree on such a run are one interval of
    the suffix array with a common prefix of that length; every longer repeated
    run consists of them.
    """
    own = Window.partitionBy("doc", "version")
    ahead = own.orderBy("start").rangeBetween(0, least_chars - 1)
    back = own.orderBy("end").rangeBetween(1 - least_chars, 0)
    ends = lines.withColumn("all", F.max("end").over(own))
    forward = F.struct(F.col("at").alias("from"), F.count("*").over(ahead).alias("size"), F.col("line").alias("first"), F.max("line").over(ahead).alias("last"))
    backward = F.struct(
        (F.col("at") - F.count("*").over(back) + 1).alias("from"), F.count("*").over(back).alias("size"), F.min("line").over(back).alias("first"), F.col("line").alias("last")
    )
    ends = ends.select("doc", "version", F.when(F.expr("all - start") >= least_chars, forward).alias("f"), F.when(F.col("end") >= least_chars, backward).alias("b"))
    runs = ends.select("doc", "version", F.explode(F.array_distinct(F.array_compact(F.array("f", "b")))).alias("run")).select("doc", "version", "run.*").distinct()
    # Two runs of 2^level lines, one from the front and one up to the end, cover a run of any size.
    level = F.floor(F.log2("size")).cast("int")
    runs = runs.withColumn("level", level).withColumn("second", (F.col("from") + F.col("size") - F.expr("shiftleft(1, level)")).cast("int"))
    fronts = lines.select("doc", "version", F.col("at").alias("from"), F.col("names").alias("front"))
    backs = lines.select("doc", "version", F.col("at").alias("second"), F.col("names").alias("back"))
    name = F.xxhash64("size", F.get("front", F.col("level")), F.get("back", F.col("level")))
    return runs.join(fronts, ["doc", "version", "from"]).join(backs, ["doc", "version", "second"]).select("doc", "version", "first", "last", name.alias("name"))


def repeated_ranges(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Per document the disjoint ranges of line numbers to delete: (doc, version, ranges)."""
    runs = saved(threshold_runs(saved(named_lines(docs, (least_chars - 1).bit_length()), "lines"), least_chars), "runs")
    copies = runs.groupBy("name").agg(F.min(F.struct("doc", "version", "first", "last")).alias("source"), F.count("*").alias("copies"))
    # Stored, so that the join gets both sides straight from a shuffle and can split a frequent run.
    sources = saved(copies.where("copies > 1").drop("copies"), "sources")
    # A run that overlaps its own first copy, as in a list of equal lines, is none.
    later = F.expr("doc != source.doc OR version != source.version OR first > source.last")
    marked = runs.join(sources, "name").where(later).select("doc", "version", "first", "last").distinct()
    order = Window.partitionBy("doc", "version").orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    islands = marked.withColumn("new", F.when(F.col("first") <= reach + 1, 0).otherwise(1)).withColumn("island", F.sum("new").over(order))
    ranges = islands.groupBy("doc", "version", "island").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("doc", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def delete_repeated_lines(docs: DataFrame, least_chars: int = LEAST_CHARS) -> DataFrame:
    """docs with later copies of repeated line runs cut from text, and n_removed_lines.

    A run counts from least_chars characters on. Its first copy, by doc_id and
    line, stays; documents without an id come first. A document wholly made of
    later copies keeps an empty text; a null text stays null. Rows equal in
    doc_id and text count as one document and all stay.
    """
    ranges = saved(repeated_ranges(docs, least_chars), "ranges")
    keys = _keys()
    named = ranges.select(F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("ranges").alias("_ranges"))
    joined = docs.join(grows(named), (keys[0] == F.col("_doc")) & (keys[1] == F.col("_version")), "left")

    def rest(lines: Column) -> Column:
        end = F.array(F.struct(F.size(lines).alias("first"), F.size(lines).alias("last")))

        def between(cuts: Column) -> Column:
            def kept(cut: Column, i: Column) -> Column:
                start = F.coalesce(F.get(cuts, i - 1)["last"] + 1, F.lit(0))
                return F.slice(lines, start + 1, cut["first"] - start)

            return F.flatten(F.transform(cuts, kept))

        return F.array_join(let(F.concat("_ranges", end), between), "\n")

    removed = F.aggregate("_ranges", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest))
    return joined.withColumn("text", text).withColumn("n_removed_lines", F.coalesce(removed, F.lit(0))).drop("_doc", "_version", "_ranges")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that earlier ones hold."""
    return delete_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
