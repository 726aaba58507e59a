"""CSV files: comma-separated, optionally quoted, one header line, bound by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Positions within a task occupy the lower bits of Spark's increasing ids.
ROW_BITS = 33


def read_csv(spark: SparkSession, path: str, fields: list[str]) -> DataFrame:
    """Text columns `fields`, bound by position whatever the header says, and `line_no`.

    `path` is one file or a folder of them, each with a header.  Fields may be
    quoted and may then hold commas, doubled quotes and line breaks; an empty
    field reads as ''.  `line_no` rises in the order of the files' names and of
    the records within a file.  A file is parsed by one task, so large inputs
    come as many files.
    """
    raw = (
        spark.read.schema(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
        .options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"')
        .csv(path)
    )

    def one_slash(path: Column) -> Column:  # file:/x and file:///x name the same file
        return F.regexp_replace(path, "^([^/:]+):/+", "$1:/")

    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    rows = raw.select(
        *[F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields],
        one_slash(F.col("_metadata.file_path")).alias("_file"),
        row.alias("_row"),
    )
    # One short row per file, from the listing that the reader already holds.
    files = spark.createDataFrame(list(enumerate(sorted(raw.inputFiles()))), "_rank long, _path string")
    files = files.select("_rank", one_slash(F.col("_path")).alias("_file"))
    numbered = rows.join(F.broadcast(files), "_file", "left")
    rank = F.coalesce("_rank", F.raise_error(F.concat(F.lit("not in the file listing: "), "_file")).cast("long"))
    return numbered.select((F.shiftleft(rank, ROW_BITS) + F.col("_row")).alias("line_no"), *fields)


def parse_fields(line: Column | str) -> Column:
    """Split a CSV line into its fields, outside double quotes only.

    A quote opens a quoted run that ends at the next quote (or the end of the
    line); commas inside it do not split.  A field wholly in quotes loses them
    and each doubled quote inside becomes one quote.  Runs in the JVM as one
    regular expression; possessive quantifiers keep long lines linear.
    """
    col = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(
        F.concat(F.lit(","), col), F.lit(r',((?:"[^"]*+(?:"|\z)|[^,"]++)*+)'), F.lit(1)
    )
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^"(?s:.*)"\z') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
