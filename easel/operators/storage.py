"""The warehouse namespace: Parquet tables under one root, written per batch.

Every table is partitioned by `batch`: the bulk build writes batch -1 and
each attempt of any later writer a number that no other attempt has.  A batch
becomes visible only after its row is appended to the `_commits` table, so
readers never see a half-written batch, and what a crashed attempt left behind
stays unseen.  The row names the writer and its source batch, so a replay of a
committed source batch is known as one.  It also records the highest ids, so new
ids continue after the stored maximum without scanning the tables, and how many
rows each table gained: together the rows are the log of the warehouse.

Rows are never changed in place.  A commit can replace earlier batches of some
tables by the rows it brings: readers see the tables before or after it, never a
mixture.  A branch is a warehouse that starts from the committed rows of another
without copying them.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BULK = -1

# Warehouse tables and their stored columns (a `batch` partition column is added).
SCHEMAS: dict[str, str] = {
    "Artists": (
        "artistId BIGINT, artistName STRING, nationality STRING, citizenship STRING, gender STRING, "
        "styles STRING, movement STRING, movementsAlt STRING, birthPlace STRING, deathPlace STRING, "
        "birthYear INT, deathYear INT, firstYear INT, lastYear INT, picturesCount INT, "
        "locations STRING, locationsWithYears STRING, stylesExtended STRING, stylesCount STRING, "
        "stylesYears STRING, occupations STRING, paintingsExhibitedAt STRING, "
        "paintingsExhibitedAtCount STRING, paintingSchool STRING, influencedBy STRING, "
        "influencedOn STRING, pupils STRING, teachers STRING, friendsAndCoworkers STRING, "
        "contemporary STRING, artMovement STRING, occupationType STRING, movementId BIGINT, "
        "seq BIGINT, from_painting BOOLEAN, source_file STRING, source_line BIGINT"
    ),
    "Paintings": (
        "paintingId BIGINT, artistName STRING, style STRING, genre STRING, movement STRING, "
        "tags STRING, nationality STRING, paintingSchool STRING, dateYear STRING, "
        "influencedBy STRING, influencedOn STRING, pupils STRING, locations STRING, "
        "teachers STRING, friendsAndCoworkers STRING, artist_artistId BIGINT, seq BIGINT"
    ),
    "Movements": (
        "movementId BIGINT, movementName STRING, periodStart INT, periodEnd INT, "
        "majorLocation STRING, seq BIGINT"
    ),
    "Styles": (
        "styleId BIGINT, styleName STRING, firstDate INT, lastDate INT, majorLocation STRING, seq BIGINT"
    ),
    "Institutions": "institutionId BIGINT, institutionName STRING, institutionLocation STRING, seq BIGINT",
    "PaintingStyles": "paintingId BIGINT, styleId BIGINT",
    "ArtistInstitutions": "artistId BIGINT, institutionId BIGINT",
    "PaintData": (
        "PaintingID BIGINT, Year STRING, Artist STRING, Gender STRING, BirthYear INT, "
        "Nationality STRING, Citizenship STRING, Movement STRING, EarliestYearOfMovement INT, "
        "MovementOrigin STRING, Institution STRING, InstitutionLocation STRING, Style STRING, "
        "EarliestYearOfStyle INT, StyleOrigin STRING, TagsOfPainting STRING, seq BIGINT"
    ),
    # Integer fields of the artist file whose text is no whole number, kept beside the loaded table.
    "RejectedYears": "line_no BIGINT, field STRING, value STRING",
    # Feed rows already applied, so a replayed delivery in a later batch is ignored.
    "Applied": "seq BIGINT, kind STRING, artistName STRING, created BOOLEAN, arrived_at TIMESTAMP",
    # What refreshes of the dimensions and completions of the artists changed.
    "DimensionChanges": "kind STRING, name STRING, first_year INT, last_year INT, location STRING, fact_rows BIGINT",
    "ArtistCompletions": (
        "artistName STRING, created BOOLEAN, nationality STRING, movement STRING, paintingSchool STRING, "
        "firstYear INT, lastYear INT, paintings BIGINT"
    ),
    # Stored marts: the counts that each batch adds, and its paintings with their lists.
    "MartCounts": "mart STRING, name STRING, style STRING, amount BIGINT",
    "GroupedPaintings": (
        "PaintingID BIGINT, Artist STRING, Gender STRING, BirthYear INT, Nationality STRING, "
        "Citizenship STRING, Movement STRING, EarliestYearOfMovement INT, MovementOrigin STRING, "
        "Institutions STRING, InstitutionLocations STRING, Styles STRING, StyleOrigins STRING, TagsOfPainting STRING"
    ),
}
# Highest ids recorded with each commit: (table, id column, commit column).
ID_COLUMNS = [
    ("Artists", "artistId", "max_artist"),
    ("Paintings", "paintingId", "max_painting"),
    ("Movements", "movementId", "max_movement"),
    ("Styles", "styleId", "max_style"),
    ("Institutions", "institutionId", "max_institution"),
]
# One row per batch.  `source` numbers the writer's own batches; `root` is where the batch lies, if
# not here; `replaces` names the batches of each table that it takes the place of; `added` counts
# its rows.  The other columns describe the arrivals that a batch applied.
COMMITS = T.StructType(
    [
        T.StructField("batch", T.LongType(), False),
        T.StructField("build", T.StringType()),
        T.StructField("writer", T.StringType()),
        T.StructField("source", T.LongType()),
        T.StructField("root", T.StringType()),
        T.StructField("replaces", T.MapType(T.StringType(), T.ArrayType(T.LongType()))),
        T.StructField("added", T.MapType(T.StringType(), T.LongType())),
        *[T.StructField(c, T.LongType()) for c in ("first_seq", "last_seq", "deliveries", "applied")],
        T.StructField("until", T.TimestampType()),
        *[T.StructField(mark, T.LongType()) for _, _, mark in ID_COLUMNS],
    ]
)


class ConcurrentCommit(Exception):
    """Another writer committed since this one read the warehouse; nothing was made visible."""


def _schema(table: str, beside: str | None = None) -> T.StructType:
    return T.StructType.fromDDL(", ".join(filter(None, [SCHEMAS[table], beside, "batch BIGINT"])))


class Warehouse:
    """A warehouse namespace rooted at `root` (any Hadoop-compatible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[str] = set()

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    # ---- writing -------------------------------------------------------
    def reset(self) -> None:
        """Start an empty namespace: nothing committed and no arrival applied.

        The bulk build then replaces every table whole (see `write`), so no
        batch of an earlier build survives.
        """
        self.spark.createDataFrame([], COMMITS).write.mode("overwrite").parquet(self.path("_commits"))
        self.write("Applied", self.spark.createDataFrame([], _schema("Applied")), BULK)

    def branch(self, root: str) -> "Warehouse":
        """A new namespace at `root` that starts with this one's committed rows, which stay where they are."""
        other = Warehouse(self.spark, root)
        self.commit_rows().withColumn("root", F.coalesce("root", F.lit(self.root))).coalesce(1).write.parquet(other.path("_commits"))
        return other

    def write(self, table: str, df: DataFrame, batch: int | None = None, beside: str | None = None) -> None:
        """Replace partition `batch` of `table` with `df`, conformed to the stored schema.

        The bulk batch replaces the whole table; any other batch replaces only
        its own partition, so a replayed batch rewrites exactly its rows.
        Without `batch`, a column of that name deals the rows to their batches.
        `beside` declares further columns that the files keep for the writer's next
        steps; only a reader that asks for them sees them.
        """
        schema = _schema(table, beside)
        have = set(df.columns) - ({"batch"} if batch is not None else set())
        number = F.col("batch") if batch is None else F.lit(batch)
        out = df.select(
            *[
                (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schema.fields
                if f.name != "batch"
            ],
            number.cast("long").alias("batch"),
        )
        mode = "static" if batch == BULK else "dynamic"
        (
            out.write.mode("overwrite")
            .options(partitionOverwriteMode=mode, compression="zstd")
            .partitionBy("batch")
            .parquet(self.path(table))
        )
        self._written.add(table)

    def append_rows(self, table: str, rows: list[dict], batch: int) -> None:
        """Write literal rows (a partial column list; the rest NULL) as partition `batch`."""
        schema = _schema(table)
        data = [tuple(r.get(f.name) for f in schema.fields if f.name != "batch") for r in rows]
        fields = T.StructType([f for f in schema.fields if f.name != "batch"])
        self.write(table, self.spark.createDataFrame(data, fields), batch)

    def next_batch(self) -> int:
        """A number for one write attempt: above all committed ones, and never given out again."""
        return max(max(self.committed(), default=BULK) + 1, time.time_ns() // 1000)

    def has_committed(self, writer: str, source: int) -> bool:
        """Whether a writer's source batch is visible already."""
        return any(c.writer == writer and c.source == source for c in self.commits())

    def commit(self, batch: int, build: str | None = None, writer: str | None = None, source: int | None = None, **more) -> None:
        """Make `batch` visible; `more` are further columns of its commit row (see `commit_all`)."""
        self.commit_all([{"batch": batch, "writer": writer, "source": source, **more}], build=build)

    def commit_all(self, rows: list[dict], build: str | None = None, seen: int | None = None) -> None:
        """Make several batches visible at once, recording the rows they add and the highest ids.

        The bulk commit names the build; later commits repeat it, so a stream
        can keep its progress per build.  `seen` is the number of commits that
        the writer has taken into account: with more, its ids may be taken.
        """
        numbers = [row["batch"] for row in rows]
        id_of = {table: id_col for table, id_col, _ in ID_COLUMNS}
        rows_of = None
        for table in sorted(self._written):
            part = self._files(self.root, table).where(F.col("batch").isin(numbers))
            part = part.select(F.lit(table).alias("table"), "batch", (F.col(id_of[table]) if table in id_of else F.lit(None)).cast("long").alias("id"))
            rows_of = part if rows_of is None else rows_of.unionAll(part)
        found = []  # one row per table and batch
        if rows_of is not None:
            found = rows_of.groupBy("table", "batch").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).collect()
        earlier = self.commits()
        if seen is not None and len(earlier) != seen:
            raise ConcurrentCommit(f"{len(earlier) - seen} commits since the warehouse was read")
        marks = {}
        for table, _, mark in ID_COLUMNS:
            tops = [c[mark] or 0 for c in earlier] + [r["top"] or 0 for r in found if r["table"] == table]
            marks[mark] = max(tops, default=0)
        build = build or next((c.build for c in earlier if c.batch == BULK), None)
        full = []
        for row in rows:
            sizes = {r["table"]: r["n"] for r in found if r["batch"] == row["batch"]}
            added = {table: sizes.get(table, 0) for table in self._written}
            full.append({**dict.fromkeys(COMMITS.names), **marks, "build": build, "applied": added.get("Applied"), **row, "added": added})
        # One file, which appears whole or not at all.
        self.spark.createDataFrame([tuple(r[c] for c in COMMITS.names) for r in full], COMMITS).coalesce(1).write.mode("append").parquet(self.path("_commits"))
        self._written = set()

    # ---- reading -------------------------------------------------------
    def commit_rows(self) -> DataFrame:
        """The log of the warehouse: one row per visible batch."""
        return self.spark.read.schema(COMMITS).parquet(self.path("_commits"))

    def commits(self) -> list[T.Row]:
        """The commit rows in order."""
        return sorted(self.commit_rows().collect(), key=lambda c: c.batch)

    def committed(self) -> list[int]:
        """Committed batch numbers."""
        return [c.batch for c in self.commits()]

    def high_marks(self) -> dict[str, int]:
        """Highest ids over the committed batches."""
        commits = self.commits()
        return {mark: max((c[mark] or 0 for c in commits), default=0) for _, _, mark in ID_COLUMNS}

    def build_id(self) -> str | None:
        """The id of the bulk build this namespace holds."""
        return next((c.build for c in self.commits() if c.batch == BULK), None)

    def _files(self, root: str, table: str, beside: str | None = None) -> DataFrame:
        return self.spark.read.schema(_schema(table, beside)).parquet(os.path.join(root, table))

    def batches_of(self, table: str, commits: list[T.Row]) -> list[int]:
        """The batches whose rows `table` holds as of `commits`."""
        replaced = {b for c in commits for b in (c.replaces or {}).get(table, [])}
        return [c.batch for c in commits if c.batch not in replaced and (c.added or {}).get(table)]

    def read(
        self, table: str, batches: list[int] | None = None, commits: list[T.Row] | None = None, beside: str | None = None
    ) -> DataFrame:
        """Committed rows of `table` as of `commits` (by default, all until now), or exactly the given batches.

        The batch filter prunes partitions, so uncommitted or later batches are
        never listed or read.  `beside` names columns that the writer kept beside the table.
        """
        if commits is None:
            commits = self.commits()
        if batches is None:
            batches = self.batches_of(table, commits)
        roots = {c.batch: c.root for c in commits}
        parts: dict[str, list[int]] = {}
        for b in batches:
            parts.setdefault(roots.get(b) or self.root, []).append(b)
        df = None
        for root, numbers in parts.items():
            part = self._files(root, table, beside).where(F.col("batch").isin(numbers))
            df = part if df is None else df.unionByName(part)
        return self.spark.createDataFrame([], _schema(table, beside)) if df is None else df

    def exists(self) -> bool:
        try:
            return BULK in self.committed()
        except AnalysisException:  # no namespace written yet
            return False


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Register `df` as a named temporary view (replacing any earlier one) and return it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
