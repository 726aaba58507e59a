"""Rejects poor documents by rules whose cutoffs provably spare good ones.

Each rule measures a share of junk in a document. A labelled holdout tells how
many good documents a cutoff would reject; a cutoff is used only where an exact
binomial test shows that it rejects at most a given share of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from easel.llm.expressions import let, words
from easel.llm.tables import grows, read_table, saved

# The rules: what share of a document's words, characters or lines is junk.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "short_words": "1 - least(word_chars / greatest(n_words, 1), 10) / 10",
}
# Cutoffs tried for each rule, as parts of 1.
STEPS = 50
# Words in a window whose repetition counts.
WINDOW = 5


def _repeated(word_list: Column) -> Column:
    """How many words lie in windows that the text holds more than once."""

    def covered(windows: Column) -> Column:
        def starts(ordered: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(ordered, i)["h"] == x["h"], F.lit(False))
            return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

        in_order = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        at = F.sort_array(F.transform(let(in_order, starts), lambda x: x["at"]))
        # Windows overlap: each adds the words that the one before it does not reach.
        total = F.aggregate(
            at,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda sum_, i: F.struct((sum_["n"] + i + WINDOW - F.greatest(sum_["end"], i)).alias("n"), (i + WINDOW).alias("end")),
            lambda sum_: sum_["n"],
        )
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), total).otherwise(0)

    def windows(hashes: Column) -> Column:
        window = F.transform(hashes, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))
        return F.slice(window, 1, F.size(hashes) - (WINDOW - 1))

    hashed = F.transform(word_list, lambda w: F.xxhash64(w))
    return F.when(F.size(word_list) > WINDOW, let(let(hashed, windows), covered)).otherwise(0)


def _version() -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def measure(docs: DataFrame) -> DataFrame:
    """Counts that the rules use, per row of docs: (doc_id, version, lang, n_words, ...).

    A null text counts as one without words, where all counts are 0.
    """
    text = F.coalesce("text", F.lit(""))
    counted = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("long"), lambda n, x: n + F.char_length(x)).alias("word_chars"),
            _repeated(w).cast("long").alias("n_repeat_words"),
        ),
    )
    lines = let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")),
        lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")),
    )
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols")
    return docs.select("doc_id", _version().alias("version"), "lang", symbols, counted.alias("w"), lines.alias("l")).select(
        "doc_id", "version", "lang", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words", "l.n_lines"
    )


def few_rejected(rejected: Column, good: Column, most: float, doubt: float) -> Column:
    """Whether at most a share `most` of all good documents is rejected, but for a chance of `doubt`.

    Exact: the chance to see so few rejected among `good` if the true share were
    `most`, summed over the binomial distribution in logarithms.
    """
    step = math.log(most) - math.log1p(-most)
    none = good * math.log1p(-most)
    chance = F.aggregate(
        F.sequence(F.lit(1).cast("long"), rejected),
        F.struct(none.alias("log"), F.exp(none).alias("sum")),
        lambda t, k: let(t["log"] + F.log((good - k + 1) / k) + step, lambda log: F.struct(log.alias("log"), (t["sum"] + F.exp(log)).alias("sum"))),
        lambda t: t["sum"],
    )
    # From the expected number on the chance is near one half or more.
    return F.when(rejected >= good * most, False).when(rejected == 0, F.exp(none) <= doubt).otherwise(chance <= doubt)


def large_languages(good: dict[str, int], most_rejected: float, doubt: float) -> list[str]:
    """The languages with enough good labels for cutoffs of their own, the largest first.

    good: good labels by language. All other languages, also those without a
    label, form one more stratum. Where that has too few labels itself, the
    smallest of the large languages joins it. Only numbers of labels decide, so
    the tests that follow stay exact.
    """
    order = sorted(good, key=lambda lang: (-good[lang], lang))
    for own in range(len(order) - 1, 0, -1):
        # With fewer labels not even a cutoff that rejects none of them is safe.
        least = math.log(doubt / (len(RULES) * (own + 1))) / math.log1p(-most_rejected)
        if min(good[order[own - 1]], sum(good[lang] for lang in order[own:])) >= least:
            return order[:own]
    return []


def cutoffs(measured: DataFrame, labels: DataFrame, most_rejected: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """(lang, rule, cutoff): the strictest safe cutoff of each rule for each language in measured.

    labels holds doc_id and quality (1: good); rows with a null in either are not
    used. The strata are each of the `large_languages` alone, and all other
    languages together: these share cutoffs, which spare the good documents of
    the stratum as a whole. The doubt is shared out over all rules and strata.
    Within a rule the cutoffs are tested from the loosest on, and the first that
    fails ends the rule, so they need no further correction. A rule without a
    safe cutoff, as where all languages together have few labels, has no row.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    shares = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), F.expr(share).alias("share")) for rule, share in RULES.items()]))
    # A document with share s is rejected by cutoffs below s; step k stands for the cutoff k / STEPS.
    counts = (
        measured.join(good, "doc_id")
        .select(F.coalesce("lang", F.lit("")).alias("lang"), shares.alias("r"))
        .groupBy("lang", "r.rule", F.least(F.ceil(F.col("r.share") * STEPS), F.lit(STEPS)).alias("step"))
        .count()
    )
    by_language = saved(counts, "rule-steps")
    sizes = by_language.where(F.col("rule") == next(iter(RULES))).groupBy("lang").agg(F.sum("count").alias("good"))
    large = large_languages({r.lang: r.good for r in sizes.collect()}, most_rejected, doubt)
    # Large languages count from 1; 0 stands for all others.
    stratum = F.array_position(F.array(*[F.lit(lang) for lang in large]).cast("array<string>"), F.col("lang")).alias("stratum")
    steps = by_language.groupBy(stratum, "rule", "step").agg(F.sum("count").alias("count"))
    tests = len(RULES) * (len(large) + 1)
    grid = steps.select("stratum", "rule").distinct().select("stratum", "rule", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(STEPS).cast("long"))).alias("step"))
    own = Window.partitionBy("stratum", "rule")
    tested = (
        grid.join(steps, ["stratum", "rule", "step"], "left")
        .withColumn("good", F.sum("count").over(own))
        .withColumn("rejected", F.coalesce(F.sum("count").over(own.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    safe = few_rejected(F.col("rejected"), F.col("good"), most_rejected, doubt / tests)
    limits = tested.withColumn("safe", safe).where("safe").groupBy("stratum", "rule").agg((F.min("step") / STEPS).alias("cutoff"))
    languages = measured.select(F.coalesce("lang", F.lit("")).alias("lang")).distinct()
    return languages.select("lang", stratum).join(limits, "stratum").select("lang", "rule", "cutoff")


def judge(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """The counts of `measure` for each row of docs with base_failed, failed_rules and kept.

    base_failed: fewer than ten words, or over a fifth of them in repeated
    windows. kept: neither that nor beyond a safe cutoff of any rule.
    """
    measured = saved(measure(docs), "quality")
    limits = cutoffs(measured, labels, most_rejected, doubt)
    by_language = limits.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")).withColumnRenamed("lang", "of")
    over = [F.when(F.expr(share) > F.try_element_at("cutoffs", F.lit(rule)), F.lit(rule)) for rule, share in RULES.items()]
    return (
        measured.join(by_language, F.coalesce("lang", F.lit("")) == F.col("of"), "left")
        .withColumn("base_failed", F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words"))
        .withColumn("failed_rules", F.array_compact(F.array(*over)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("of", "cutoffs", "lang")
    )


def good_documents(docs: DataFrame, labels: DataFrame, most_rejected: float = 0.01, doubt: float = 0.05) -> DataFrame:
    """The rows of docs that `judge` keeps, unchanged."""
    poor = judge(docs, labels, most_rejected, doubt).where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (_version() == F.col("_version"))
    return docs.join(grows(saved(poor, "poor-documents")), same, "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
