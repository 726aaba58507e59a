"""Finds credentials in text and lets a random forest drop what only looks like one."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from easel.llm.expressions import let
from easel.llm.tables import grows, read_table, saved

# Names that people give to credentials.
SECRET_NAMES = r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api[_-]?key|access[_-]?key|auth|bearer|credential|private[_-]?key)"
# Such a name with what leads from it to a value on the same line. Names may go on, as in password_2, but not as another word: author.
ASSIGNS = SECRET_NAMES + r"""(?![a-z])[A-Za-z_-]*+[0-9]{0,3}+[A-Za-z_-]*+\\?["'`]?[ \t]*+(?:=>|:=|={1,3}+|:)[ \t]*+"""
# The whole value: up to the closing quote, or else to the next blank, quote or parameter of a link, without punctuation that ends it.
ASSIGNED = ASSIGNS + r"""(?:"(?:[^"\\\r\n]|\\.)++(?=")|'(?:[^'\\\r\n]|\\.)++(?=')|\\?["'`]?[^\s"'`=](?:(?!&\w{1,40}=)[^\s"'`])*(?<![.,;:)\]}>\\]))"""
# The password of a link: user:password@host.
IN_LINK = r":(?<=://[^\s/:@]{0,100}:)[^\s/]+(?=@)"
# Any run of at least 16 of these characters with a digit among them, unless it is the name of a value.
RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,200}[0-9])(?![\w-]*?" + ASSIGNED + r")[A-Za-z0-9+/_-]{16,}={0,2}"
# What may be a credential, and the part of it that comes before the value.
VALUE = f"{ASSIGNED}|{IN_LINK}|{RUN}"
LEAD = f"^(?:{ASSIGNS}" + r"""\\?["'`]?(?=[^=])|:)"""
# Values that stand for nothing else in a text, so that they go wherever they recur.
DISTINCTIVE = r"^(?=.*[0-9])(?=.*[^0-9\s]).{8,}$"
# Characters of text on either side that a finding keeps: the neighbouring words.
AROUND = 40
# Prefixes that providers give to their keys and nothing else has.
PROVIDER_KEYS = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^xox[abprs]-|^sk_live_|^glpat-|^AIza"
# Identifiers that are no secrets: numbers only, UUIDs, links and paths, dates.
HARMLESS = r"^[0-9+/_-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[A-Za-z0-9_-]*/[A-Za-z0-9_/-]*/|^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# What stands where a value would: placeholders, variables and calls.
NO_VALUE = r"(?i)^(?:<[^>]*>|(?-i:\$[A-Z_]+)|[$%]?\{.*\}|\[[^\]]*\]|%s|\*+|x+|none|null|nil|true|false|undefined|[a-z_.]+[(\[].*)$"
FEATURES = ["length", "digits", "uppers", "distinct", "changes", "pairs", "known", "named", "assigned", "quoted", "sample_path", "words_near"]
# Letter pairs of common words, as the frequent pairs of European languages.
COMMON_PAIRS = "th he in er an re on at en nd ti es or te of ed is it al ar st nt to ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si om ur un ei ie ge la el os"
REDACTED = "[SECRET]"
# Labelled findings that the forest learns from; more add time and little else.
MOST_LABELLED = 20_000


def _share(count: Column, of: Column) -> Column:
    return count / F.greatest(of, F.lit(1))


def findings(docs: DataFrame) -> DataFrame:
    """One row per possible credential: (doc_id, version, path, value, before, after) with its features.

    Possible credentials are whole values assigned to a name such as password,
    passwords in links, and long runs of letters and digits. version tells apart
    rows that share a doc_id; path is the document's source; before and after are
    the text next to the value, and lead is the end of before that assigns it.
    """
    held = docs.where(F.col("text").rlike(VALUE))

    def in_place(values: Column) -> Column:
        def finding(rest: Column, v: Column, i: Column) -> Column:
            return let(
                F.regexp_extract(v, LEAD, 0),
                lambda lead: F.struct(
                    v.substr(F.char_length(lead) + 1, F.char_length(v)).alias("value"),
                    F.right(F.concat(rest[i], lead), F.lit(AROUND)).alias("before"),
                    F.left(rest[i + 1], F.lit(AROUND)).alias("after"),
                    lead.alias("lead"),
                ),
            )

        return let(F.split("text", VALUE, -1), lambda rest: F.transform(values, lambda v, i: finding(rest, v, i)))

    found = let(F.regexp_extract_all("text", F.lit(VALUE), F.lit(0)), in_place)
    rows = held.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("source", F.lit("")).alias("path"), F.explode(found).alias("x"))
    rows = rows.select("doc_id", "version", "path", "x.*").distinct()
    value, size = F.col("value"), F.char_length("value")
    count = lambda pattern, of=value: F.regexp_count(of, F.lit(pattern))
    pairs = F.array(*[F.lit(p) for p in COMMON_PAIRS.split()])
    letters = F.lower(F.regexp_replace(value, "[^A-Za-z]", ""))
    in_words = let(letters, lambda x: _share(F.size(F.filter(F.sequence(F.lit(1), F.greatest(F.char_length(x) - 1, F.lit(1))), lambda i: F.array_contains(pairs, x.substr(i, F.lit(2))))), F.char_length(x)))
    return rows.select(
        "doc_id",
        "version",
        "value",
        "path",
        "before",
        "after",
        "lead",
        size.cast("double").alias("length"),
        _share(count("[0-9]"), size).alias("digits"),
        _share(count("[A-Z]"), size).alias("uppers"),
        _share(F.size(F.array_distinct(F.split(value, ""))), size).alias("distinct"),
        _share(count("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"), size).alias("changes"),
        in_words.alias("pairs"),
        _share(F.char_length(F.array_join(F.regexp_extract_all(value, F.lit("[a-z]{4,}|[A-Z][a-z]{3,}"), F.lit(0)), "")), size).alias("known"),
        (F.col("before").rlike(SECRET_NAMES) | (F.col("lead") == ":")).cast("double").alias("named"),
        F.col("before").rlike("[=:]\\s*[\"']?$").cast("double").alias("assigned"),
        F.col("before").rlike("[\"']$").cast("double").alias("quoted"),
        F.col("path").rlike("(?i)(test|example|sample|fixture|docs?)").cast("double").alias("sample_path"),
        (F.regexp_count(F.concat_ws(" ", "before", "after"), F.lit("(?<![^ ])[^\\W\\d_]+(?![^ .,])")) / 10).alias("words_near"),
    )


def plain_labels(found: DataFrame) -> DataFrame:
    """Label the findings that speak for themselves: secret 1 or 0; others are left out.

    A provider's own prefix, the password of a link, or a value assigned to a name
    such as password is a secret if it is quoted or has letters and digits. Plain
    numbers, UUIDs, dates and paths without such a name are none, nor are
    placeholders and plain words after a name, as in "password: required".
    """
    value, before, lead = F.col("value"), F.col("before"), F.col("lead")
    quoted = lead.rlike("[\"'`]$") & ~value.rlike("\\s")
    stated = (lead == ":") | (lead != "") & (quoted | value.rlike("[0-9]") & value.rlike("[^0-9]"))
    word = (lead != "") & (lead != ":") & ~quoted & value.rlike("^[A-Za-z]?[a-z]*$")
    secret = (
        F.when(value.rlike(PROVIDER_KEYS), 1)
        .when(word | (lead != "") & value.rlike(NO_VALUE), 0)
        .when(stated & ~value.rlike("^[0-9]{1,19}$"), 1)
        .when(value.rlike(HARMLESS) & ~before.rlike(SECRET_NAMES) & (lead == ""), 0)
    )
    return found.withColumn("secret", secret).where("secret IS NOT NULL")


def train(labelled: DataFrame, most_labelled: int = MOST_LABELLED) -> RandomForestClassificationModel | None:
    """A forest from labelled findings (FEATURES and secret), or None where one of the labels is missing.

    It learns from at most most_labelled findings, half of either label, drawn by
    a hash of the value so that the draw is the same each time.
    """
    distinct = saved(labelled.groupBy(*FEATURES, "secret").agg(F.min(F.xxhash64("value", F.lit(7))).alias("draw")), "labelled")
    if distinct.select("secret").distinct().count() < 2:
        return None
    half = lambda secret: distinct.where(F.col("secret") == secret).orderBy("draw", *FEATURES).limit(most_labelled // 2)
    sample = saved(_vectors(half(1).unionByName(half(0))), "forest-sample")
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=30, maxDepth=6, seed=11)
    return forest.fit(sample)


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def classify(found: DataFrame, model: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """found with chance, the forest's vote that a finding is a secret, and is_secret.

    Without a model every finding is held to be one.
    """
    if model is None:
        return found.withColumn("chance", F.lit(1.0)).withColumn("is_secret", F.lit(True))
    voted = model.transform(_vectors(found)).withColumn("chance", vector_to_array("probability")[1])
    return voted.withColumn("is_secret", F.col("chance") >= least).drop("features", "rawPrediction", "probability", "prediction")


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """docs with secrets in text replaced by [SECRET], and n_findings and n_secrets.

    A secret that could be an ordinary word or number goes only where it is
    assigned or part of a link, any other one wherever the text repeats it.

    labelled: findings with a column secret to learn from; by default those of
    docs that speak for themselves. A null text has no findings and stays null.
    """
    found = saved(findings(docs), "findings")
    judged = classify(found, train(plain_labels(found) if labelled is None else labelled))
    everywhere = (F.col("lead") == "") | F.col("value").rlike(DISTINCTIVE)
    around = lambda side: F.when(everywhere, "").otherwise(side)
    secret = F.struct(F.char_length("value").alias("size"), "value", around(F.col("lead")).alias("lead"), around(F.left("after", F.lit(1))).alias("next"))
    by_document = judged.groupBy("doc_id", "version").agg(
        F.count("*").alias("_findings"),
        # Longest first: one value may be part of another.
        F.sort_array(F.collect_set(F.when(F.col("is_secret"), secret)), asc=False).alias("_secrets"),
    )
    by_document = saved(by_document.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "_findings", "_secrets"), "secrets")
    joined = docs.join(grows(by_document), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    clean = F.aggregate("_secrets", F.col("text"), lambda text, s: F.replace(text, F.concat(s["lead"], s["value"], s["next"]), F.concat(s["lead"], F.lit(REDACTED), s["next"])))
    return (
        joined.withColumn("text", F.when(F.size("_secrets") > 0, clean).otherwise(F.col("text")))
        .withColumn("n_findings", F.coalesce("_findings", F.lit(0)))
        .withColumn("n_secrets", F.when(F.col("_secrets").isNull(), 0).otherwise(F.size(F.array_distinct(F.col("_secrets.value")))))
        .drop("_id", "_version", "_findings", "_secrets")
    )


def documents_without_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its secrets redacted."""
    return redact_secrets(read_table(spark, folder, "documents").select("doc_id", "source", "text")).drop("source")
