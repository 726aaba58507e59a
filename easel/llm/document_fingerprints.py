"""Short fingerprints by which documents with much text in common are known.

Words that most documents share say nothing about a text, and those that hardly
any other has may be misspelt. The words between form the lexicon. Random subsets
of it each give a hash of the words that a document has in them, so two
fingerprints agree in more subsets the more words the documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from easel.llm.expressions import let

# Subsets of one size; their numbers are the first five bits of a word's hash.
SUBSETS = 32
SUBSET_SHIFT = 59
# Shares of all documents that hold a word of the lexicon: an inverse document frequency from ln 2 to ln 1000.
RAREST, COMMONEST = 0.001, 0.5
# ASCII characters other than letters and digits.
WORD_BREAKS = "[\\x00-/:-@\\[-`{-\\x7F]+"
# Parts of the lexicon, so that a word is looked up among a few.
PARTS = 1 << 16


def _words(text: Column) -> Column:
    """Hashes of the different words of a text, whatever their case."""
    words = F.array_distinct(F.split(F.lower(text), WORD_BREAKS))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> Column:
    """The words that at least `rarest` and at most `commonest` of all texts hold, as a constant.

    A text of k different words is in at most k counts, so the lexicon has at most
    the mean k divided by `rarest` words, however many documents there are.
    """
    texts = docs.where("text IS NOT NULL").select("text")
    counts = texts.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").count()
    share = F.col("count") / texts.agg(F.count(F.lit(1))).scalar()
    parts = [" "] * PARTS
    for word, part in counts.where(share.between(rarest, commonest)).select(F.hex("word"), F.pmod("word", F.lit(PARTS))).toLocalIterator():
        parts[part] += word + " "
    return F.split(F.lit(",".join(parts)), ",")


def _of_level(words: Column, level: Column) -> Column:
    """One in 2**level of the words, chosen by the last bits of their hashes."""
    return F.filter(words, lambda w: w.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1) == 0)


def _hashes(words: Column, level: Column) -> Column:
    """For each subset of a level that holds some of the words: level, number and hash of those words, in hexadecimal digits."""
    subset = lambda word: F.shiftrightunsigned(word, SUBSET_SHIFT)
    digits = lambda value, n: F.lpad(F.right(F.hex(value), F.lit(n)), n, "0")

    def of_subsets(words: Column) -> Column:
        # In order of their hashes, the words of a subset follow each other.
        starts = F.array_compact(F.transform(words, lambda w, i: F.when((i == 0) | (subset(w) != subset(F.get(words, i - 1))), i)))

        def of_subset(starts: Column) -> Column:
            run = lambda start, k: F.slice(words, start + 1, F.coalesce(F.get(starts, k + 1), F.size(words)) - start)
            return F.transform(starts, lambda i, k: F.concat(digits(level, 2), digits(subset(F.get(words, i)), 2), digits(F.xxhash64(run(i, k)), 4)))

        return let(starts, of_subset)

    return let(F.sort_array(_of_level(words, level)), of_subsets)


def fingerprint(text: Column, lexicon: Column) -> Column:
    """The fingerprint of a whole text; equal texts have equal ones, and a null text that of an empty one.

    A subset of level n holds one in 2**n words. Each text is hashed on the two
    levels where subsets hold about one of its words. Where none of these is in
    the lexicon all of them count, and a text without words counts as one word.
    """
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        return let(F.greatest(F.ceil(F.log2(F.size(words) / (2 * SUBSETS))), F.lit(0)).cast("int"), lambda level: on_level(words, level))

    def on_level(words: Column, level: Column) -> Column:
        known = lambda w: F.contains(F.get(lexicon, F.pmod(w, F.lit(PARTS)).cast("int")), F.concat(F.lit(" "), F.hex(w), F.lit(" ")))
        kept = let(_of_level(words, level), lambda c: let(F.filter(c, known), lambda k: F.when(F.size(k) > 0, k).otherwise(c)))
        return let(kept, lambda k: F.concat_ws(" ", _hashes(k, level), _hashes(k, level + 1)))

    return let(let(_words(text), lambda w: F.when(F.size(w) > 0, w).otherwise(F.array(F.xxhash64(text)))), of_words)


def likeness(one: Column, other: Column) -> Column:
    """Share of the subsets in which two fingerprints agree, out of those where either text has words.

    It is 1 for equal fingerprints, and 0 for texts whose sizes differ so much that no level is common.
    """

    def share(hashes: Column) -> Column:
        a, b = hashes["a"], hashes["b"]
        subsets = lambda x, y: F.transform(
            F.filter(x, lambda h: F.exists(y, lambda g: F.left(g, F.lit(2)) == F.left(h, F.lit(2)))), lambda h: F.left(h, F.lit(4))
        )
        either = F.size(F.array_union(subsets(a, b), subsets(b, a)))
        return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(either, F.lit(0)), F.lit(0.0))

    return F.when(one == other, 1.0).otherwise(let(F.struct(F.split(one, " ").alias("a"), F.split(other, " ").alias("b")), share))


def fingerprints(docs: DataFrame) -> DataFrame:
    """docs with `fingerprint`, by the lexicon of docs itself; repeated rows keep one each, an empty table stays empty."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), lexicon(docs)))
