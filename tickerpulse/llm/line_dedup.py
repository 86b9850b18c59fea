"""Removal of lines that repeat an earlier line, word for word or but for one word.

Two lines differ by at most one word (replaced, added or left out) exactly when
leaving out one word makes them equal, so every line is listed under all
variants that lack one word, and lines under equal variants are compared.

Few lines have a near copy. One word lies in the first or in the second half of
a line, so near copies share a half; only lines that share one with a different
line are listed under their variants, and only for words of the other half.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.filters import likely, with_likely
from tickerpulse.llm.quality import let
from tickerpulse.llm.storage import stored, unused_name

#: Shorter lines are compared word for word only: one word is too much of them.
MIN_WORDS = 8
WHITE = " \t\n\x0b\x0c\r"


def _line(text: Column) -> Column:
    """A line without white space around it; the few lines that have some are trimmed."""
    padded = reduce(or_, (text.startswith(c) | text.endswith(c) for c in WHITE))
    return F.when(padded, F.btrim(text, F.lit(WHITE))).otherwise(text)


def _half_keys(line: Column, words: Column) -> Column:
    """Hashes of the first and second halves by which near copies are found.

    Lines of n and n - 1 words are cut alike, hence two cuts: those that fit a
    line of n words and one of n - 1. They share the first half when n is odd,
    else the second, which leaves three keys. Keys of first halves are even,
    those of second halves odd.
    """

    def begin(n: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.call_function("substring_index", line, F.lit(" "), F.floor(n / 2).cast("int"))), 1)

    def end(n: Column) -> Column:
        return F.shiftleft(F.xxhash64(F.call_function("substring_index", line, F.lit(" "), -(n - F.floor(n / 2)).cast("int"))), 1).bitwiseOR(F.lit(1))

    keys = F.array(begin(words), end(words), F.when(words % 2 == 1, end(words - 1)).otherwise(begin(words - 1)))
    # A line of MIN_WORDS words can repeat one that has a word less.
    return F.when(words >= MIN_WORDS - 1, keys).otherwise(F.array().cast("array<bigint>"))


def _lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All lines with a word, and their places: document id, hash of the text, number of the line from 0."""
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("copy"), F.posexplode(F.split(text_col, "\n", -1)).alias("no", "line"))
    place = F.struct(F.col("id").isNull().alias("last"), "id", "copy", "no")
    return texts.select(place.alias("at"), _line(F.col("line")).alias("line")).where("line <> ''")


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def _variants(words: Column, low: Column, high: Column) -> Column:
    """``(place, variant)``: a hash of the line without the word at each place from ``low`` to ``high``.

    A line's hash is the XOR of the hashes of its words with their places, so
    leaving out the next word instead changes two terms. The terms are summed
    up in blocks of about the square root of the length, which keeps long lines
    cheap. Place -1 stands for the whole line.
    """
    block = F.ceil(F.sqrt(F.size(words))).cast("int")
    hashed = F.transform(words, lambda w, k: F.xxhash64(w, k))
    moved = F.transform(F.slice(words, 2, F.size(words)), lambda w, k: F.xxhash64(w, k))
    terms = F.concat(F.array(_xor(moved)), F.zip_with(F.slice(hashed, 1, F.size(words) - 1), moved, lambda a, b: a.bitwiseXOR(b)))

    def listed(terms: Column) -> Column:
        """The variant at place k is the XOR of the first k + 1 terms."""
        sums = F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / block).cast("int")), lambda b: _xor(F.slice(terms, 1, b * block)))
        return let(sums, lambda s: F.transform(F.sequence(low, high), lambda k: one(terms, s, k)))

    def one(terms: Column, sums: Column, k: Column) -> Column:
        rest = _xor(F.slice(terms, k + 1 - k % block, k % block + 1))
        return F.struct(k.alias("place"), F.get(sums, F.floor(k / block).cast("int")).bitwiseXOR(rest).alias("variant"))

    return F.array_append(let(terms, listed), F.struct(F.lit(-1).alias("place"), _xor(hashed).alias("variant")))


def _without(words: Column, place: Column) -> Column:
    """``words`` without the one at ``place``; all of them at place -1."""
    return F.filter(words, lambda w, k: k != place)


def _near_copies(lines: DataFrame, documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """First places of lines that differ by one word from an earlier line; ``lines`` has each distinct line once."""
    keyed = lines.select("name", F.explode("halves").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("name.a").alias("low"), F.max("name.a").alias("high")).where("low < high").select("key")
    # Which halves a line shares: the odd word may be in the other one.
    suspects = keyed.join(shared, "key").select("name", (F.col("key") % 2 == 0).alias("begin")).groupBy("name").agg(F.max("begin").alias("begin"), F.min("begin").alias("only_begin"))
    places = stored(lines.join(suspects, "name").select("name", F.col("first").alias("at"), "begin", "only_begin"), "suspect-lines")
    texts = likely(_lines(documents, id_col, text_col), "at", places).dropDuplicates(["at"])
    found = stored(places.join(texts, "at").withColumn("words", F.split("line", " ")).drop("line"), "suspect-texts")

    words, n = F.col("words"), F.size("words")
    middle = F.floor((n - 1) / 2).cast("int")
    low, high = F.when(F.col("only_begin"), middle).otherwise(0), F.when(F.col("begin"), n - 1).otherwise(middle)
    listed = stored(found.select("at", F.inline(_variants(words, low, high))), "line-variants")
    first = listed.groupBy("variant", "place").agg(F.min("at").alias("earlier"))
    whole = first.where("place = -1").select("variant", "earlier", F.lit(-1).alias("other"))
    cut = first.where("place >= 0").groupBy("variant").agg(F.min(F.struct("earlier", "place")).alias("least"))
    cut = cut.select("variant", "least.earlier", F.col("least.place").alias("other"))
    pairs = (
        listed.where("place >= 0").join(first.where("place >= 0").withColumn("other", F.col("place")), ["variant", "place"])
        .unionByName(listed.where("place >= 0").join(whole, "variant"))
        .unionByName(listed.where("place = -1").join(cut, "variant"))
        .where("earlier < at")
    )
    earlier = found.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words"))
    both = pairs.join(found.select("at", "words"), "at").join(earlier, "earlier")
    both = both.where(F.size("words") >= MIN_WORDS)
    return both.where(_without(F.col("words"), F.col("place")) == _without(F.col("earlier_words"), F.col("other"))).select("at").distinct()


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` without lines that an earlier line equals or nearly equals, and ``lines_dropped``.

    The earliest line stays, by document id, then number of the line. White
    space around a line doesn't count; blank lines stay. Lines of MIN_WORDS
    words or more (parted by single spaces) also go when they differ by one
    word from an earlier line, whether or not that one stays.

    Null texts stay null. Documents without an id come last. Rows that repeat
    an id and its text are treated as one document, so they keep the same
    lines. All other columns are kept; one named ``lines_dropped`` is replaced.
    """
    n = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    name = F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(7), "line").alias("b"))
    counted = _lines(documents, id_col, text_col).withColumn("n", n)  # a column of its own, so that each line is counted once
    lines = stored(counted.select("at", name.alias("name"), _half_keys(F.col("line"), F.col("n")).alias("halves")), "lines")
    distinct = lines.groupBy("name").agg(F.min("at").alias("first"), F.max("at").alias("final"), F.any_value("halves").alias("halves"))
    distinct = stored(distinct, "distinct-lines")
    repeated = distinct.where("first < final").select("name", "first")
    copies = lines.select("name", "at").join(repeated, "name").where("first < at").select("at")
    dropped = copies.union(_near_copies(distinct, documents, id_col, text_col))
    doc, copy, gone, cut = (unused_name(documents, name) for name in ("line_doc", "line_copy", "line_numbers", "line_cut"))
    by_text = stored(dropped.groupBy(F.col("at.id").alias(doc), F.col("at.copy").alias(copy)).agg(F.collect_set("at.no").alias(gone)), "dropped-lines")
    text = F.split(text_col, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(text) - 1), gone)
    # Texts that surely keep all their lines need no join.
    marked = with_likely(documents, F.struct(F.col(id_col), F.xxhash64(text_col)), by_text, F.struct(doc, copy), cut)
    joined = marked.where(F.col(cut)).join(by_text, F.col(id_col).eqNullSafe(F.col(doc)) & (F.xxhash64(text_col) == F.col(copy)), "left")
    joined = joined.unionByName(marked.where(~F.col(cut)), allowMissingColumns=True)
    shorter = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(let(text, lambda t: F.array_join(F.transform(kept, lambda k: F.get(t, k)), "\n")))
    return joined.withColumn(text_col, shorter).withColumn("lines_dropped", F.coalesce(F.size(gone), F.lit(0))).drop(doc, copy, gone, cut)
