"""Document quality by rules that vote, weighted by their estimated reliability."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.llm.storage import stored
from tickerpulse.llm.weak_supervision import fit_reliability, posterior, vote_patterns

#: Space, and the control characters from tab to carriage return.
SPACES = r" \x09-\x0D"
WINDOW = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _covered_words(windows: Column) -> Column:
    """Number of words inside windows whose hash occurs twice or more among ``windows``."""

    def repeated(ordered: Column) -> Column:
        again = F.filter(ordered, lambda w, k: F.coalesce(F.get(ordered, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(ordered, k + 1)["h"] == w["h"], F.lit(False)))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def spread(starts: Column) -> Column:
        begin = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
        return F.aggregate(starts, begin, lambda seen, at: F.struct((seen["words"] + at + WINDOW - F.greatest(at, seen["end"])).alias("words"), (at + WINDOW).alias("end")))["words"]

    placed = F.transform(windows, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
    found = spread(let(F.sort_array(placed), repeated))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def text_traits(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts of words, characters, symbols and repetition of every whole text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = documents.select(F.col(id_col), text.alias("text"), F.array_remove(F.split(text, f"[{SPACES}]+", -1), "").alias("words"))
    n = F.size("words")
    hashed = F.transform("words", lambda w: F.xxhash64(w))
    starts = F.sequence(F.lit(1), n - WINDOW + 1)
    windows = F.when(n >= WINDOW, let(hashed, lambda h: F.transform(starts, lambda k: F.xxhash64(F.slice(h, k, WINDOW))))).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.rlike(line, F.lit(f"[^{SPACES}]")))
    return split.select(
        id_col,
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(windows, _covered_words).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).alias("capitals"),
        F.size(F.array_distinct("words")).alias("distinct_words"),
    )


def quality_votes() -> list[Column]:
    """Each rule's vote: 1 for a good text, -1 for a bad one, 0 where it can't tell.

    Junk of one kind looks fine to the rules for other kinds, so a rule that
    finds nothing abstains; only an ordinary text gets a vote in its favour.
    """
    words, chars, col = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1)), F.col
    symbols, capitals, repeated, lines = col("n_symbols") / words, col("capitals") / chars, col("n_repeat_words") / words, col("n_dup_lines") / words
    variety = F.when(words >= 30, col("distinct_words") / F.sqrt(words)).otherwise(9.0)
    length = chars / words
    bad = [symbols > 0.1, capitals > 0.3, variety < 3, repeated > 0.3, lines > 0.1, (length < 2.5) | (length > 15)]
    ordinary = (symbols <= 0.05) & (capitals <= 0.2) & (variety >= 3.5) & (repeated <= 0.3) & (lines <= 0.05) & length.between(3, 12)
    return [F.when(ordinary, 1).otherwise(0), *(F.when(b, -1).otherwise(0) for b in bad)]


def judge_quality(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``quality`` and ``kept``.

    ``base_failed`` holds for texts of under 20 words and for those of which
    over 30 % of the words lie in windows of WINDOW words that occur twice or
    more. Other texts are kept when ``quality``, the posterior probability of a
    good text given all votes, is at least one half. A null text has no words.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    traits = stored(text_traits(documents, id_col, text_col), "text-traits")
    votes = quality_votes()
    model = fit_reliability(vote_patterns(traits, votes), len(votes))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = traits.withColumn("base_failed", failed).withColumn("quality", posterior(votes, model))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("capitals", "distinct_words")
