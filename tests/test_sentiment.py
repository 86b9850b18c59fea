import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import CASE_LEXICON, CASE_VALENCE
from tickerpulse.operators.scorers import lexicon_scorer_factory
from tickerpulse.operators.sentiment import lexicon_sentiment

CASES = [
    ("aapl great love", 0.8402),
    ("aapl good", 0.4588),
    ("never good aapl", -0.3570),
    ("aapl extremely bad", -0.5849),
    ("good good gme gme", 0.7184),
    ("brk b", 0.0),
    ("", 0.0),
    (None, 0.0),
]


def test_hand_worked_scores(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "final string")
    got = [r.s for r in df.select(lexicon_sentiment(F.col("final"), CASE_LEXICON).alias("s")).collect()]
    assert got == [s for _, s in CASES]


def test_dampener_and_distance(spark):
    # 'slightly' dampens at distance 2 with weight 0.95: 2 - 0.293 * 0.95.
    s = 2 - 0.293 * 0.95
    expected = round(s / math.sqrt(s * s + 15), 4)
    df = spark.createDataFrame([("slightly x good",)], "final string")
    assert df.select(lexicon_sentiment(F.col("final"), CASE_LEXICON)).first()[0] == expected


WORDS = list(CASE_VALENCE) + ["extremely", "slightly", "never", "not", "aapl", "moon"]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=1, max_size=8))
def test_jvm_and_python_scorers_agree(spark, texts):
    finals = [" ".join(t) for t in texts]
    df = spark.createDataFrame([(f,) for f in finals], "final string")
    got = [r.s for r in df.select(lexicon_sentiment(F.col("final"), CASE_LEXICON).alias("s")).collect()]
    score = lexicon_scorer_factory(CASE_LEXICON)()
    for final, value in zip(finals, got):
        assert -1.0 <= value <= 1.0
        assert math.isclose(value, score(final), abs_tol=1e-9), final


def test_keeping_negators_lets_them_negate(spark):
    from tickerpulse.functions.text import clean_tokens, join_tokens
    from tickerpulse.sources.words import stop_words_keeping_modifiers

    stop = ["is", "not", "it"]
    df = spark.createDataFrame([("it is not good",)], "body string")
    plain = df.select(join_tokens(clean_tokens(F.col("body"), stop)).alias("f")).first().f
    kept = df.select(join_tokens(clean_tokens(F.col("body"), stop_words_keeping_modifiers(stop, CASE_LEXICON))).alias("f")).first().f
    assert (plain, kept) == ("good", "not good")
    scores = spark.createDataFrame([(plain,), (kept,)], "final string").select(lexicon_sentiment(F.col("final"), CASE_LEXICON).alias("s"))
    assert [r.s for r in scores.collect()] == [0.4588, -0.3570]
