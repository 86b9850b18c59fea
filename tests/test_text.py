import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerpulse.functions.text import clean_tokens, join_tokens, strip_non_word

STOP = ["is", "i", "it", "and", "not", "a", "me", "on", "all", "very", "but", "t", "s", "isn"]

CASES = [
    ("$ABCD is great, I love it!", "abcd great love"),
    ("QRS-B and IT", "qrs b"),
    ("@bob AAPL is not good https://x.test/TSLA", "aapl good"),
    ("never good, AAPL", "never good aapl"),
    ("GOOD good GME gme!!", "good good gme gme"),
    ("mail me@x.com HTTP://A.B", "mail http b"),
    ("café_x \U0001F680", "caf _x"),
    ("  padded\ttext\nlines  ", "padded text lines"),
    ("isn't it", ""),
    ("VXT.A yolo DD", "vxt yolo dd"),
    ("", ""),
    (None, ""),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(b,) for b, _ in CASES], "body string")
    out = df.select(join_tokens(clean_tokens(F.col("body"), STOP)).alias("final")).collect()
    assert [r.final for r in out] == [f for _, f in CASES]


def test_tokens_keep_order_and_repeats(spark):
    df = spark.createDataFrame([("b a b c a",)], "body string")
    toks = df.select(clean_tokens(F.col("body"), []).alias("t")).first().t
    assert toks == ["b", "a", "b", "c", "a"]


def test_words_are_taken_out_without_what_surrounds_them(spark):
    df = spark.createDataFrame([("  $GME -- now!\n",), ("\u212aaf\u00e9 a_1",), ("?!",)], "body string")
    assert [r.words for r in df.select(strip_non_word("body").alias("words")).collect()] == ["GME now", "af a_1", ""]


# A plain-Python restatement of the cleaning rules, used as a model.
SPACE = " \t\n\x0b\f\r"


def _model(body, stop):
    text = body or ""
    text = re.sub(rf"@[^{SPACE}]+", "", text)
    text = re.sub(rf"http[^{SPACE}]+", "", text)
    text = re.sub(r"[^A-Za-z0-9_]+", " ", text)
    return " ".join(t for t in text.lower().split(" ") if t and t not in stop)


PIECES = ["AAPL", "aapl", "$TSLA", "@bob", "me@x.com", "http://a.b/C", "HTTP://A.B", "https", "http",
          "café", "naïve", "\U0001F680", "BRK-B", "VXT.A", "it", "IS", "a_b", "42", " ", "\t", "\n", "!!", "-", "."]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=10).map("".join), min_size=1, max_size=10))
def test_cleaning_matches_a_plain_model(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r.final for r in df.select(join_tokens(clean_tokens(F.col("body"), STOP)).alias("final")).collect()]
    assert got == [_model(b, set(STOP)) for b in bodies]
