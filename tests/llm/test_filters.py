from pyspark.sql import functions as F

from tickerpulse.llm import filters, line_dedup
from tickerpulse.llm.filters import likely
from tickerpulse.llm.line_dedup import drop_repeated_lines


def test_filter_keeps_every_wanted_row_and_few_others(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("id"), F.lit("text").alias("bitmap_bits"))
    wanted = rows.where("id is null or id % 50 = 0").select(F.col("id").alias("key"))
    kept = likely(rows, "id", wanted, "key")
    assert kept.columns == rows.columns
    assert kept.where("id is null or id % 50 = 0").count() == 2_000
    assert kept.count() < 12_000


def test_full_filter_loses_nothing(spark, monkeypatch):
    monkeypatch.setattr(filters, "MAX_BITMAPS", 1)
    rows = spark.range(200_000)
    assert likely(rows, "id", rows.where("id % 2 = 0")).where("id % 2 = 0").count() == 100_000


def test_only_suspect_lines_are_compared_with_their_text(spark, monkeypatch):
    sent = []
    monkeypatch.setattr(line_dedup, "likely", lambda *args: sent.append(likely(*args)) or sent[-1])
    # Made-up lines of ten words; the last document repeats one of them but for a word.
    texts = [(i, " ".join(f"w{i * 10 + k}" for k in range(10))) for i in range(400)]
    texts.append((400, texts[7][1].replace("w79", "other")))
    shorter = drop_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string"))
    assert [r.doc_id for r in shorter.where("lines_dropped > 0").collect()] == [400]
    assert 2 <= sent[0].count() < 40
