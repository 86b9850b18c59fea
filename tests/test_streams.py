"""Streams equal their batch jobs, whatever the micro-batch boundaries."""

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import comment, messages, quote
from tickerpulse.config import shared_dir
from tickerpulse.operators.cleaning import with_final
from tickerpulse.operators.decode import decode_comment_messages, decode_quote_messages, parse_comment_log
from tickerpulse.plans import jobs as J
from tickerpulse.plans import symbol_mentions as SM
from tickerpulse.plans.ingest import publish_comments
from tickerpulse.plans.inputs import Inputs
from tickerpulse.plans.mentions import interval_matches
from tickerpulse.sinks.result_table import read_table
from tickerpulse.schemas import FORUM_RECORD, HOURLY_ROLLUP, RESULT_COLUMNS, STORED_RESULT
from tickerpulse.streaming import jobs as ST


def _split_log(log, folder, parts):
    # Arrival-ordered slices, one file each, to force several micro-batches.
    ranked = log.withColumn("_k", F.pmod(F.col("offset"), F.lit(parts)))
    for k in range(parts):
        ranked.where(F.col("_k") == k).drop("_k").coalesce(1).write.parquet(f"{folder}/part-{k:03d}")


def test_symbol_stream_equals_batch_under_splits(spark, sf001, scratch_dir):
    inp = Inputs(spark, sf001)
    batch = SM.symbol_mentions(parse_comment_log(inp.comment_log), inp.table("symbols"), inp.stop_words, inp.lexicon)
    expected = sorted(tuple(r) for r in batch.collect())
    for parts in (1, 3):
        src = f"{scratch_dir}/log{parts}"
        _split_log(inp.comment_log, src, parts)
        out = f"{scratch_dir}/out{parts}"
        ST.symbol_mentions_stream(spark, f"{src}/*", inp.table("symbols"), inp.stop_words, inp.lexicon, out, max_files_per_trigger=1).awaitTermination()
        got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/sink").collect())
        assert got == expected


def test_redelivered_message_emits_nothing(spark, scratch_dir):
    symbols = spark.createDataFrame([("AAPL",)], "symbol string")
    first = messages(spark, [comment("c1", "2024-10-28 10:00:00", "AAPL up")])
    first.write.parquet(f"{scratch_dir}/src/part-000")
    out = f"{scratch_dir}/out"
    ST.symbol_mentions_stream(spark, f"{scratch_dir}/src/*", symbols, [], _lex(), out).awaitTermination()
    first.write.parquet(f"{scratch_dir}/src/part-001")  # the same message delivered again
    ST.symbol_mentions_stream(spark, f"{scratch_dir}/src/*", symbols, [], _lex(), out).awaitTermination()
    assert spark.read.parquet(f"{out}/sink").count() == 1


def test_stream_takes_a_streaming_dataframe(spark, scratch_dir):
    symbols = spark.createDataFrame([("AAPL",)], "symbol string")
    log = messages(spark, [comment("c1", "2024-10-28 10:00:00", "AAPL up"), comment("c2", "2024-10-28 10:00:00", "nothing")])
    log.write.parquet(f"{scratch_dir}/src")
    subscribed = spark.readStream.schema(log.schema).parquet(f"{scratch_dir}/src")
    run = ST.symbol_mentions_stream(spark, subscribed, symbols, [], _lex(), f"{scratch_dir}/out")
    assert [r.id for r in run.result().collect()] == ["c1"]


def test_published_comments_keep_the_order_of_their_versions(spark, scratch_dir):
    # Made-up records: one comment fetched twice, the newer version listed first.
    rows = [("a", ("u", "n"), 1730124000.0, score, "/c/a/", "text", "t3_x", "f", dt.datetime(2024, 10, 28, hour)) for score, hour in ((9, 20), (1, 15))]
    spark.createDataFrame(rows, FORUM_RECORD).write.parquet(f"{scratch_dir}/forum")
    publish_comments(spark, f"{scratch_dir}/forum", f"{scratch_dir}/out", "2024-10-28 00:00:00")
    sent = spark.read.parquet(f"{scratch_dir}/out/topic").orderBy("timestamp").collect()
    assert [json.loads(bytes(r.value))["score"] for r in sent] == [1, 9]


def _lex():
    from helpers import CASE_LEXICON

    return CASE_LEXICON


def test_priced_stream_equals_batch(spark, sf001):
    stream = J.priced_mentions_stream(spark, sf001)
    batch = J.priced_mentions(spark, sf001)
    assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0


def test_late_quote_pair_is_dropped(spark, scratch_dir):
    # Both streams reach 14:00; later a pair from 11:00 (beyond the watermark) and one from 13:30 arrive.
    c1 = messages(spark, [comment("a", "2024-10-28 14:00:00", "AAPL")])
    q1 = messages(spark, [quote("2024-10-28 14:00:00-04:00", "aapl", 1)], topic="stocks")
    c2 = messages(spark, [comment("b", "2024-10-28 11:00:00", "AAPL"), comment("c", "2024-10-28 13:30:00", "AAPL")])
    q2 = messages(spark, [quote("2024-10-28 11:00:00-04:00", "aapl", 2), quote("2024-10-28 13:30:00-04:00", "aapl", 3)], topic="stocks")
    cs, qs, out = f"{scratch_dir}/c", f"{scratch_dir}/q", f"{scratch_dir}/o"

    def run():
        ST.priced_mentions_stream(spark, f"{cs}/*", f"{qs}/*", [], _lex(), f"{out}/table", f"{out}/ck").awaitTermination()

    c1.write.parquet(f"{cs}/p0")
    q1.write.parquet(f"{qs}/p0")
    run()
    run()  # an empty run lets the watermark advance past the first batch
    c2.write.parquet(f"{cs}/p1")
    q2.write.parquet(f"{qs}/p1")
    run()
    ids = sorted(r.id for r in read_table(spark, f"{out}/table", RESULT_COLUMNS).collect())
    assert ids == ["a", "c"]


def _priced(spark, scratch, **options):
    ST.priced_mentions_stream(
        spark, f"{scratch}/c/*", f"{scratch}/q/*", [], _lex(), f"{scratch}/o/table", f"{scratch}/o/ck", rollup_table=f"{scratch}/o/hours", **options
    ).awaitTermination()
    table = read_table(spark, f"{scratch}/o/table", RESULT_COLUMNS, STORED_RESULT).collect()
    hours = spark.read.schema(HOURLY_ROLLUP).parquet(f"{scratch}/o/hours").collect()
    return sorted((r.id, r.ticker, r.quote, r.body) for r in table), sorted((r.window_start.hour, r.ticker, r.mentions) for r in hours)


@pytest.mark.parametrize("salts", [1, 3])
def test_edit_takes_out_the_tickers_it_drops(spark, scratch_dir, salts):
    def send(n, comments, quotes):
        at = dt.datetime(2024, 10, 28, 18, n, tzinfo=dt.timezone.utc)
        messages(spark, comments, start=at).withColumn("offset", F.col("offset") + 10 * n).write.parquet(f"{scratch_dir}/c/p{n}")
        messages(spark, quotes, topic="stocks", start=at).write.parquet(f"{scratch_dir}/q/p{n}")

    send(0, [comment("a", "2024-10-28 14:00:00", "AAPL and TSLA"), comment("b", "2024-10-28 14:00:30", "tsla")],
         [quote("2024-10-28 14:00:00-04:00", "aapl", 1), quote("2024-10-28 14:00:00-04:00", "tsla", 2)])
    assert _priced(spark, scratch_dir, salts=salts) == (
        [("a", "aapl", 1.0, "AAPL and TSLA"), ("a", "tsla", 2.0, "AAPL and TSLA"), ("b", "tsla", 2.0, "tsla")], [(18, "aapl", 1), (18, "tsla", 2)]
    )
    # The edit of "a" names one ticker less; a quote from just before "b" arrives after its comment.
    send(1, [comment("a", "2024-10-28 14:00:00", "only TSLA")], [quote("2024-10-28 14:00:20-04:00", "tsla", 3)])
    assert _priced(spark, scratch_dir, salts=salts) == ([("a", "tsla", 2.0, "only TSLA"), ("b", "tsla", 3.0, "tsla")], [(18, "tsla", 2)])
    # Now no comment names a ticker: the day is empty.
    send(2, [comment("a", "2024-10-28 14:00:00", "none"), comment("b", "2024-10-28 14:00:30", None)], [])
    assert _priced(spark, scratch_dir, salts=salts) == ([], [])


def test_join_state_holds_no_comment_text(spark, sf001):
    log = f"{sf001}/comment_log.parquet"
    joined = ST.interval_join_stream(spark, log, f"{sf001}/quote_log.parquet", [])
    assert not {"body", "final", "author", "permalink"} & set(joined.columns)


def test_join_state_holds_only_quoted_tickers(spark, sf001):
    J.priced_mentions_stream(spark, sf001)
    checkpoint = max(glob.glob(f"{shared_dir(spark).removeprefix('file://')}/tickerpulse/priced_mentions_stream/*/checkpoint"), key=os.path.getmtime)
    operators = spark.read.format("state-metadata").load(checkpoint)
    join = operators.where("operatorName = 'symmetricHashJoin'").first().operatorId
    read = spark.read.format("statestore").option("operatorId", join).option("batchId", 0)
    held = {r.ticker for r in read.option("joinSide", "left").load(checkpoint).select("value.ticker").distinct().collect()}
    quoted = {r.ticker for r in decode_quote_messages(Inputs(spark, sf001).quote_log).select("ticker").distinct().collect()}
    assert held and held <= quoted


def test_hourly_stream_rollup_equals_batch(spark, sf001):
    hour = F.date_trunc("hour", "created_est").alias("window_start")
    batch = J.priced_mentions(spark, sf001).groupBy(hour, "ticker").agg(F.count("*").alias("n"), F.round(F.avg("sentiment"), 9).alias("mean"))
    stream = J.sentiment_rollup_stream(spark, sf001).select("window_start", "ticker", F.col("mentions").alias("n"), F.round("avg_sentiment", 9).alias("mean"))
    assert sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_interval_stream_equals_batch_over_all_versions(spark, sf001):
    inp = Inputs(spark, sf001)
    comments = with_final(decode_comment_messages(inp.comment_log).where("trim(id) != ''"), inp.stop_words)
    columns = ["id", "ticker", "created_est", "datetime", "quote"]
    batch = interval_matches(comments, decode_quote_messages(inp.quote_log)).select(*columns).distinct()
    stream = J.interval_quote_join_stream(spark, sf001).select(*columns).distinct()
    assert batch.count() > 0 and sorted(map(tuple, stream.collect())) == sorted(map(tuple, batch.collect()))


def test_quote_stream_keeps_one_per_ticker_and_minute(spark, scratch_dir):
    sent = [quote(f"2024-10-28 14:0{m}:00-04:00", t, p) for m, t, p in ((0, "aapl", 1), (0, "AAPL", 2), (1, "aapl", 1), (0, "tsla", 5))]
    messages(spark, sent, topic="stocks").write.parquet(f"{scratch_dir}/q/p0")
    ST.quote_dedup_stream(spark, f"{scratch_dir}/q/*", f"{scratch_dir}/o").result()
    messages(spark, sent[2:], topic="stocks").write.parquet(f"{scratch_dir}/q/p1")  # delivered again
    rows = ST.quote_dedup_stream(spark, f"{scratch_dir}/q/*", f"{scratch_dir}/o").result().collect()
    assert sorted((r.ticker, r.datetime.minute) for r in rows) == [("aapl", 0), ("aapl", 1), ("tsla", 0)]
