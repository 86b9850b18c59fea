import datetime as dt

from tickerpulse.plans.ingest import new_quotes
from tickerpulse.operators import polls as P

NAN = float("nan")
SCHEMA = ("poll_id bigint, polled_at timestamp, datetime timestamp, "
          "bars array<struct<ticker:string,open:double,high:double,low:double,close:double,volume:bigint>>")


def bar(ticker, close):
    return (ticker, close, close, close, close, None if close != close else 10)


def polls_df(spark):
    # Made-up polls of one session (times in UTC; 13:30 UTC is 09:30 Eastern).
    t930, t931 = dt.datetime(2024, 10, 28, 13, 30), dt.datetime(2024, 10, 28, 13, 31)
    p1, p2 = dt.datetime(2024, 10, 28, 13, 31, 5), dt.datetime(2024, 10, 28, 13, 32, 5)
    rows = [
        (1, p1, t930, [bar("AAPL", 1.0), bar("TSLA", NAN)]),
        (2, p2, t930, [bar("AAPL", 1.5), bar("TSLA", 2.0)]),
        (2, p2, t931, [bar("AAPL", 3.0), bar("TSLA", 4.0)]),
        (3, dt.datetime(2024, 10, 28, 13, 33, 5), t931, [bar("AAPL", NAN), bar("TSLA", NAN)]),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_global_mark_drops_revised_and_lagging(spark):
    got = sorted((r.datetime.minute, r.ticker, r.quote, r.poll_id) for r in new_quotes(spark, polls_df(spark)).collect())
    assert got == [(30, "aapl", 1.0, 1), (31, "aapl", 3.0, 2), (31, "tsla", 4.0, 2)]


def test_per_ticker_mark_keeps_lagging_bar(spark):
    got = sorted((r.datetime.minute, r.ticker, r.quote) for r in new_quotes(spark, polls_df(spark), per_ticker=True).collect())
    assert got == [(30, "aapl", 1.0), (30, "tsla", 2.0), (31, "aapl", 3.0), (31, "tsla", 4.0)]


def test_unpivot_parts_and_revisions(spark):
    rows = P.unpivot_price_polls(polls_df(spark))
    first = rows.where("poll_id = 1").collect()
    assert len(first) == 1 and (first[0].hour, first[0].minute, first[0].ticker) == (9, 30, "aapl")
    revised = P.revised_bars(rows).collect()
    assert [(r.ticker, r.n_values, r.first_quote, r.last_quote) for r in revised] == [("aapl", 2, 1.0, 1.5)]
    latest = {(r.poll_id, r.ticker): r.latest.minute for r in P.latest_bar_time(rows).collect()}
    assert latest == {(1, "aapl"): 30, (2, "aapl"): 31, (2, "tsla"): 31}


def test_csv_publisher_reads_no_file_twice(spark, scratch_dir):
    from tickerpulse.plans.ingest import land_quotes, publish_landed_quotes

    rows = new_quotes(spark, polls_df(spark))
    landing, topic, ck = f"{scratch_dir}/landing", f"{scratch_dir}/topic", f"{scratch_dir}/ck"
    land_quotes(rows.where("poll_id = 1"), landing)
    publish_landed_quotes(spark, landing, topic, ck)
    publish_landed_quotes(spark, landing, topic, ck)  # restart with nothing new
    assert spark.read.parquet(topic).count() == 1
    land_quotes(rows.where("poll_id = 2"), landing)
    publish_landed_quotes(spark, landing, topic, ck)
    assert spark.read.parquet(topic).count() == 3
