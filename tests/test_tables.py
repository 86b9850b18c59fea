import datetime as dt
import glob

from pyspark.sql import functions as F

from tickerpulse.operators.ordering import global_ordinal, running_max_before
from tickerpulse.operators.session import in_session
from tickerpulse.sinks.result_table import ORDER_COL, read_table, upsert

COLS = "id string, ticker string, created_est timestamp, v double, date date"


def _rows(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return df.withColumn(ORDER_COL, F.struct("created_est", "v"))


def test_upsert_is_idempotent_and_keyed(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    t = dt.datetime(2024, 10, 28, 14, 0)
    d = dt.date(2024, 10, 28)
    batch1 = _rows(spark, [("a", "x", t, 1.0, d), ("b", "x", t, 2.0, d)])
    batch2 = _rows(spark, [("a", "x", t, 5.0, d), ("c", "y", t, 3.0, dt.date(2024, 10, 29))])
    upsert(spark, batch1, path, ["id", "ticker"], "date", ["ticker", "created_est"])
    upsert(spark, batch2, path, ["id", "ticker"], "date", ["ticker", "created_est"])
    first = sorted(tuple(r) for r in read_table(spark, path, ["id", "ticker", "v"]).collect())
    assert first == [("a", "x", 5.0), ("b", "x", 2.0), ("c", "y", 3.0)]
    # Replaying both batches, in any order, changes nothing.
    upsert(spark, batch2, path, ["id", "ticker"], "date", ["ticker", "created_est"])
    upsert(spark, batch1, path, ["id", "ticker"], "date", ["ticker", "created_est"])
    again = sorted(tuple(r) for r in read_table(spark, path, ["id", "ticker", "v"]).collect())
    assert again == first
    assert not glob.glob(f"{path}/_staging/*")


def test_hot_ticker_split_over_sorted_files(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    t = dt.datetime(2024, 10, 28, 14, 0)
    rows = [(f"id{i}", "hot" if i % 3 else f"t{i % 7}", t + dt.timedelta(seconds=i), float(i), dt.date(2024, 10, 28)) for i in range(900)]
    upsert(spark, _rows(spark, rows), path, ["id", "ticker"], "date", ["ticker", "created_est"], max_records_per_file=100)
    files = glob.glob(f"{path}/date=2024-10-28/*.parquet")
    hot_files = 0
    for f in files:
        part = spark.read.parquet(f).collect()
        keys = [(r.ticker, r.created_est) for r in part]
        assert keys == sorted(keys)
        hot_files += any(r.ticker == "hot" for r in part)
    assert hot_files > 1
    assert read_table(spark, path, ["id"]).count() == 900


def test_global_ordinal_and_running_max(spark):
    rows = [(i % 5, i, float((i * 37) % 11)) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, k int, v double")
    numbered = sorted((r.k, r.ordinal) for r in global_ordinal(df, ["k"]).collect())
    assert numbered == [(i, i + 1) for i in range(300)]
    scanned = {(r.g, r.k): r.seen for r in running_max_before(df, "g", ["k"], "v", "seen").collect()}
    best = {}
    for g, k, v in rows:
        assert scanned[(g, k)] == best.get(g)
        best[g] = v if best.get(g) is None else max(best[g], v)


def test_market_session_bounds(spark):
    times = [dt.datetime(2024, 10, 28, 13, 29), dt.datetime(2024, 10, 28, 13, 30), dt.datetime(2024, 10, 28, 20, 0),
             dt.datetime(2024, 10, 28, 20, 1), dt.datetime(2024, 11, 2, 16, 0), dt.datetime(2024, 11, 4, 14, 30)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = [r.ok for r in df.select(in_session(F.col("t")).alias("ok")).collect()]
    assert got == [False, True, True, False, False, True]


def test_result_table_ddl_and_symbol_csv(spark, scratch_dir):
    from tickerpulse.sinks.result_table import create_result_table, drop_result_table
    from tickerpulse.sources.symbols import read_symbol_csv

    create_result_table(spark, "priced_mentions_check", f"{scratch_dir}/table")
    assert "sentiment" in spark.table("priced_mentions_check").columns
    drop_result_table(spark, "priced_mentions_check")
    filled = _rows(spark, [("a", "x", dt.datetime(2024, 10, 28, 14, 0), 1.0, dt.date(2024, 10, 28))]).drop(ORDER_COL)
    filled.write.partitionBy("date").parquet(f"{scratch_dir}/filled")
    create_result_table(spark, "priced_mentions_check", f"{scratch_dir}/filled")
    assert [r.id for r in spark.table("priced_mentions_check").collect()] == ["a"]
    drop_result_table(spark, "priced_mentions_check")
    assert not spark.catalog.tableExists("priced_mentions_check")
    with open(f"{scratch_dir}/symbols.csv", "w") as f:
        f.write("symbol,name\nAAPL,Apple\nIT ,Itheron\n")
    symbols = read_symbol_csv(spark, f"{scratch_dir}/symbols.csv")
    assert [r.symbol for r in symbols.collect()] == ["AAPL", "IT "]


def test_flagship_replay_leaves_table_unchanged(spark, sf001, scratch_dir):
    from tickerpulse.plans import mentions as M
    from tickerpulse.plans.inputs import Inputs
    from tickerpulse.schemas import RESULT_COLUMNS

    inp = Inputs(spark, sf001)
    rows = M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)
    path = f"{scratch_dir}/priced"
    args = dict(key=["id", "ticker"], partition_col="date", cluster_cols=["ticker", "datetime", "id"])
    upsert(spark, rows, path, unique_keys=True, **args)
    first = read_table(spark, path, RESULT_COLUMNS).collect()
    # Replay all of it, then a part of it.
    upsert(spark, rows, path, **args)
    upsert(spark, rows.where(F.pmod(F.hash("id"), F.lit(3)) == 0), path, **args)
    again = read_table(spark, path, RESULT_COLUMNS)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first))


def _write_folder(spark, folder, comments, quotes, hour=14):
    """A made-up data folder with the job's input tables; comments arrive from ``hour`` UTC on."""
    from helpers import CASE_MODIFIERS, CASE_VALENCE, messages

    messages(spark, comments, start=dt.datetime(2024, 10, 30, hour, tzinfo=dt.timezone.utc)).write.parquet(f"{folder}/comment_log.parquet")
    messages(spark, quotes, topic="stocks").write.parquet(f"{folder}/quote_log.parquet")
    spark.createDataFrame([("is",)], "word string").write.parquet(f"{folder}/stopwords.parquet")
    spark.createDataFrame(list(CASE_VALENCE.items()), "word string, valence double").write.parquet(f"{folder}/lexicon.parquet")
    spark.createDataFrame(list(CASE_MODIFIERS.items()), "word string, kind string").write.parquet(f"{folder}/modifiers.parquet")


def test_hourly_key_keeps_the_later_comment(spark, scratch_dir):
    from helpers import comment, quote
    from tickerpulse.plans import jobs as J

    folder = f"{scratch_dir}/data"
    _write_folder(
        spark, folder,
        [comment("c1", "2024-10-28 10:05:00", "AAPL good"), comment("c2", "2024-10-28 10:40:00", "AAPL bad")],
        [quote("2024-10-28 10:05:00-04:00", "aapl", 100), quote("2024-10-28 10:40:00-04:00", "aapl", 101)],
    )
    by_comment = sorted((r.id, r.quote) for r in J.priced_mentions(spark, folder).collect())
    hourly = [(r.id, r.quote, r.hour) for r in J.priced_mentions_hourly_table(spark, folder).collect()]
    assert by_comment == [("c1", 100.0), ("c2", 101.0)]
    assert hourly == [("c2", 101.0, 10)]


def test_daily_session_bounds_and_weekend(spark, scratch_dir):
    from helpers import comment, quote
    from tickerpulse.plans import jobs as J

    folder = f"{scratch_dir}/data"
    _write_folder(
        spark, folder,
        [comment("open", "2024-11-04 09:30:00", "AAPL"), comment("close", "2024-11-04 16:00:00", "AAPL"),
         comment("after", "2024-11-04 16:00:01", "AAPL"), comment("sat", "2024-11-02 12:00:00", "AAPL")],
        [quote("2024-11-04 09:29:00-05:00", "aapl", 1), quote("2024-11-04 16:00:00-05:00", "aapl", 2),
         quote("2024-11-02 12:00:00-04:00", "aapl", 3)],
    )
    weekday = sorted((r.id, r.quote) for r in J.daily_session_run(spark, folder).collect())
    assert weekday == [("close", 2.0), ("open", 1.0)]
    assert J.daily_session_run(spark, folder, day=dt.date(2024, 11, 2)).count() == 0


def test_hourly_table_takes_odd_calendar_fields(spark, sf001, scratch_dir):
    """A made-up quote whose day is 0 gives a row instead of ending the job."""
    import datetime as dt

    from helpers import comment, messages, quote
    from tickerpulse.plans import jobs

    odd = quote("2024-10-28 10:00:00-04:00", "wxyz", "1.5") | {"day": "0"}
    messages(spark, [odd], topic="stocks", start=dt.datetime(2024, 10, 28, 14, 0)).write.parquet(f"{scratch_dir}/quote_log.parquet")
    messages(spark, [comment("a", "2024-10-28 10:00:30", "WXYZ up")]).write.parquet(f"{scratch_dir}/comment_log.parquet")
    for words in ("lexicon", "modifiers", "stopwords"):
        spark.read.parquet(f"{sf001}/{words}.parquet").write.parquet(f"{scratch_dir}/{words}.parquet")
    assert [(r.ticker, r.day) for r in jobs.priced_mentions_hourly_table(spark, scratch_dir).collect()] == [("wxyz", 0)]


def test_lasting_table_follows_the_newest_version(spark, scratch_dir):
    """Made-up comments: edits that drop a ticker or move the date, then replays of old messages."""
    from helpers import comment, quote
    from tickerpulse.plans import jobs as J

    quotes = [quote(f"2024-10-{day} 10:00:00-04:00", t, p) for day in (28, 29) for t, p in (("aapl", 1), ("tsla", 2))]
    old = [comment("edit", "2024-10-28 10:00:10", "AAPL"), comment("moved", "2024-10-28 10:00:20", "AAPL TSLA"), comment("empty", "2024-10-28 10:00:30", "TSLA")]
    new = [comment("edit", "2024-10-29 10:00:10", "TSLA"), comment("moved", "2024-10-29 10:00:20", "AAPL"), comment("empty", "2024-10-28 10:00:30", "nothing")]
    _write_folder(spark, f"{scratch_dir}/old", old, quotes, hour=14)
    _write_folder(spark, f"{scratch_dir}/new", new, quotes, hour=15)
    _write_folder(spark, f"{scratch_dir}/all", old + new, quotes, hour=14)
    table = f"{scratch_dir}/table"

    def run(name, into=table):
        rows = J.priced_mentions(spark, f"{scratch_dir}/{name}", into).collect()
        return sorted((r.id, r.ticker, r.created_est.day) for r in rows)

    assert run("old") == [("edit", "aapl", 28), ("empty", "tsla", 28), ("moved", "aapl", 28), ("moved", "tsla", 28)]
    latest = [("edit", "tsla", 29), ("moved", "aapl", 29)]
    assert run("new") == latest  # the first date lost all its rows
    assert run("old") == latest
    assert run("new") == latest
    assert run("all", None) == latest
    assert not glob.glob(f"{table}/_staging/*")
