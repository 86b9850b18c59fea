"""Job entry points: each takes a session and a data folder and returns a DataFrame.

The data folder holds the input tables (see :mod:`tickerpulse.sources.tables`).
Jobs that store results write under the session's shared folder
(``spark.checkpoint.dir``), each run in a new sub-folder, and return what
they stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.config import run_dir
from tickerpulse.functions.text import strip_handles, strip_links
from tickerpulse.functions.times import wall_date
from tickerpulse.operators import decode as D
from tickerpulse.operators import polls as P
from tickerpulse.operators import health
from tickerpulse.operators import rollups as R
from tickerpulse.operators import studies
from tickerpulse.operators import symbols as S
from tickerpulse.operators import vocabulary
from tickerpulse.operators.cleaning import clean_comment_text, comment_tokens, with_final
from tickerpulse.operators.forum import comment_records
from tickerpulse.operators.lateness import late_messages as late
from tickerpulse.operators.ordering import global_ordinal
from tickerpulse.operators.scorers import lexicon_scorer_factory
from tickerpulse.operators.sentiment import lexicon_sentiment, scorer_udf
from tickerpulse.operators.session import in_session
from tickerpulse.operators.spellings import symbol_spellings
from tickerpulse.operators.versions import comment_versions
from tickerpulse.operators.versions import latest_forum_comments as latest_forum_records
from tickerpulse.operators.versions import unique_comment_messages
from tickerpulse.plans import ingest as I
from tickerpulse.plans import mentions as M
from tickerpulse.plans import symbol_mentions as SM
from tickerpulse.plans.daily import run_daily
from tickerpulse.plans.inputs import Inputs
from tickerpulse.schemas import CALENDAR_FIELDS, HOURLY_ROLLUP, RESULT_COLUMNS, STORED_RESULT
from tickerpulse.sinks.messages import write_quarantine
from tickerpulse.sinks.result_table import ORDER_COL, read_table, upsert, upsert_mentions
from tickerpulse.sources.message_log import read_log
from tickerpulse.sources.tables import table_path
from tickerpulse.streaming import jobs as ST

# ---------------------------------------------------------------- messages


def decoded_comment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable comment messages as typed payload rows, repeats included."""
    out = run_dir(spark, "decode_comment_messages")
    inp = Inputs(spark, folder)
    write_quarantine(D.comment_quarantine(inp.comment_log).where("problem = 'malformed'"), f"{out}/malformed")
    return D.decode_comment_messages(inp.comment_log).drop("timestamp")


def decoded_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid quote messages as typed quotes, repeats included."""
    out = run_dir(spark, "decode_quote_messages")
    inp = Inputs(spark, folder)
    write_quarantine(D.quote_quarantine(inp.quote_log), f"{out}/quarantine")
    quotes = D.decode_quote_messages(inp.quote_log)
    return quotes.select("partition", "offset", "datetime", "ticker", "quote", *CALENDAR_FIELDS)


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages of both topics whose value is no JSON object, written as a quarantine."""
    inp = Inputs(spark, folder)
    path = f"{run_dir(spark, 'malformed_messages')}/quarantine"
    return write_quarantine(D.malformed_messages(inp.comment_log, inp.quote_log), path)


def invalid_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable comment messages that fail a check, written as a quarantine."""
    inp = Inputs(spark, folder)
    path = f"{run_dir(spark, 'invalid_comments')}/quarantine"
    return write_quarantine(D.invalid_comments(inp.comment_log), path)


def invalid_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable quote messages without usable ticker, time or price, as a quarantine."""
    inp = Inputs(spark, folder)
    path = f"{run_dir(spark, 'invalid_quotes')}/quarantine"
    return write_quarantine(D.invalid_quotes(inp.quote_log), path)


def unique_comments(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per comment id."""
    inp = Inputs(spark, folder)
    return unique_comment_messages(D.decode_comment_messages(inp.comment_log)).select(
        "id", "partition", "offset", "author", "created_est", "score", "permalink", "body", "n_messages"
    )


def market_session_quotes(spark: SparkSession, folder: str, open_time: str = "09:30", close_time: str = "16:00") -> DataFrame:
    """Decoded quotes inside the regular weekday session, bounds inclusive."""
    inp = Inputs(spark, folder)
    quotes = D.decode_quote_messages(inp.quote_log)
    return quotes.where(in_session(F.col("datetime"), open_time, close_time)).select(
        "partition", "offset", "datetime", "ticker", "quote"
    )


# ---------------------------------------------------------------- comments


def cleaned_comment_text(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned text of every decoded comment message."""
    inp = Inputs(spark, folder)
    return clean_comment_text(D.decode_comment_messages(inp.comment_log), inp.stop_words)


def cleaned_comment_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct tokens of every decoded comment message."""
    inp = Inputs(spark, folder)
    return comment_tokens(D.decode_comment_messages(inp.comment_log), inp.stop_words)


def comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment of the current version of each comment."""
    inp = Inputs(spark, folder)
    latest = unique_comment_messages(D.decode_comment_messages(inp.comment_log))
    cleaned = with_final(latest, inp.stop_words)
    return cleaned.select("id", "final", lexicon_sentiment(F.col("final"), inp.lexicon).alias("sentiment"))


def custom_scorer_sentiment(spark: SparkSession, folder: str, make_scorer=None) -> DataFrame:
    """Sentiment of each current comment's cleaned text from a caller's Python scorer.

    ``make_scorer`` builds the scorer once per task. The default is the
    lexicon rule in plain Python, built from the folder's word tables.
    """
    inp = Inputs(spark, folder)
    make_scorer = make_scorer or lexicon_scorer_factory(inp.lexicon)
    latest = unique_comment_messages(D.decode_comment_messages(inp.comment_log))
    cleaned = with_final(latest, inp.stop_words)
    return cleaned.select("id", "final", scorer_udf(make_scorer)(F.col("final")).alias("sentiment"))


# ---------------------------------------------------------------- joins


def interval_quote_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote of a mentioned ticker within the minute up to the comment."""
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words)
    joined = M.interval_matches(comments, D.decode_quote_messages(inp.quote_log))
    return joined.select("id", "ticker", "created_est", "datetime", "quote")


def asof_quote(spark: SparkSession, folder: str) -> DataFrame:
    """Per comment and mentioned ticker, the latest quote of the minute up to the comment."""
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words)
    picked = M.asof_matches(comments, D.decode_quote_messages(inp.quote_log))
    return picked.select("id", "ticker", "created_est", "datetime", "quote")


def unpriced_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions of quoted tickers that found no quote in their window."""
    inp = Inputs(spark, folder)
    return M.unpriced_mentions(inp.comment_log, inp.quote_log, inp.stop_words)


def dedup_mentions_any_quote(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comment version and ticker with any one matching quote."""
    inp = Inputs(spark, folder)
    return M.dedup_mentions_any_quote(inp.comment_log, inp.quote_log, inp.stop_words)


# ---------------------------------------------------------------- flagship


def _store_priced(spark: SparkSession, rows: DataFrame, seen: DataFrame, job: str, inp: Inputs, table: str | None) -> DataFrame:
    """Quarantine bad messages, merge the rows into ``table`` (by default a new one) and read it back."""
    out = run_dir(spark, job)
    write_quarantine(D.comment_quarantine(inp.comment_log), f"{out}/quarantine/comments")
    write_quarantine(D.quote_quarantine(inp.quote_log), f"{out}/quarantine/quotes")
    table = table or f"{out}/table"
    upsert_mentions(spark, rows, seen, table)
    return read_table(spark, table, RESULT_COLUMNS, STORED_RESULT)


def priced_mentions(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Flagship: scored, priced mentions upserted by (id, ticker), read back.

    ``table`` is the path of a lasting table that later runs add to; without
    it, each run stores a table of its own.
    """
    inp = Inputs(spark, folder)
    rows = M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)
    seen = comment_versions(D.decode_comment_messages(inp.comment_log))
    return _store_priced(spark, rows, seen, "priced_mentions", inp, table)


def priced_mentions_hourly_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship under the hourly key: one row per ticker and Eastern quote hour.

    The latest comment (created_est, then id) of each hour wins.
    """
    inp = Inputs(spark, folder)
    rows = M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)
    key = ["ticker", "year", "month", "day", "hour"]
    for k in key:
        rows = rows.where(F.col(k).isNotNull())
    # The partition follows from the key; fields that make no date share one.
    day = F.coalesce(F.concat_ws("-", "year", "month", "day").try_cast("date"), F.lit(dt.date(1970, 1, 1)))
    rows = rows.withColumn("date", day).withColumn(ORDER_COL, F.struct("created_est", "id"))
    table = f"{run_dir(spark, 'priced_mentions_hourly_table')}/table"
    upsert(spark, rows, table, key=key, partition_col="date", cluster_cols=["ticker", "datetime"])
    return read_table(spark, table, RESULT_COLUMNS, STORED_RESULT)


def daily_session_run(
    spark: SparkSession,
    folder: str,
    day: dt.date = dt.date(2024, 11, 4),
    open_time: str = "09:30",
    close_time: str = "16:00",
    table: str | None = None,
) -> DataFrame:
    """The flagship for one weekday's regular session (comments 09:30-16:00 Eastern).

    The run ends with the session: comments after the close are not read
    into the result. Quotes from before the open may match. A weekend day gives no rows.
    ``table`` is the path of a lasting table, as in :func:`priced_mentions`.
    """
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words)
    comments = comments.where((wall_date(F.col("created_est")) == F.lit(day)) & in_session(F.col("created_est"), open_time, close_time))
    # A comment just after midnight can take a quote of the day before.
    quote_day = wall_date(F.col("datetime") + F.make_dt_interval(secs=F.lit(M.TOLERANCE_SECONDS)))
    near = (wall_date(F.col("datetime")) == F.lit(day)) | (quote_day == F.lit(day))
    rows = M.priced_rows(comments, D.decode_quote_messages(inp.quote_log).where(near), inp.lexicon)
    seen = comment_versions(D.decode_comment_messages(inp.comment_log)).where(F.col("date") == F.lit(day))
    return _store_priced(spark, rows, seen, "daily_session_run", inp, table)


def lasting_daily_runs(spark: SparkSession, folder: str, state: str | None = None, cuts: list[dt.datetime] | None = None) -> DataFrame:
    """Forum records and price polls, published and priced day by day into one lasting table.

    ``state`` is the folder that holds the table, the published messages and
    the marks; a later call goes on from there. Without it a new one is made.
    """
    inp = Inputs(spark, folder)
    state = state or run_dir(spark, "lasting_daily_runs")
    return run_daily(spark, inp.table("forum_comments"), inp.table("price_polls"), state, inp.stop_words, inp.lexicon, cuts)


# ---------------------------------------------------------------- price polls


def unpivot_price_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Long close prices per poll, bar and ticker; missing prices dropped."""
    rows = P.unpivot_price_polls(Inputs(spark, folder).table("price_polls"))
    return rows.select("poll_id", "datetime", "ticker", "quote", *CALENDAR_FIELDS)


def latest_bar_time(spark: SparkSession, folder: str) -> DataFrame:
    """Newest priced bar per poll and ticker."""
    return P.latest_bar_time(P.unpivot_price_polls(Inputs(spark, folder).table("price_polls")))


def revised_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars whose close changed between polls."""
    return P.revised_bars(P.unpivot_price_polls(Inputs(spark, folder).table("price_polls")))


def _ingest(spark: SparkSession, folder: str, per_ticker: bool, job: str) -> DataFrame:
    polls = Inputs(spark, folder).table("price_polls")
    rows = I.new_quotes(spark, polls, per_ticker=per_ticker)
    out = run_dir(spark, job)
    I.land_quotes(rows, f"{out}/landing")
    I.publish_landed_quotes(spark, f"{out}/landing", f"{out}/topic", f"{out}/checkpoint/publish")
    return rows


def quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bars newer than one global mark: landed as CSV per poll and date, published as messages."""
    return _ingest(spark, folder, False, "quote_ingest")


def quote_ingest_per_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Bars newer than their ticker's own mark: landed and published like quote_ingest."""
    return _ingest(spark, folder, True, "quote_ingest_per_ticker")


def bars_lost_to_global_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Bars kept by per-ticker marks but lost by the single global mark."""
    polls = Inputs(spark, folder).table("price_polls")
    per_ticker = I.new_quotes(spark, polls, per_ticker=True)
    global_mark = I.new_quotes(spark, polls, per_ticker=False)
    lost = per_ticker.join(global_mark.select("ticker", "datetime"), ["ticker", "datetime"], "left_anti")
    return lost.select("ticker", "datetime", "poll_id", "quote")


def quote_csv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Stream landing CSV files into quote messages; show each message as nine text fields."""
    polls = Inputs(spark, folder).table("price_polls")
    out = run_dir(spark, "quote_csv_publish")
    I.land_quotes(I.new_quotes(spark, polls), f"{out}/landing")
    I.publish_landed_quotes(spark, f"{out}/landing", f"{out}/topic", f"{out}/checkpoint/publish")
    return D.quote_monitor_rows(read_log(spark, f"{out}/topic"))


def priced_mentions_from_polls(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: polls -> ingestion -> published quote messages -> the flagship join."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "priced_mentions_from_polls")
    I.land_quotes(I.new_quotes(spark, inp.table("price_polls")), f"{out}/landing")
    I.publish_landed_quotes(spark, f"{out}/landing", f"{out}/topic", f"{out}/checkpoint/publish")
    quotes = D.decode_quote_messages(read_log(spark, f"{out}/topic"))
    rows = M.priced_rows(M.current_comments(inp.comment_log, inp.stop_words), quotes, inp.lexicon)
    table = f"{out}/table"
    upsert(spark, rows, table, key=["id", "ticker"], partition_col="date", cluster_cols=["ticker", "datetime", "id"])
    return read_table(spark, table, RESULT_COLUMNS, STORED_RESULT)


# ---------------------------------------------------------------- forum records


def comment_ingest(spark: SparkSession, folder: str, start: str = "2024-10-28 00:00:00") -> DataFrame:
    """Forum records -> comment messages keyed by id, with Eastern wall-clock times."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "comment_ingest")
    path = table_path(folder, "forum_comments")
    I.publish_comments(spark, path[:-1] + "[" + path[-1] + "]", out, start)
    return comment_records(inp.table("forum_comments"), start)


def latest_forum_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Newest record per forum comment id."""
    return latest_forum_records(Inputs(spark, folder).table("forum_comments"))


# ---------------------------------------------------------------- symbols


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-case symbols with listing counts and whether they can match a token."""
    inp = Inputs(spark, folder)
    return S.symbol_universe(inp.table("symbols"), inp.stop_words)


def symbol_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Scored mentions of listed symbols in every decodable comment message."""
    inp = Inputs(spark, folder)
    return SM.symbol_mentions(D.parse_comment_log(inp.comment_log), inp.table("symbols"), inp.stop_words, inp.lexicon)


# ---------------------------------------------------------------- summaries


def _priced(spark: SparkSession, folder: str) -> DataFrame:
    inp = Inputs(spark, folder)
    return M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)


def sentiment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and mean sentiment per ticker for each hour, day, week and month."""
    return R.sentiment_rollup(_priced(spark, folder))


def trending_tickers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most mentioned tickers of each hour, day, week and month."""
    return R.trending_tickers(R.sentiment_rollup(_priced(spark, folder)), k)


def mention_counts_by_ticker(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-span mentions, authors, mean sentiment, first and last mention per ticker."""
    return R.mention_counts_by_ticker(_priced(spark, folder))


def mentions_vs_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mentions and sentiment of each ticker next to its hourly price returns."""
    inp = Inputs(spark, folder)
    priced = M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)
    return R.mentions_vs_returns(priced, D.decode_quote_messages(inp.quote_log))


def sentiment_vs_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mentions and sentiment of each ticker next to its traded volume."""
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words)
    scored = comments.withColumn("sentiment", lexicon_sentiment(F.col("final"), inp.lexicon))
    scored = scored.withColumn("tokens", F.split("final", " "))
    return R.sentiment_vs_volume(scored, inp.table("price_polls"))


def _symbol_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Listed symbols named by the current version of each comment, with its sentiment."""
    inp = Inputs(spark, folder)
    comments = with_final(unique_comment_messages(D.decode_comment_messages(inp.comment_log)), inp.stop_words)
    scored = comments.withColumn("sentiment", lexicon_sentiment(F.col("final"), inp.lexicon))
    return studies.symbol_tokens(scored, inp.table("symbols"))


def rising_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Tickers with a larger share of an hour's mentions than of the day before."""
    return studies.rising_tickers(_symbol_tokens(spark, folder))


def co_mentioned_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of tickers that the same comments mention, with their overlap and sentiment."""
    return studies.co_mentioned_tickers(_symbol_tokens(spark, folder))


def mention_event_study(spark: SparkSession, folder: str) -> DataFrame:
    """Average price path from an hour before to an hour after mentions, by tone."""
    return studies.mention_event_study(_priced(spark, folder), D.decode_quote_messages(Inputs(spark, folder).quote_log))


def author_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Calls of each author, how many came true by the end of the day, and their mean gain."""
    return studies.author_track_record(_priced(spark, folder), D.decode_quote_messages(Inputs(spark, folder).quote_log))


def sentiment_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Daily result of buying praised tickers and selling criticised ones short on the next trading day."""
    return studies.sentiment_backtest(_priced(spark, folder), market_session_quotes(spark, folder))


def slang_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """How comments write each listed symbol; those mostly written as plain words are mostly ordinary speech."""
    inp = Inputs(spark, folder)
    comments = unique_comment_messages(D.decode_comment_messages(inp.comment_log))
    return symbol_spellings(comments.select(strip_links(strip_handles(F.col("body"))).alias("body")), inp.table("symbols"))


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the sentiment lexicon lacks, with the sentiment of the comments around them."""
    inp = Inputs(spark, folder)
    comments = with_final(unique_comment_messages(D.decode_comment_messages(inp.comment_log)), inp.stop_words)
    scored = comments.select("tokens", lexicon_sentiment(F.col("final"), inp.lexicon).alias("sentiment"))
    return vocabulary.lexicon_candidates(scored, inp.lexicon)


def ticker_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k words per Eastern day and ticker that set its comments apart from the rest of that day's."""
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words).select("id", wall_date(F.col("created_est")).alias("day"), "tokens")
    return vocabulary.ticker_keywords(comments, S.listed_symbols(inp.table("symbols")), k)


def thread_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Priced mentions per discussion thread and ticker."""
    return R.thread_mentions(_priced(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Comments, priced mentions, tickers and mean sentiment per author and Eastern day."""
    inp = Inputs(spark, folder)
    comments = M.current_comments(inp.comment_log, inp.stop_words)
    scored = comments.withColumn("sentiment", lexicon_sentiment(F.col("final"), inp.lexicon))
    priced = M.priced_rows(comments, D.decode_quote_messages(inp.quote_log), inp.lexicon)
    return R.author_activity(scored, priced)


def skew_safe_layout(spark: SparkSession, folder: str, max_records_per_file: int = 100_000) -> DataFrame:
    """Store priced mentions by date, hot tickers split over files, sorted for range reads."""
    rows = _priced(spark, folder)
    table = f"{run_dir(spark, 'skew_safe_layout')}/table"
    upsert(
        spark, rows, table, key=["id", "ticker"], partition_col="date",
        cluster_cols=["ticker", "datetime", "id"], max_records_per_file=max_records_per_file, unique_keys=True,
    )
    return read_table(spark, table, RESULT_COLUMNS, STORED_RESULT)


def ticker_history(
    spark: SparkSession,
    folder: str,
    ticker: str = "yolo",
    start: dt.datetime = dt.datetime(2024, 10, 28, 9, 30),
    end: dt.datetime = dt.datetime(2024, 11, 9, 0, 0),
) -> DataFrame:
    """One ticker's priced mentions in [start, end) Eastern, numbered in time order."""
    inp = Inputs(spark, folder)
    rows = M.priced_mentions(inp.comment_log, inp.quote_log, inp.stop_words, inp.lexicon)
    table = f"{run_dir(spark, 'ticker_history')}/table"
    upsert(spark, rows, table, key=["id", "ticker"], partition_col="date", cluster_cols=["ticker", "datetime", "id"])
    lo, hi = I.eastern_instant(spark, start), I.eastern_instant(spark, end)
    # Quotes lie at most a minute before their comment, so the comment dates of
    # the range bound the partitions to read; files are sorted by ticker, so
    # row groups of other tickers are skipped by their statistics.
    first_day = wall_date(lo)
    last_day = wall_date(hi + F.make_dt_interval(secs=F.lit(M.TOLERANCE_SECONDS)))
    stored = spark.read.schema(STORED_RESULT).parquet(table).where(F.col("date").between(first_day, last_day)).select(*RESULT_COLUMNS)
    picked = stored.where((F.col("ticker") == ticker.lower()) & (F.col("datetime") >= lo) & (F.col("datetime") < hi))
    picked = picked.select("id", "datetime", "created_est", "quote", "sentiment")
    numbered = global_ordinal(picked, ["datetime", "created_est", "id"])
    return numbered.select("ordinal", "id", "datetime", "created_est", "quote", "sentiment")


# ---------------------------------------------------------------- lateness


def late_messages(spark: SparkSession, folder: str, comment_delay_s: int = 3600, quote_delay_s: int = 7200) -> DataFrame:
    """Messages older than their topic's watermark at arrival (comments 1 h, quotes 2 h)."""
    inp = Inputs(spark, folder)
    comments = D.decode_comment_messages(inp.comment_log).select(
        F.lit("comments").alias("topic"), "timestamp", "partition", "offset", F.col("created_est").alias("event_time")
    )
    quotes = D.decode_quote_messages(inp.quote_log).select(
        F.lit("stocks").alias("topic"), "timestamp", "partition", "offset", F.col("datetime").alias("event_time")
    )
    return late(comments.unionByName(quotes), {"comments": comment_delay_s, "stocks": quote_delay_s})


def topic_health(spark: SparkSession, folder: str, comment_delay_s: int = 3600, quote_delay_s: int = 7200) -> DataFrame:
    """Hourly traffic, broken and repeated messages and arrival delays of both topics."""
    inp = Inputs(spark, folder)
    comments = health.topic_health(inp.comment_log, D.comment_times(inp.comment_log), comment_delay_s)
    return comments.unionByName(health.topic_health(inp.quote_log, D.quote_times(inp.quote_log), quote_delay_s))


def quote_topic_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Bars that the quote topic lost, that the price service does not know, or whose prices differ."""
    inp = Inputs(spark, folder)
    return health.quote_topic_audit(D.decode_quote_messages(inp.quote_log), P.unpivot_price_polls(inp.table("price_polls")))


def quote_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Every quote message as its nine text fields (bounded stream from the earliest offset)."""
    log = table_path(folder, "quote_log")
    return ST.quote_monitor(spark, log, run_dir(spark, "quote_monitor"))


# ---------------------------------------------------------------- streams


def symbol_mentions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """symbol_mentions as a bounded stream over the comment log, read back from its sink."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "symbol_mentions_stream")
    log = table_path(folder, "comment_log")
    query = ST.symbol_mentions_stream(
        spark, log, inp.table("symbols"), inp.stop_words, inp.lexicon, out
    )
    return query.result()


def quote_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Quote messages de-duplicated by ticker and minute within a two-hour watermark."""
    out = run_dir(spark, "quote_dedup_stream")
    log = table_path(folder, "quote_log")
    return ST.quote_dedup_stream(spark, log, out).result()


def interval_quote_join_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The interval join as a watermarked stream-stream join, read back from its sink."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "interval_quote_join_stream")
    return ST.interval_quote_join_stream(
        spark, table_path(folder, "comment_log"), table_path(folder, "quote_log"), inp.stop_words, out,
        tickers=ST.stored_tickers(inp.quote_log, f"{out}/tickers"),
    ).result()


def priced_mentions_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship as a stream with an upsert sink; the stored table read back."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "priced_mentions_stream")
    ST.priced_mentions_stream(
        spark, table_path(folder, "comment_log"), table_path(folder, "quote_log"),
        inp.stop_words, inp.lexicon, f"{out}/table", f"{out}/checkpoint",
        tickers=ST.stored_tickers(inp.quote_log, f"{out}/tickers"),
    ).awaitTermination()
    return read_table(spark, f"{out}/table", RESULT_COLUMNS, STORED_RESULT)


def sentiment_rollup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mentions and mean sentiment per ticker, maintained by the priced stream."""
    inp = Inputs(spark, folder)
    out = run_dir(spark, "sentiment_rollup_stream")
    ST.priced_mentions_stream(
        spark, table_path(folder, "comment_log"), table_path(folder, "quote_log"),
        inp.stop_words, inp.lexicon, f"{out}/table", f"{out}/checkpoint", rollup_table=f"{out}/rollup",
        tickers=ST.stored_tickers(inp.quote_log, f"{out}/tickers"),
    ).awaitTermination()
    return read_table(spark, f"{out}/rollup", ["window_start", "window_end", "ticker", "mentions", "avg_sentiment"], HOURLY_ROLLUP)
