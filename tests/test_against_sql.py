"""Every job against SQL that states its result, on sf0.01 and on the odd tables."""

import pytest

from oracle import compare
from tickerpulse.plans import jobs as J
from tickerpulse.plans import mentions_sql as MS
from tickerpulse.plans import other_sql as OS
from tickerpulse.plans import polls_sql as PS

PAIRS = [
    (J.decoded_comment_messages, MS.DECODE_COMMENT_MESSAGES_SQL),
    (J.decoded_quote_messages, MS.DECODE_QUOTE_MESSAGES_SQL),
    (J.malformed_messages, MS.MALFORMED_MESSAGES_SQL),
    (J.invalid_comments, MS.INVALID_COMMENTS_SQL),
    (J.invalid_quotes, MS.INVALID_QUOTES_SQL),
    (J.quote_monitor, MS.QUOTE_MONITOR_SQL),
    (J.unique_comments, MS.UNIQUE_COMMENT_MESSAGES_SQL),
    (J.market_session_quotes, MS.MARKET_SESSION_FILTER_SQL),
    (J.late_messages, OS.LATE_MESSAGES_SQL),
    (J.cleaned_comment_text, MS.CLEAN_COMMENT_TEXT_SQL),
    (J.cleaned_comment_tokens, MS.COMMENT_TOKENS_SQL),
    (J.comment_sentiment, MS.COMMENT_SENTIMENT_SQL),
    (J.custom_scorer_sentiment, MS.COMMENT_SENTIMENT_SQL),
    (J.interval_quote_join, MS.INTERVAL_QUOTE_JOIN_SQL),
    (J.asof_quote, MS.ASOF_QUOTE_SQL),
    (J.unpriced_mentions, MS.UNPRICED_MENTIONS_SQL),
    (J.priced_mentions, MS.PRICED_MENTIONS_SQL),
    (J.priced_mentions_hourly_table, MS.PRICED_MENTIONS_HOURLY_TABLE_SQL),
    (J.daily_session_run, MS.DAILY_SESSION_RUN_SQL),
    (J.sentiment_rollup, OS.SENTIMENT_ROLLUP_SQL),
    (J.trending_tickers, OS.TRENDING_TICKERS_SQL),
    (J.mention_counts_by_ticker, OS.MENTION_COUNTS_BY_TICKER_SQL),
    (J.mentions_vs_returns, OS.MENTIONS_VS_RETURNS_SQL),
    (J.thread_mentions, OS.THREAD_MENTIONS_SQL),
    (J.author_activity, OS.AUTHOR_ACTIVITY_SQL),
    (J.skew_safe_layout, OS.SKEW_SAFE_LAYOUT_SQL),
    (J.ticker_history, OS.TICKER_HISTORY_SQL),
    (J.unpivot_price_polls, PS.UNPIVOT_PRICE_POLLS_SQL),
    (J.latest_bar_time, PS.LATEST_BAR_TIME_SQL),
    (J.revised_bars, PS.REVISED_BARS_SQL),
    (J.quote_ingest, PS.QUOTE_INGEST_SQL),
    (J.quote_ingest_per_ticker, PS.QUOTE_INGEST_PER_TICKER_SQL),
    (J.bars_lost_to_global_mark, PS.BARS_LOST_TO_GLOBAL_MARK_SQL),
    (J.quote_csv_publish, PS.QUOTE_CSV_PUBLISH_SQL),
    (J.comment_ingest, OS.COMMENT_INGEST_SQL),
    (J.latest_forum_comments, OS.LATEST_FORUM_COMMENTS_SQL),
    (J.symbol_universe, OS.SYMBOL_UNIVERSE_SQL),
    (J.symbol_mentions, OS.SYMBOL_MENTIONS_SQL),
    (J.symbol_mentions_stream, OS.SYMBOL_MENTIONS_SQL),
    (J.priced_mentions_from_polls, MS.PRICED_MENTIONS_FROM_POLLS_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    only_spark, only_sql = compare(job(spark, folder), folder, sql)
    assert not only_spark and not only_sql, (list(only_spark)[:3], list(only_sql)[:3])
