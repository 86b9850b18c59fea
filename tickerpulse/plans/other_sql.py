"""DuckDB SQL stating what the forum, symbol, summary and lateness jobs return."""

from tickerpulse.plans.common_sql import COMMENT_PARSED, QUOTE_CHECKED, clean, sentiment
from tickerpulse.plans.mentions_sql import _PRICED

COMMENT_INGEST_SQL = r"""
SELECT id, author.id AS author,
       strftime(timezone('America/New_York', to_timestamp(floor(created_utc))), '%Y-%m-%d %H:%M:%S') AS created_est,
       score, permalink, body
FROM forum_comments
WHERE author IS NOT NULL
  AND strftime(timezone('America/New_York', to_timestamp(floor(created_utc))), '%Y-%m-%d %H:%M:%S') >= '2024-10-28 00:00:00'"""

LATEST_FORUM_COMMENTS_SQL = r"""
SELECT id, author_id, created_utc, score, permalink, body, link_id, forum, received_at, fetches FROM (
    SELECT id, author.id AS author_id,
           timezone('UTC', make_timestamp(CAST(round(created_utc * 1000000) AS BIGINT))) AS created_utc,
           score, permalink, body, link_id, forum, timezone('UTC', received_at) AS received_at,
           count(DISTINCT received_at) OVER (PARTITION BY id) AS fetches,
           row_number() OVER (PARTITION BY id ORDER BY received_at DESC) AS rn
    FROM forum_comments
) WHERE rn = 1"""

SYMBOL_UNIVERSE_SQL = r"""
SELECT lower(trim(symbol)) AS symbol, count(*) AS listings,
       regexp_full_match(lower(trim(symbol)), '[A-Za-z0-9_]+')
       AND lower(trim(symbol)) NOT IN (SELECT lower(word) FROM stopwords) AS matchable
FROM symbols WHERE symbol IS NOT NULL GROUP BY lower(trim(symbol))"""

SYMBOL_MENTIONS_SQL = (
    "WITH" + COMMENT_PARSED + ","
    + clean("cleaned", "(SELECT id, author, created_est_text AS created_est, score_text AS score, permalink, body FROM comment_fields WHERE decodable)")
    + """,
mentions AS (
    SELECT DISTINCT c.id, c.author, c.created_est, c.score, c.permalink, c.body, c.final, c.tok AS symbol
    FROM (SELECT *, unnest(clean) AS tok FROM cleaned) c
    JOIN (SELECT DISTINCT lower(trim(symbol)) AS sym FROM symbols) s ON s.sym = c.tok
),
finals AS (SELECT DISTINCT final FROM mentions),"""
    + sentiment("scores", "finals", "final") + """
SELECT m.*, s.sentiment FROM mentions m JOIN scores s ON s.final = m.final"""
)

_ROLLUP = _PRICED + r""",
walls AS (
    SELECT *, timezone('America/New_York', timezone('UTC', created_est)) AS wall FROM priced
),
stacked AS (
    SELECT 'hour' AS grain, date_trunc('hour', created_est) AS period_start, * FROM walls
    UNION ALL
    SELECT 'day', timezone('UTC', timezone('America/New_York', CAST(CAST(wall AS DATE) AS TIMESTAMP))), * FROM walls
    UNION ALL
    SELECT 'week', timezone('UTC', timezone('America/New_York', CAST(date_trunc('week', CAST(wall AS DATE)) AS TIMESTAMP))), * FROM walls
    UNION ALL
    SELECT 'month', timezone('UTC', timezone('America/New_York', CAST(date_trunc('month', CAST(wall AS DATE)) AS TIMESTAMP))), * FROM walls
),
rollup AS (
    SELECT grain, period_start, ticker, count(*) AS mentions, count(DISTINCT author) AS authors,
           avg(sentiment) AS avg_sentiment, avg(quote) AS avg_quote
    FROM stacked GROUP BY grain, period_start, ticker
)"""

SENTIMENT_ROLLUP_SQL = _ROLLUP + """
SELECT * FROM rollup"""

TRENDING_TICKERS_SQL = _ROLLUP + """
SELECT grain, period_start, rank, ticker, mentions, avg_sentiment FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY grain, period_start ORDER BY mentions DESC, ticker ASC) AS INTEGER) AS rank
    FROM rollup
) WHERE rank <= 10"""

MENTION_COUNTS_BY_TICKER_SQL = _PRICED + """
SELECT ticker, count(*) AS mentions, count(DISTINCT author) AS authors, avg(sentiment) AS avg_sentiment,
       min(created_est) AS first_seen, max(created_est) AS last_seen
FROM priced GROUP BY ticker"""

SKEW_SAFE_LAYOUT_SQL = _PRICED + """
SELECT * FROM priced"""

# Range 2024-10-28 09:30 to 2024-11-09 00:00 US/Eastern, as UTC.
TICKER_HISTORY_SQL = _PRICED + """
SELECT row_number() OVER (ORDER BY datetime, created_est, id) AS ordinal, id, datetime, created_est, quote, sentiment
FROM priced
WHERE ticker = 'yolo' AND datetime >= TIMESTAMP '2024-10-28 13:30:00' AND datetime < TIMESTAMP '2024-11-09 05:00:00'"""

LATE_MESSAGES_SQL = (
    "WITH" + COMMENT_PARSED + "," + QUOTE_CHECKED + r""",
events AS (
    SELECT 'comments' AS topic, "partition", "offset", "timestamp", created_est AS event_time, INTERVAL 1 HOUR AS delay
    FROM decoded_comments WHERE created_est IS NOT NULL
    UNION ALL
    SELECT 'stocks', "partition", "offset", "timestamp", datetime, INTERVAL 2 HOUR FROM valid_quotes
),
marked AS (
    SELECT *, max(event_time) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - delay AS watermark
    FROM events
)
SELECT topic, "partition", "offset", event_time, watermark FROM marked WHERE event_time < watermark"""
)

MENTIONS_VS_RETURNS_SQL = _PRICED.replace("WITH" + COMMENT_PARSED, "WITH" + COMMENT_PARSED, 1) + r""",
bar_close AS (
    SELECT ticker, datetime, arg_max(quote, ("timestamp", "partition", "offset")) AS close
    FROM valid_quotes GROUP BY ticker, datetime
),
hour_close AS (
    SELECT ticker, date_trunc('hour', datetime) AS period_start, arg_max(close, datetime) AS close
    FROM bar_close GROUP BY ticker, date_trunc('hour', datetime)
),
returns AS (
    SELECT *, close / lag(close) OVER (PARTITION BY ticker ORDER BY period_start) - 1 AS hour_return FROM hour_close
),
returns2 AS (
    SELECT *, lead(hour_return) OVER (PARTITION BY ticker ORDER BY period_start) AS next_hour_return FROM returns
),
hourly AS (
    SELECT ticker, date_trunc('hour', created_est) AS period_start, count(*) AS mentions, avg(sentiment) AS avg_sentiment
    FROM priced GROUP BY ticker, date_trunc('hour', created_est)
)
SELECT r.ticker, r.period_start, coalesce(h.mentions, 0) AS mentions, h.avg_sentiment, r.close, r.hour_return, r.next_hour_return
FROM returns2 r LEFT JOIN hourly h ON h.ticker = r.ticker AND h.period_start = r.period_start"""

THREAD_MENTIONS_SQL = _PRICED + r"""
SELECT thread, ticker, count(*) AS mentions, count(DISTINCT author) AS authors, avg(sentiment) AS avg_sentiment,
       min(created_est) AS first_seen, max(created_est) AS last_seen
FROM (SELECT *, nullif(regexp_extract(permalink, '/comments/([^/]+)/', 1), '') AS thread FROM priced)
WHERE thread IS NOT NULL GROUP BY thread, ticker"""

AUTHOR_ACTIVITY_SQL = _PRICED + r""",
comment_days AS (
    SELECT c.author, CAST(timezone('America/New_York', timezone('UTC', c.created_est)) AS DATE) AS day, s.sentiment
    FROM cleaned c JOIN scores s ON s.final = c.final WHERE c.author IS NOT NULL
),
per_comment AS (
    SELECT author, day, count(*) AS comments, avg(sentiment) AS avg_sentiment FROM comment_days GROUP BY author, day
),
per_mention AS (
    SELECT author, CAST(timezone('America/New_York', timezone('UTC', created_est)) AS DATE) AS day,
           count(*) AS mentions, count(DISTINCT ticker) AS tickers
    FROM priced WHERE author IS NOT NULL GROUP BY 1, 2
)
SELECT c.author, c.day, c.comments, coalesce(m.mentions, 0) AS mentions, coalesce(m.tickers, 0) AS tickers, c.avg_sentiment
FROM per_comment c LEFT JOIN per_mention m ON m.author = c.author AND m.day = c.day"""
