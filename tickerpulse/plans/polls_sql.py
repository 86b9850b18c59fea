"""DuckDB SQL stating what the price-poll jobs return.

The ingestion checks replay the polls one at a time with a recursive query,
carrying the mark from poll to poll as the producer does.
"""

_UNPIVOT = r"""
bars AS (
    SELECT poll_id, polled_at, datetime, unnest(bars) AS b FROM price_polls
),
unpivoted AS (
    SELECT poll_id, polled_at, timezone('UTC', datetime) AS datetime, lower(trim(b.ticker)) AS ticker, b.close AS quote,
           timezone('America/New_York', datetime) AS wall
    FROM bars WHERE b.close IS NOT NULL AND NOT isnan(b.close)
),
long_rows AS (
    SELECT poll_id, polled_at, datetime, ticker, quote,
           year(wall) AS year, month(wall) AS month, day(wall) AS day,
           hour(wall) AS hour, minute(wall) AS minute, second(wall) AS second,
           strftime(wall, '%Y%m%d') AS date
    FROM unpivoted
)"""

UNPIVOT_PRICE_POLLS_SQL = "WITH" + _UNPIVOT + """
SELECT poll_id, datetime, ticker, quote, year, month, day, hour, minute, second FROM long_rows"""

LATEST_BAR_TIME_SQL = "WITH" + _UNPIVOT + """
SELECT poll_id, ticker, max(datetime) AS latest FROM long_rows GROUP BY poll_id, ticker"""

REVISED_BARS_SQL = "WITH" + _UNPIVOT + """
SELECT ticker, datetime, count(DISTINCT quote) AS n_values,
       arg_min(quote, (polled_at, poll_id)) AS first_quote,
       arg_max(quote, (polled_at, poll_id)) AS last_quote
FROM long_rows GROUP BY ticker, datetime HAVING count(DISTINCT quote) >= 2"""

# Start mark: 2024-10-28 00:00 US/Eastern = 04:00 UTC.
GLOBAL_REPLAY_CTES = _UNPIVOT.lstrip() + r""",
poll_seq AS (
    SELECT poll_id, row_number() OVER (ORDER BY polled_at, poll_id) AS n
    FROM (SELECT DISTINCT poll_id, polled_at FROM price_polls)
),
replay(n, mark) AS (
    SELECT 0::BIGINT, TIMESTAMP '2024-10-28 04:00:00'
    UNION ALL
    SELECT r.n + 1,
           coalesce((SELECT max(l.datetime) FROM long_rows l JOIN poll_seq s ON s.poll_id = l.poll_id
                     WHERE s.n = r.n + 1 AND l.datetime > r.mark), r.mark)
    FROM replay r WHERE r.n < (SELECT max(n) FROM poll_seq)
),
global_emitted AS (
    SELECT l.* FROM long_rows l JOIN poll_seq s ON s.poll_id = l.poll_id
    JOIN replay r ON r.n = s.n - 1
    WHERE l.datetime > r.mark
)"""

_GLOBAL_REPLAY = "WITH RECURSIVE " + GLOBAL_REPLAY_CTES

QUOTE_INGEST_SQL = _GLOBAL_REPLAY + """
SELECT poll_id, datetime, ticker, quote, year, month, day, hour, minute, second, date FROM global_emitted"""

_TICKER_REPLAY = r""",
ticker_seq AS (
    SELECT t.ticker, s.poll_id, s.n FROM (SELECT DISTINCT ticker FROM long_rows) t CROSS JOIN poll_seq s
),
ticker_replay(ticker, n, mark) AS (
    SELECT ticker, 0::BIGINT, TIMESTAMP '2024-10-28 04:00:00' FROM (SELECT DISTINCT ticker FROM long_rows)
    UNION ALL
    SELECT r.ticker, r.n + 1,
           coalesce((SELECT max(l.datetime) FROM long_rows l JOIN poll_seq s ON s.poll_id = l.poll_id
                     WHERE s.n = r.n + 1 AND l.ticker = r.ticker AND l.datetime > r.mark), r.mark)
    FROM ticker_replay r WHERE r.n < (SELECT max(n) FROM poll_seq)
),
ticker_emitted AS (
    SELECT l.* FROM long_rows l JOIN poll_seq s ON s.poll_id = l.poll_id
    JOIN ticker_replay r ON r.n = s.n - 1 AND r.ticker = l.ticker
    WHERE l.datetime > r.mark
)"""

QUOTE_INGEST_PER_TICKER_SQL = _GLOBAL_REPLAY + _TICKER_REPLAY + """
SELECT poll_id, datetime, ticker, quote, year, month, day, hour, minute, second, date FROM ticker_emitted"""

BARS_LOST_TO_GLOBAL_MARK_SQL = _GLOBAL_REPLAY + _TICKER_REPLAY + """
SELECT t.ticker, t.datetime, t.poll_id, t.quote FROM ticker_emitted t
WHERE NOT EXISTS (SELECT 1 FROM global_emitted g WHERE g.ticker = t.ticker AND g.datetime = t.datetime)"""

QUOTE_CSV_PUBLISH_SQL = _GLOBAL_REPLAY + """
SELECT strftime(timezone('America/New_York', timezone('UTC', datetime)), '%Y-%m-%d %H:%M:%S')
         || CASE WHEN timezone('America/New_York', timezone('UTC', datetime)) - datetime = INTERVAL '-4 hours'
                 THEN '-04:00' ELSE '-05:00' END AS datetime,
       ticker, CAST(quote AS VARCHAR) AS quote,
       CAST(year AS VARCHAR) AS year, CAST(month AS VARCHAR) AS month, CAST(day AS VARCHAR) AS day,
       CAST(hour AS VARCHAR) AS hour, CAST(minute AS VARCHAR) AS minute, CAST(second AS VARCHAR) AS second
FROM global_emitted"""
