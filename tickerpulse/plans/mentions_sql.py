"""DuckDB SQL stating what the message and mention jobs return."""

from tickerpulse.plans.common_sql import COMMENT_PARSED, QUOTE_CHECKED, UNIQUE_COMMENTS, clean, sentiment
from tickerpulse.plans.polls_sql import GLOBAL_REPLAY_CTES

DECODE_COMMENT_MESSAGES_SQL = (
    "WITH" + COMMENT_PARSED + """
SELECT "partition", "offset", id, author, created_est, score, permalink, body FROM decoded_comments"""
)

UNIQUE_COMMENT_MESSAGES_SQL = (
    "WITH" + COMMENT_PARSED + "," + UNIQUE_COMMENTS + """
SELECT id, "partition", "offset", author, created_est, score, permalink, body, n_messages FROM unique_comments"""
)

MALFORMED_MESSAGES_SQL = """
WITH msgs AS (
    SELECT topic, "partition", "offset", key, try(decode(value)) AS txt FROM comment_log
    UNION ALL
    SELECT topic, "partition", "offset", key, try(decode(value)) AS txt FROM quote_log
)
SELECT topic, "partition", "offset", decode(key) AS key FROM msgs
WHERE NOT coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false)"""

INVALID_COMMENTS_SQL = (
    "WITH" + COMMENT_PARSED + """
SELECT * FROM (
    SELECT "partition", "offset", id,
           CASE WHEN id IS NULL OR trim(id) = '' THEN 'id'
                WHEN created_est IS NULL THEN 'created_est'
                WHEN author IS NULL THEN 'author'
                WHEN body IS NULL THEN 'body' END AS problem
    FROM decoded_comments
) WHERE problem IS NOT NULL"""
)

DECODE_QUOTE_MESSAGES_SQL = (
    "WITH" + QUOTE_CHECKED + """
SELECT "partition", "offset", datetime, ticker, quote, year, month, day, hour, minute, second FROM valid_quotes"""
)

INVALID_QUOTES_SQL = (
    "WITH" + QUOTE_CHECKED + """
SELECT * FROM (
    SELECT "partition", "offset", ticker,
           CASE WHEN ticker IS NULL OR ticker = '' THEN 'ticker'
                WHEN datetime IS NULL THEN 'datetime'
                WHEN quote IS NULL THEN 'quote' END AS problem
    FROM quote_checked
) WHERE problem IS NOT NULL"""
)

QUOTE_MONITOR_SQL = """
WITH t AS (SELECT try(decode(value)) AS txt FROM quote_log),
p AS (SELECT txt, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS ok FROM t)
SELECT CASE WHEN ok THEN json_extract_string(txt, '$.datetime') END AS datetime,
       CASE WHEN ok THEN json_extract_string(txt, '$.ticker') END AS ticker,
       CASE WHEN ok THEN json_extract_string(txt, '$.quote') END AS quote,
       CASE WHEN ok THEN json_extract_string(txt, '$.year') END AS year,
       CASE WHEN ok THEN json_extract_string(txt, '$.month') END AS month,
       CASE WHEN ok THEN json_extract_string(txt, '$.day') END AS day,
       CASE WHEN ok THEN json_extract_string(txt, '$.hour') END AS hour,
       CASE WHEN ok THEN json_extract_string(txt, '$.minute') END AS minute,
       CASE WHEN ok THEN json_extract_string(txt, '$.second') END AS second
FROM p"""

MARKET_SESSION_FILTER_SQL = (
    "WITH" + QUOTE_CHECKED + """
SELECT "partition", "offset", datetime, ticker, quote FROM (
    SELECT *, timezone('America/New_York', timezone('UTC', datetime)) AS wall FROM valid_quotes
) WHERE isodow(wall) <= 5 AND CAST(wall AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'"""
)

CLEAN_COMMENT_TEXT_SQL = (
    "WITH" + COMMENT_PARSED + "," + clean("cleaned", "decoded_comments") + """
SELECT "partition", "offset", id, final FROM cleaned"""
)

COMMENT_TOKENS_SQL = (
    "WITH" + COMMENT_PARSED + "," + clean("cleaned", "decoded_comments") + """
SELECT DISTINCT "partition", "offset", id, unnest(clean) AS token FROM cleaned"""
)

COMMENT_SENTIMENT_SQL = (
    "WITH" + COMMENT_PARSED + "," + UNIQUE_COMMENTS + "," + clean("cleaned", "unique_comments")
    + ", finals AS (SELECT DISTINCT final FROM cleaned),"
    + sentiment("scores", "finals", "final") + """
SELECT c.id, c.final, s.sentiment FROM cleaned c JOIN scores s ON s.final = c.final"""
)

# Mentions of the current comment versions, and their interval matches.
_MENTIONS = (
    "WITH" + COMMENT_PARSED + "," + UNIQUE_COMMENTS + "," + QUOTE_CHECKED + ","
    + clean("cleaned", "(SELECT * FROM unique_comments WHERE created_est IS NOT NULL)")
    + """,
mentions AS (
    SELECT DISTINCT id, created_est, unnest(clean) AS ticker FROM cleaned
),
matches AS (
    SELECT m.id, m.ticker, m.created_est, q.datetime, q.quote,
           q.year, q.month, q.day, q.hour, q.minute, q.second
    FROM mentions m JOIN distinct_quotes q
      ON q.ticker = m.ticker
     AND q.datetime <= m.created_est AND q.datetime >= m.created_est - INTERVAL 60 SECOND
),
asof_pick AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id, ticker ORDER BY datetime DESC, quote DESC) AS rn FROM matches
    ) WHERE rn = 1
)"""
)

INTERVAL_QUOTE_JOIN_SQL = _MENTIONS + """
SELECT id, ticker, created_est, datetime, quote FROM matches"""

ASOF_QUOTE_SQL = _MENTIONS + """
SELECT id, ticker, created_est, datetime, quote FROM asof_pick"""

UNPRICED_MENTIONS_SQL = _MENTIONS + """
SELECT m.id, m.ticker, m.created_est FROM mentions m
WHERE m.ticker IN (SELECT ticker FROM valid_quotes)
  AND NOT EXISTS (SELECT 1 FROM matches x WHERE x.id = m.id AND x.ticker = m.ticker)"""

_PRICED = (
    _MENTIONS + ", finals AS (SELECT DISTINCT final FROM cleaned)," + sentiment("scores", "finals", "final") + """,
priced AS (
    SELECT c.id, c.author, c.created_est, c.score, c.permalink, c.body, c.final,
           a.datetime, a.ticker, a.quote, a.year, a.month, a.day, a.hour, a.minute, a.second, s.sentiment
    FROM cleaned c JOIN asof_pick a ON a.id = c.id JOIN scores s ON s.final = c.final
)"""
)

PRICED_MENTIONS_SQL = _PRICED + """
SELECT * FROM priced"""

PRICED_MENTIONS_HOURLY_TABLE_SQL = _PRICED + """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, year, month, day, hour ORDER BY created_est DESC, id DESC) AS rn
    FROM priced WHERE ticker IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND hour IS NOT NULL
) WHERE rn = 1"""

DAILY_SESSION_RUN_SQL = _PRICED + """
SELECT * FROM priced
WHERE CAST(timezone('America/New_York', timezone('UTC', created_est)) AS DATE) = DATE '2024-11-04'
  AND isodow(DATE '2024-11-04') <= 5
  AND CAST(timezone('America/New_York', timezone('UTC', created_est)) AS TIME) BETWEEN TIME '09:30:00' AND TIME '16:00:00'"""

DEDUP_MENTIONS_ANY_QUOTE_SQL = (
    "WITH" + COMMENT_PARSED + "," + QUOTE_CHECKED + ","
    + clean("cleaned", "(SELECT * FROM decoded_comments WHERE created_est IS NOT NULL)")
    + """,
mentions AS (
    SELECT DISTINCT "partition", "offset", id, author, created_est, score, permalink, body, final, unnest(clean) AS ticker
    FROM cleaned
),
matches AS (
    SELECT m.*, q.datetime, q.quote FROM mentions m JOIN distinct_quotes q
      ON q.ticker = m.ticker AND q.datetime <= m.created_est AND q.datetime >= m.created_est - INTERVAL 60 SECOND
)
SELECT id, author, created_est, score, permalink, body, final, ticker,
       max(datetime) AS datetime, arg_max(quote, (datetime, quote)) AS quote
FROM matches GROUP BY id, author, created_est, score, permalink, body, final, ticker"""
)

# The flagship with the quotes of global-mark ingestion in place of the quote topic.
PRICED_MENTIONS_FROM_POLLS_SQL = (
    _PRICED.replace("WITH" + COMMENT_PARSED, "WITH RECURSIVE" + COMMENT_PARSED + "," + GLOBAL_REPLAY_CTES, 1)
    .replace("JOIN distinct_quotes q", "JOIN (SELECT ticker, datetime, quote, year, month, day, hour, minute, second FROM global_emitted) q")
    + """
SELECT * FROM priced"""
)
