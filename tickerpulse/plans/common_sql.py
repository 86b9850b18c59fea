"""DuckDB SQL fragments shared by the independent checks of the jobs.

Each check is plain SQL over views named after the tables (``comment_log``,
``quote_log``, ``stopwords``, ``lexicon``, ``modifiers``, ...). Instants are
returned as naive UTC timestamps. The fragments are CTE bodies that later
CTEs refer to by name.
"""

# Comment messages: text, decodability and the six payload fields as text.
COMMENT_PARSED = r"""
comment_text AS (
    SELECT topic, "partition", "offset", "timestamp", decode(key) AS key, try(decode(value)) AS txt
    FROM comment_log
),
comment_parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS decodable
    FROM comment_text
),
comment_fields AS (
    SELECT "partition", "offset", "timestamp", decodable,
           CASE WHEN decodable THEN json_extract_string(txt, '$.id') END AS id,
           CASE WHEN decodable THEN json_extract_string(txt, '$.author') END AS author,
           CASE WHEN decodable THEN json_extract_string(txt, '$.created_est') END AS created_est_text,
           CASE WHEN decodable THEN json_extract_string(txt, '$.score') END AS score_text,
           CASE WHEN decodable THEN json_extract_string(txt, '$.permalink') END AS permalink,
           CASE WHEN decodable THEN json_extract_string(txt, '$.body') END AS body
    FROM comment_parsed
),
comment_wall AS (
    SELECT *,
           CASE WHEN regexp_full_match(created_est_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(created_est_text, '%Y-%m-%d %H:%M:%S') END AS wall
    FROM comment_fields WHERE decodable
),
decoded_comments AS (
    SELECT "partition", "offset", "timestamp", id, author,
           CASE WHEN wall IS NULL THEN NULL
                WHEN timezone('America/New_York', timezone('UTC', wall + INTERVAL 4 HOUR)) = wall
                THEN wall + INTERVAL 4 HOUR
                ELSE wall + INTERVAL 5 HOUR END AS created_est,
           CASE WHEN regexp_full_match(score_text, '-?[0-9]+') THEN try_cast(score_text AS INTEGER) END AS score,
           permalink, body,
           created_est_text, score_text
    FROM comment_wall
)"""

# Current version of each comment id.
UNIQUE_COMMENTS = r"""
unique_comments AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, count(*) OVER (PARTITION BY id) AS n_messages,
               row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
        FROM decoded_comments WHERE id IS NOT NULL AND trim(id) <> ''
    ) WHERE rn = 1
)"""

# Cleaning of a body into the ordered token list ``clean``; needs a CTE ``{src}``.
CLEAN_TEMPLATE = r"""
{name} AS (
    SELECT * EXCLUDE (sw), array_to_string(clean, ' ') AS final FROM (
        SELECT *,
               list_filter(
                   string_split(lower(regexp_replace(regexp_replace(regexp_replace(coalesce(body, ''),
                       '@\S+', '', 'g'), 'http\S+', '', 'g'), '[^A-Za-z0-9_]+', ' ', 'g')), ' '),
                   lambda t: t <> '' AND NOT list_contains(sw, t)
               ) AS clean
        FROM {src}, (SELECT list(lower(word)) AS sw FROM stopwords)
    )
)"""

# Quote messages: decodability, checks and typed fields.
QUOTE_CHECKED = r"""
quote_text AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt FROM quote_log
),
quote_parsed AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS decodable
    FROM quote_text
),
quote_fields AS (
    SELECT "partition", "offset", "timestamp",
           json_extract_string(txt, '$.datetime') AS datetime_text,
           json_extract_string(txt, '$.ticker') AS ticker_text,
           json_extract_string(txt, '$.quote') AS quote_text,
           json_extract_string(txt, '$.year') AS year_text,
           json_extract_string(txt, '$.month') AS month_text,
           json_extract_string(txt, '$.day') AS day_text,
           json_extract_string(txt, '$.hour') AS hour_text,
           json_extract_string(txt, '$.minute') AS minute_text,
           json_extract_string(txt, '$.second') AS second_text
    FROM quote_parsed WHERE decodable
),
quote_checked AS (
    SELECT "partition", "offset", "timestamp",
           lower(trim(ticker_text)) AS ticker,
           CASE WHEN regexp_full_match(datetime_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
                THEN timezone('UTC', try_strptime(datetime_text, '%Y-%m-%d %H:%M:%S%z')) END AS datetime,
           CASE WHEN NOT isnan(try_cast(quote_text AS DOUBLE)) AND NOT isinf(try_cast(quote_text AS DOUBLE))
                THEN try_cast(quote_text AS DOUBLE) END AS quote,
           CASE WHEN regexp_full_match(year_text, '-?[0-9]+') THEN try_cast(year_text AS INTEGER) END AS year,
           CASE WHEN regexp_full_match(month_text, '-?[0-9]+') THEN try_cast(month_text AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(day_text, '-?[0-9]+') THEN try_cast(day_text AS INTEGER) END AS day,
           CASE WHEN regexp_full_match(hour_text, '-?[0-9]+') THEN try_cast(hour_text AS INTEGER) END AS hour,
           CASE WHEN regexp_full_match(minute_text, '-?[0-9]+') THEN try_cast(minute_text AS INTEGER) END AS minute,
           CASE WHEN regexp_full_match(second_text, '-?[0-9]+') THEN try_cast(second_text AS INTEGER) END AS second
    FROM quote_fields
),
valid_quotes AS (
    SELECT * FROM quote_checked
    WHERE ticker IS NOT NULL AND ticker <> '' AND datetime IS NOT NULL AND quote IS NOT NULL
),
distinct_quotes AS (
    SELECT ticker, datetime, quote,
           arg_max(year, ("timestamp", "partition", "offset")) AS year,
           arg_max(month, ("timestamp", "partition", "offset")) AS month,
           arg_max(day, ("timestamp", "partition", "offset")) AS day,
           arg_max(hour, ("timestamp", "partition", "offset")) AS hour,
           arg_max(minute, ("timestamp", "partition", "offset")) AS minute,
           arg_max(second, ("timestamp", "partition", "offset")) AS second
    FROM valid_quotes GROUP BY ticker, datetime, quote
)"""

# Lexicon sentiment of ``{src}(key..., final)`` as ``{name}(key..., sentiment)``.
SENTIMENT_TEMPLATE = r"""
{name}_toks AS (
    SELECT {key}, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT {key}, list_filter(string_split(coalesce(final, ''), ' '), lambda t: t <> '') AS toks FROM {src})
),
{name}_hits AS (
    SELECT t.{key}, t.pos, l.valence AS v
    FROM {name}_toks t JOIN lexicon l ON l.word = t.tok
),
{name}_ctx AS (
    SELECT h.{key}, h.pos,
           sum(CASE m.kind WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0 END
               * CASE h.pos - p.pos WHEN 1 THEN 1.0 WHEN 2 THEN 0.95 ELSE 0.9 END) AS boost,
           count(CASE WHEN m.kind = 'negator' THEN 1 END) AS negs
    FROM {name}_hits h
    JOIN {name}_toks p ON p.{key} = h.{key} AND p.pos BETWEEN h.pos - 3 AND h.pos - 1
    JOIN modifiers m ON m.word = p.tok
    WHERE m.word NOT IN (SELECT word FROM lexicon)
    GROUP BY h.{key}, h.pos
),
{name}_sum AS (
    SELECT h.{key}, sum((h.v + sign(h.v) * coalesce(c.boost, 0)) * pow(-0.74, coalesce(c.negs, 0))) AS s
    FROM {name}_hits h LEFT JOIN {name}_ctx c ON c.{key} = h.{key} AND c.pos = h.pos
    GROUP BY h.{key}
),
{name} AS (
    SELECT x.{key}, coalesce(round(s.s / sqrt(s.s * s.s + 15), 4), 0.0) AS sentiment
    FROM {src} x LEFT JOIN {name}_sum s ON s.{key} = x.{key}
)"""


def clean(name: str, src: str) -> str:
    return CLEAN_TEMPLATE.format(name=name, src=src)


def sentiment(name: str, src: str, key: str) -> str:
    return SENTIMENT_TEMPLATE.format(name=name, src=src, key=key)
