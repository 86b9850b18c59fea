"""tickerpulse: ticker-mention analytics on Spark.

Forum comments and one-minute price quotes arrive as message logs. The
library decodes both, cleans and tokenizes comment text, finds the tickers a
comment mentions, attaches the quote of that ticker from the preceding minute
(interval and as-of joins), scores each comment against a lexicon and keeps a
keyed, date-partitioned result table. Every step is a DataFrame -> DataFrame
function that runs on batch tables and, where Spark allows, on streams.
"""

__version__ = "0.1.0"
