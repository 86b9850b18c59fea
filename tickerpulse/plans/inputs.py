"""The input tables of a data folder, loaded once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickerpulse.config import apply_recommended_conf
from tickerpulse.sources import words
from tickerpulse.sources.message_log import read_log
from tickerpulse.sources.tables import read_table, table_path


_WORD_CACHE: dict = {}


class Inputs:
    """Lazily read tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        apply_recommended_conf(spark)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def comment_log(self) -> DataFrame:
        return read_log(self.spark, table_path(self.folder, "comment_log"))

    @cached_property
    def quote_log(self) -> DataFrame:
        return read_log(self.spark, table_path(self.folder, "quote_log"))

    def _session_cached(self, name: str, load):
        # Word tables are fixed vocabularies: read once per application and folder.
        key = (self.spark.sparkContext.applicationId, self.folder, name)
        if key not in _WORD_CACHE:
            _WORD_CACHE[key] = load()
        return _WORD_CACHE[key]

    @cached_property
    def stop_words(self) -> list[str]:
        return self._session_cached("stopwords", lambda: words.stop_words(self.table("stopwords")))

    @cached_property
    def lexicon(self) -> words.Lexicon:
        return self._session_cached("lexicon", lambda: words.lexicon(self.table("lexicon"), self.table("modifiers")))
