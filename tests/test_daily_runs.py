"""Daily runs into one lasting table."""

import datetime as dt

from tickerpulse.operators.decode import decode_comment_messages
from tickerpulse.operators.forum import comment_records
from tickerpulse.plans import daily, ingest, jobs, mentions
from tickerpulse.plans.inputs import Inputs
from tickerpulse.schemas import RESULT_COLUMNS

UTC = dt.timezone.utc


def all_at_once(spark, folder):
    """The flagship rows of all messages that the runs publish."""
    inp = Inputs(spark, folder)
    comments = ingest.comment_messages(comment_records(inp.table("forum_comments"), keep=("received_at",)))
    quotes = ingest.quote_messages(ingest.quote_csv_rows(ingest.new_quotes(spark, inp.table("price_polls"))))
    return mentions.priced_mentions(comments, quotes, inp.stop_words, inp.lexicon).select(*RESULT_COLUMNS)


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_any_cut_into_runs_gives_the_table_of_all_messages(spark, data_root, scratch_dir):
    folder, state = f"{data_root}/sf0.001", f"{scratch_dir}/state"
    expected = all_at_once(spark, folder)
    assert expected.count() > 0
    cuts = [dt.datetime(2024, 10, 29, 15, 7, 31, tzinfo=UTC), dt.datetime(2024, 11, 4, 17, 45, tzinfo=UTC)]
    assert same(jobs.lasting_daily_runs(spark, folder, state, cuts), expected)
    runs = spark.read.parquet(f"{state}/runs").count()
    again = jobs.lasting_daily_runs(spark, folder, state, [])  # nothing new has arrived
    assert same(again, expected) and spark.read.parquet(f"{state}/runs").count() == runs == 3
    published = decode_comment_messages(spark.read.parquet(f"{state}/comments"))
    records = spark.read.parquet(f"{folder}/forum_comments.parquet")
    assert published.count() == comment_records(records).count()
    assert spark.read.parquet(f"{state}/without_author").count() == records.where("author is null").count()


def test_a_run_leaves_comments_alone_that_nothing_new_concerns(spark):
    def at(hour, minute=0):
        return dt.datetime(2024, 10, 29, hour, minute, tzinfo=UTC)

    rows = [("settled", at(14), at(14)), ("fetched late", at(21), at(14)), ("after the last bar", at(20), at(19, 59)), ("new", at(22), at(22))]
    comments = spark.createDataFrame(rows, "id string, timestamp timestamp, created_est timestamp")
    after, mark = daily._micros(at(20)), daily._micros(at(19, 58))
    assert [r.id for r in daily._affected(comments, after, mark).collect()] == ["fetched late", "after the last bar", "new"]
    assert daily._affected(comments, None, mark).count() == 4
