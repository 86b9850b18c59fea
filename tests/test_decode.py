import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import comment, messages, quote
from tickerpulse.operators import decode as D


def test_malformed_and_decodable(spark):
    # Made-up message values: truncated JSON, binary junk, array, scalar, bad UTF-8.
    values = [
        comment("a1", "2024-10-28 10:00:00", "hi"),
        b'{"id": "x", "body": "cut',
        b"\x00\x01junk",
        b'[{"id": "y"}]',
        b'"text"',
        b'{"id": "\xff\xfe"}',
        b"",
        b"{}",
    ]
    log = messages(spark, values, keys=["a1", "x", None, "y", None, None, None, "e"])
    bad = sorted(r.offset for r in D.malformed_messages(log).collect())
    assert bad == [1, 2, 3, 4, 5, 6]
    decoded = D.decode_comment_messages(log)
    assert sorted(r.offset for r in decoded.collect()) == [0, 7]


def test_typed_comment_fields(spark):
    values = [
        {"id": "a", "author": "u", "created_est": "2024-11-03 01:30:00", "score": "7", "permalink": "/p", "body": "x"},
        {"id": "b", "author": None, "created_est": "", "score": 4.5, "body": None},
        {"id": "c", "created_est": "2024-10-28 09:30:00", "score": -3},
    ]
    rows = {r.id: r for r in D.decode_comment_messages(messages(spark, values)).collect()}
    # The repeated autumn hour resolves to the earlier, daylight-time instant.
    assert rows["a"].created_est == dt.datetime(2024, 11, 3, 5, 30)
    assert rows["a"].score == 7
    assert rows["b"].created_est is None and rows["b"].score is None and rows["b"].author is None
    assert rows["c"].created_est == dt.datetime(2024, 10, 28, 13, 30) and rows["c"].score == -3
    assert rows["c"].body is None and rows["c"].permalink is None


def test_invalid_comments_first_failed_check(spark):
    values = [
        {"id": " ", "author": None, "created_est": "", "body": None},
        {"id": "b", "author": None, "created_est": "", "body": "x"},
        {"id": "c", "created_est": "2024-10-28 09:30:00", "body": "x"},
        {"id": "d", "author": "u", "created_est": "2024-10-28 09:30:00"},
        {"id": "e", "author": "u", "created_est": "2024-10-28 09:30:00", "body": "ok", "score": "n/a"},
    ]
    got = {r.offset: r.problem for r in D.invalid_comments(messages(spark, values)).collect()}
    assert got == {0: "id", 1: "created_est", 2: "author", 3: "body"}


def test_quote_checks(spark):
    values = [
        quote("2024-10-28 09:30:00-04:00", " AAPL ", 1.5),
        {**quote("2024-10-28 09:31:00-04:00", "aapl", 1.0), "quote": "nan"},
        {**quote("2024-10-28 09:32:00-04:00", "aapl", 1.0), "quote": ""},
        {**quote("2024-10-28 09:33:00", "aapl", 1.0)},
        {**quote("2024-10-28 09:34:00-04:00", "aapl", 1.0), "ticker": None},
        {**quote("2024-11-04 09:30:00-05:00", "tsla", 2.0), "minute": "x"},
        {**quote("2024-10-28 09:35:00-04:00", "aapl", 1.0), "quote": "inf"},
    ]
    log = messages(spark, values, topic="stocks")
    valid = {r.offset: r for r in D.decode_quote_messages(log).collect()}
    assert sorted(valid) == [0, 5]
    assert valid[0].ticker == "aapl" and valid[0].datetime == dt.datetime(2024, 10, 28, 13, 30)
    assert valid[5].datetime == dt.datetime(2024, 11, 4, 14, 30) and valid[5].minute is None
    invalid = {r.offset: r.problem for r in D.invalid_quotes(log).collect()}
    assert invalid == {1: "quote", 2: "quote", 3: "datetime", 4: "ticker", 6: "quote"}


def test_quote_monitor_rows_keep_text(spark):
    values = [quote("2024-10-28 09:30:00-04:00", "AAPL", "01.50"), b"not json"]
    rows = D.quote_monitor_rows(messages(spark, values, topic="stocks")).collect()
    assert rows[0].ticker == "AAPL" and rows[0].quote == "01.50" and rows[0].minute == "30"
    assert all(v is None for v in rows[1])


def test_published_comment_messages_round_trip(spark, sf001, scratch_dir):
    from tickerpulse.operators.forum import comment_records
    from tickerpulse.plans.ingest import publish_comments
    from tickerpulse.sources.message_log import read_log
    from tickerpulse.sources.tables import read_table

    publish_comments(spark, f"{sf001}/forum_comments.parque[t]", scratch_dir, "2024-10-28 00:00:00")
    log = read_log(spark, f"{scratch_dir}/topic")
    rows = comment_records(read_table(spark, sf001, "forum_comments"))
    assert log.where("key IS NULL").count() == 0
    assert log.where("CAST(key AS STRING) <> get_json_object(CAST(value AS STRING), '$.id')").count() == 0
    back = D.decode_comment_messages(log).select("id", "author", "permalink", "body")
    want = rows.select("id", "author", "permalink", "body")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
    aside = spark.read.parquet(f"{scratch_dir}/without_author")
    assert aside.where("author IS NOT NULL").count() == 0


def test_forum_record_times_in_eastern_wall_clock(spark):
    from tickerpulse.operators.forum import comment_records

    # Made-up forum records: the two epochs are 01:30 daylight and 01:30 standard time.
    rows = [("a", ("u1", "n"), 1699162200.0, 1, "/p", "x"), ("b", ("u2", "n"), 1699165800.75, 2, "/p", None),
            ("c", None, 1699165800.0, 3, "/p", "y"), ("d", ("u3", "n"), 1600000000.0, 4, "/p", "z")]
    forum = spark.createDataFrame(rows, "id string, author struct<id:string,name:string>, created_utc double, score int, permalink string, body string")
    got = {r.id: (r.author, r.created_est, r.body) for r in comment_records(forum, "2023-01-01 00:00:00").collect()}
    assert got == {"a": ("u1", "2023-11-05 01:30:00", "x"), "b": ("u2", "2023-11-05 01:30:00", None)}


_TEXT = st.text(alphabet=st.sampled_from(list("aZ09 _-@$\"\\\n\té\U0001F680")), max_size=12)
_FIELD = st.one_of(st.none(), _TEXT, st.integers(min_value=-10**6, max_value=10**6))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.dictionaries(st.sampled_from(["id", "author", "created_est", "score", "permalink", "body"]), _FIELD), min_size=1, max_size=8))
def test_payload_fields_decode_as_sent(spark, payloads):
    import json

    log = messages(spark, [json.dumps(p).encode() for p in payloads])
    rows = {r.offset: r for r in D.parse_comment_log(log).collect()}
    for i, p in enumerate(payloads):
        row = rows[i]
        assert row.decodable
        for field in ["id", "author", "permalink", "body"]:
            value = p.get(field)
            assert getattr(row, field) == (None if value is None else str(value))


@pytest.mark.parametrize(
    ("value", "decodable"),
    [  # made-up values, some deliberately broken
        ('\n{"id": "a"}\r\n', True), ('{"id": "a"} ', True), ("{}", True), ('{"id": "a"} junk}', False), ('{"id": "a"},{"id": "b"}', False),
        ("{'id': 'a'}", False), ('{"id": NaN}', False), ('[{"id": "a"}]', False), ('{"id": "a"', False), ("", False), ("null", False),
    ],
)
def test_only_exactly_one_json_object_is_decodable(spark, value, decodable):
    log = messages(spark, [value.encode()])
    assert D.malformed_messages(log).count() == (0 if decodable else 1)
    assert D.parse_comment_log(log).first()["decodable"] is decodable


def test_white_space_and_number_suffixes_in_quotes(spark):
    good, bad = quote("2024-10-28 10:00:00-04:00", "\taapl\t", "1.5"), quote("2024-10-28 10:00:00-04:00", "aapl", "12d")
    blank = quote("2024-10-28 10:00:00-04:00", " \t", "1.5")
    log = messages(spark, [good, bad, blank], topic="stocks")
    assert [(r.ticker, r.quote) for r in D.decode_quote_messages(log).collect()] == [("aapl", 1.5)]
    assert sorted(r.problem for r in D.invalid_quotes(log).collect()) == ["quote", "ticker"]


def test_messages_hold_exactly_one_object_and_numbers_keep_their_digits(spark):
    bad = [b'{"id": "x"}] junk }', b'{"id": "x"},{"id": "y"}', b'{"id": "x"} {"id": "y"}', b'{"id": 01}', b'{"id": "x"', b'[{"id": "x"}]']
    good = {b'{"id": 1.50}': "1.50", b'{"id": 1e3}': "1e3", b'{"id": "a \\" 1.50"}': 'a " 1.50', b'{"id": -0.10, "body": "2, 3"}': "-0.10", b' {"id": "x"} ': "x"}
    parsed = D.parse_comment_log(messages(spark, [*bad, *good])).orderBy("offset").collect()
    assert [r.decodable for r in parsed] == [False] * len(bad) + [True] * len(good)
    assert [r.id for r in parsed[len(bad):]] == list(good.values())
