"""Fill-in-the-middle texts and periodic runs against plain versions."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerpulse.llm.infilling import fill_in_middle, fit_ranks, restored_text
from tickerpulse.llm.periodic_runs import find_runs, periodic_runs

SCHEMA = "doc_id long, text string, output string, form string"
#: Null, empty, blank, accented, wide and long texts, and some that hold markers or parts of them.
TEXTS = [None, "", " \n", "a", "é", "word", "It's 12.5 <P", "S> <M> here", "<P>", "naïve Ωmega 😀😀 x1y2", "<<S", "P>>", "ab " * 9000, "q" * 50_000]


def table(spark, texts, first=1):
    return spark.createDataFrame([(first + k, t, None, "?") for k, t in enumerate(texts)], SCHEMA)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), min_size=1, max_size=3000))
def test_learned_ranks_are_exact(steps):
    offsets = np.cumsum(steps)
    assert (fit_ranks(offsets).offsets(np.arange(len(offsets))) == offsets).all()


def test_even_offsets_need_one_segment():
    assert len(fit_ranks(np.arange(0, 900_000, 3)).rank) == 1


def plain_infilling(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    draws = [int(hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted(d % (len(units) + 1) for d in draws[:2])
    a, b, c = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if draws[3] % 100 < 20:
        return len(units), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(units), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_fill_in_middle_equals_plain_version_and_can_be_undone(spark):
    texts = TEXTS * 12
    made = fill_in_middle(table(spark, texts)).withColumn("back", restored_text(F.col("output"), F.col("form")))
    rows = {r.doc_id: r for r in made.collect()}
    assert len(rows) == len(texts) and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for k, text in enumerate(texts, 1):
        assert tuple(rows[k])[1:6] == plain_infilling(k, text or "")
        assert rows[k].back == (text or "")


def test_empty_table_and_null_ids(spark):
    empty = table(spark, [])
    assert fill_in_middle(empty).count() == 0 and periodic_runs(empty).count() == 0
    nameless = spark.createDataFrame([(None, "a b c", None, None)] * 2, SCHEMA)
    assert len(set(fill_in_middle(nameless).collect())) == 1 and fill_in_middle(nameless).count() == 2
    assert [r.n_words for r in periodic_runs(nameless).collect()] == [3, 3]


def plain_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((a, length, q) for (a, length), q in found.items())


def in_order(runs):
    return sorted(map(tuple, runs), key=lambda r: (r[0], r[2]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 45), st.integers(1, 6), st.integers(2, 4), st.integers(0, 9)), min_size=1, max_size=6))
def test_runs_equal_brute_force(parts):
    words = []
    for period, repeats, letters, seed in parts:  # made-up loops of few different words, so that runs meet and nest
        block = np.random.default_rng(seed).integers(0, letters, period).tolist()
        words += block * repeats + block[: seed % period]
    assert in_order(find_runs(np.array(words)).tolist()) == in_order(plain_runs(words))


@pytest.mark.parametrize("period", [1, 8, 9, 16, 17, 63, 64, 65, 700])
def test_every_scale_finds_its_periods(period):
    block = np.arange(10, 10 + period)
    words = np.concatenate([[1, 2, 3], np.resize(block, max(6, 4 * period)), [4, 5]])
    assert find_runs(words).tolist() == [[3, max(6, 4 * period), period]]
    assert find_runs(np.delete(words, 3)).tolist() == []


def test_periodic_runs_of_documents(spark):
    texts = [None, "", " ", "a a a a a a", "x " + "one two\t\nthree " * 5 + "one end", "b b b b b", "la " * 7 + "x " + "é 😀 " * 3000]
    rows = [tuple(r)[1:] for r in periodic_runs(table(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [
        (0, [], ""), (0, [], ""), (0, [], ""),
        (6, [(0, 6, 1)], "a"),
        (18, [(1, 16, 3)], "x one two three end"),
        (5, [], "b b b b b"),
        (6008, [(0, 7, 1), (8, 6000, 2)], "la x é 😀"),
    ]
