"""The corpus operators against plain brute-force versions on small made-up tables."""

import hashlib
import itertools
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from tickerpulse.llm import packing
from tickerpulse.llm.fingerprints import fingerprint, fingerprint_edits, phrase_ends
from tickerpulse.llm.languages import identify_languages, language_profiles
from tickerpulse.llm.line_dedup import drop_repeated_lines
from tickerpulse.llm.near_duplicates import near_duplicates
from tickerpulse.llm.token_counts import count_tokens, ranked_scores

SCHEMA = "doc_id long, text string, lang string, source string, score double"
WORDS = "river stone cloud paper green silver window letter garden bridge orange winter".split()


def prose(seed, n):
    """Invented text of n words."""
    rng = np.random.default_rng(seed)
    return " ".join(f"{WORDS[i]}{j}" for i, j in zip(rng.integers(0, 12, n), rng.integers(0, 40, n)))


def table(spark, texts):
    return spark.createDataFrame([(k, t, "en", None, 0.5) for k, t in texts.items()], SCHEMA)


#: Null, empty, blank, short, repeated and long texts.
ODD = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "One", 6: "a b c d", 7: "x" * 40_000, 8: prose(8, 9000), 9: prose(9, 60), 10: prose(9, 60)}


def plain_sets(texts):
    out = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[k] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()
    return out


def test_near_duplicates_equal_brute_force(spark):
    texts = dict(ODD)
    base = prose(100, 150).split()
    for k in range(60):  # a large group of near copies, some on either side of the threshold
        rng = np.random.default_rng(k)
        copy = list(base)
        for i in rng.integers(0, 150, k % 6):
            copy[i] = f"new{k}"
        texts[100 + k] = " ".join(copy)
    sets, parent = plain_sets(texts), {k: k for k in texts}

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    rows = near_duplicates(table(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {k: (len(sets[k]), root(k), root(k) == k) for k in texts}


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty).count() == 0
    assert drop_repeated_lines(empty).count() == 0
    assert fingerprint_edits(empty).count() == 0
    assert identify_languages(empty, language_profiles(empty, "text", "lang")).count() == 0
    nameless = spark.createDataFrame([(None, prose(1, 30), "en", "a", 1.0), (7, prose(1, 30), "en", "a", 1.0)], SCHEMA)
    assert {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(nameless).collect()} == {(None, 7, False), (7, 7, True)}
    assert [r.lines_dropped for r in drop_repeated_lines(nameless).orderBy("doc_id").collect()] == [1, 0]


def test_repeated_lines(spark):
    texts = {
        1: "a b c d e f g h\nx", 2: "a b c d e f g Z\nx\n\n", 3: "a b c d e f g h i", 4: "a b c d e f h i", 5: None,
        6: "b c d e f g h i k", 10: "t1 t2 t3 t4 t5 t6 t7\nt1 t2 t3 t4 t5 t6 Z", 11: "t1 t2 t3 t4 t5 t6 t7 t8", 7: "q w e r t y u i\n  q w e r t y u i ", 8: "b a c d e f g h", 9: "m n o p q r s\nm n o p q r Z",
    }
    rows = {r.doc_id: (r.text, r.lines_dropped) for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert rows == {
        1: (texts[1], 0), 2: ("\n", 2), 3: ("", 1), 4: ("", 1), 5: (None, 0), 6: (texts[6], 0), 7: ("q w e r t y u i", 1), 8: (texts[8], 0), 9: (texts[9], 0),
        10: (texts[10], 0), 11: ("", 1),  # only lines of eight words or more may go, also when the earlier one is shorter
    }


def test_repeated_lines_keep_columns_of_any_name(spark):
    rows = spark.createDataFrame([(1, "a\nb", 5, "x"), (2, "b", 6, "y")], "doc_id long, text string, _id long, line_doc string")
    assert sorted(map(tuple, drop_repeated_lines(rows).collect())) == [(1, "a\nb", 5, "x", 0), (2, "", 6, "y", 1)]


def thue_morse(n, letters):
    """Made-up words of 2**n letters whose polynomial sums modulo 2**64 are equal."""
    return "".join(letters[bin(i).count("1") % 2] for i in range(1 << n))


def test_long_words_with_equal_sums_are_told_apart(spark):
    texts = {1: thue_morse(10, "ab"), 2: thue_morse(10, "ba")}
    assert {r.doc_id: r.component_id for r in near_duplicates(table(spark, texts)).collect()} == {1: 1, 2: 2}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = packing.pack_documents(table(spark, texts), path, capacity=4096).orderBy("doc_id", "start").collect()
    for k, text in texts.items():
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in pieces if p.doc_id == k])
        assert ids.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2]


def test_packing_is_an_exact_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "WINDOW_TOKENS", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD | {20: "It's Éric's. A.B, 12.5, İx ΣΑΣ ½ ét <|endoftext|> <|ENDOFTEXT|> 'sword..", 21: prose(21, 700).upper()}
    plain = Tokenizer.from_file(path)
    ids = {k: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for k, t in texts.items()}
    pieces = packing.pack_documents(table(spark, texts), path, capacity=1024).collect()
    sequences = {}
    back = {k: [None] * len(v) for k, v in ids.items()}
    for p in pieces:
        assert p.doc_tokens == len(ids[p.doc_id]) and p.length * 4 == len(p.ids)
        assert back[p.doc_id][p.start : p.start + p.length] == [None] * p.length
        back[p.doc_id][p.start : p.start + p.length] = np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert back == ids
    for places in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0  # full, or a power of two: no padding


def test_fill_finds_the_best_sum():
    rng = np.random.default_rng(1)
    for _ in range(50):
        counts = {int(k): int(n) for k, n in zip(rng.integers(3, 40, 5), rng.integers(1, 4, 5))}
        pieces = [k for k, n in counts.items() for _ in range(n)]
        sums = {0}
        for k in pieces:
            sums |= {s + k for s in sums}
        taken = packing.fill(sorted(counts), counts, 50)
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= 50)
        assert all(n <= counts[k] for k, n in taken.items())


def test_token_counts_equal_a_unigram_tokenizer(spark):
    pieces = ["▁", "e", "r", "▁ri", "ver", "▁river", "st", "one", "o", "n", "1", "2", "▁cloud", "▁green", "een", "▁gr"]
    scores = ranked_scores(pieces)
    model = Tokenizer(Unigram([("<unk>", -100.0), *scores.items()], 0, False))
    texts = {1: "river stone river1 green12", 2: None, 3: "stone\tone  green one", 4: "é"}
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table(spark, texts), scores).collect()}
    for k in (1, 3):
        assert rows[k] == (4, sum(len(model.encode("▁" + w).ids) for w in texts[k].split()))
    assert rows[2] == (0, 0)
    assert rows[4] == (1, 3)  # the word start and the two bytes of a character that no piece covers


def test_languages_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    ends = {"aa": ["tion", "the", "ing", "and"], "bb": ["ung", "sch", "und", "der"]}
    rows = [(k, " ".join("".join(rng.choice(ends[lang], 2)) for _ in range(40)), lang, "s", 1.0) for k in range(200) for lang in ends]
    documents = spark.createDataFrame(rows, SCHEMA)
    found = identify_languages(documents.where("doc_id % 5 = 0"), language_profiles(documents.where("doc_id % 5 > 0"), "text", "lang"))
    assert all(r.lang == r.lang_pred and 0 < r.score <= 1 for r in found.collect())
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table(spark, {1: None, 2: "", 3: "12 !!"}), {"aa": [116]}).collect()}
    assert odd == dict.fromkeys((1, 2, 3), ("und", 0.0))


def test_fingerprints_follow_the_next_document(spark):
    texts = {k: t for k, t in ODD.items() if k != 7} | {30: prose(1, 50)}
    rows = {r.doc_id: r for r in fingerprint_edits(table(spark, texts), slices=4).collect()}
    order = sorted(texts, reverse=True)
    for k, after in zip(order, [*order[1:], order[0]]):
        text, following = texts[k] or "", texts[after] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert rows[k].n_chars == len(text)
        assert rows[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[k].edited_fingerprint == fingerprint(edited).astype(">u2").tobytes().hex()
    assert rows[9].fingerprint == rows[10].fingerprint and rows[10].near_next == 1.0
    assert phrase_ends("aababc") == [1, 3, 6]


def test_checksum_of_ids_is_that_of_zlib(spark):
    ids = np.array([5, 70000], "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").selectExpr("crc32(ids)").first()[0] == zlib.crc32(ids)


@pytest.mark.parametrize("capacity", [64])
def test_long_documents_fill_sequences_alone(capacity):
    packer = packing.Packer(capacity)
    assert list(packer.add(1, 130)) == [[(1, 0, 64)], [(1, 64, 64)]]
    assert list(packer.sequences(last=True)) == [[(1, 128, 2)]]
