"""The similarity join against a comparison of all pairs."""

import itertools

import numpy as np
import pytest

from tests.llm.test_documents import ODD, SCHEMA, plain_sets, prose, table
from tickerpulse.llm.similarity_join import similar_documents


def components(texts, percent):
    sets, root = plain_sets(texts), {k: k for k in texts}

    def find(k):
        return k if root[k] == k else find(root[k])

    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: (len(sets[k]), find(k)) for k in texts}


def edited(words, seed, edits):
    rng, copy = np.random.default_rng(seed), list(words)
    for i in rng.integers(0, len(words), edits):
        copy[i] = f"new{seed}"
    return " ".join(copy)


@pytest.mark.parametrize("percent", [80, 60])
def test_components_equal_brute_force(spark, percent):
    texts, base = dict(ODD), prose(100, 150).split()
    passage = prose(7, 70)
    for k in range(60):  # near copies on either side of the threshold, and others that share a passage only
        texts[100 + k] = edited(base, k, k % 9)
        texts[200 + k] = passage + " " + prose(200 + k, 20 + 3 * k)
        texts[300 + k] = " ".join(prose(300 + k // 6, 8 + k // 6).split()[: 8 + k // 6 - k % 3])
    rows = similar_documents(table(spark, texts), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == components(texts, percent)


def test_empty_tables_null_and_repeated_ids(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    a, b = prose(1, 40), prose(2, 40)
    rows = spark.createDataFrame([(None, a, "en", "s", 1.0), (7, a, "en", "s", 1.0), (7, b, "en", "s", 1.0), (9, b + " end", "en", "s", 1.0), (None, None, None, None, None)], SCHEMA)
    found = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in similar_documents(rows).collect())
    assert found == [("7", 36, 7), ("7", 36, 7), ("9", 37, 7), ("None", 0, None), ("None", 36, 7)]
