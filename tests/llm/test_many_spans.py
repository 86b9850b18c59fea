"""Offsets of personal data in texts with many matches."""

import re

import pytest

from tickerpulse.llm.personal_data import BLOCK, find_personal_data


@pytest.mark.parametrize("matches", [BLOCK - 1, BLOCK, 3 * BLOCK + 1])
def test_offsets_hold_across_blocks_of_matches(spark, matches):
    # Made-up addresses between characters of one and of several bytes.
    text = "".join(f"é😀 user{k}@mail.example{', ' * (k % 4)}\n" for k in range(matches))
    expected = [(m.start(), m.end(), m.group()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
    found = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(span) for span in found.email] == expected and len(expected) == matches
