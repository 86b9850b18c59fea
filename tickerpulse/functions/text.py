"""Comment text cleaning, as JVM-side column expressions.

The steps run in a fixed order, because each one changes what the next sees:
handles, links, non-word runs, case, then tokens and stop words.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the cleaning steps (Java regular expressions).
HANDLE_PATTERN = r"@\S+"          # '@' and the non-space run after it (also e-mail domains)
LINK_PATTERN = r"http\S+"         # lower-case 'http' and the non-space run after it
WORD_PATTERN = r"[A-Za-z0-9_]+"   # a run of ASCII letters, digits and '_'


def strip_space(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def strip_handles(text: Column) -> Column:
    """Delete every '@' together with the non-white-space run after it."""
    return F.regexp_replace(text, HANDLE_PATTERN, "")


def strip_links(text: Column) -> Column:
    """Delete every lower-case 'http' and the run after it; 'HTTP' stays."""
    return F.regexp_replace(text, LINK_PATTERN, "")


def strip_non_word(text: Column) -> Column:
    """The runs of word characters with one space between them (ASCII only).

    Taking the words out is several times faster than replacing what parts them.
    """
    return F.array_join(F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0)), " ")


def tokenize(text: Column) -> Column:
    """Lower-case and split on spaces; empty pieces are kept for the next step."""
    return F.split(F.lower(text), " ")


def word_array(words: Iterable[str]) -> Column:
    """A word list as one array literal."""
    return F.lit(sorted({w for w in words if w is not None})).cast("array<string>")


def remove_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop empty tokens and tokens in ``words``, keeping order and repeats.

    The word list becomes a literal ``IN`` list, which Spark tests as a hash set.
    """
    stop = sorted({w for w in words if w is not None})
    if not stop:
        return F.filter(tokens, lambda t: t != F.lit(""))
    return F.filter(tokens, lambda t: (t != F.lit("")) & ~t.isin(*stop))


def clean_tokens(body: Column, stop_words: Iterable[str]) -> Column:
    """Cleaned tokens of a body, in order, repeats kept; NULL body gives []."""
    text = strip_non_word(strip_links(strip_handles(F.coalesce(body, F.lit("")))))
    return remove_words(tokenize(text), stop_words)


def join_tokens(tokens: Column) -> Column:
    """The cleaned text ``final``: tokens joined by single spaces."""
    return F.array_join(tokens, " ")


def split_final(final: Column) -> Column:
    """Tokens of a cleaned text, in order, repeats kept; '' gives []."""
    return F.filter(F.split(F.coalesce(final, F.lit("")), " "), lambda t: t != F.lit(""))


def is_word_token(text: Column) -> Column:
    """True when the text could survive cleaning as one token."""
    return text.rlike(r"^[A-Za-z0-9_]+$")
