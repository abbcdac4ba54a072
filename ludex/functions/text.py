"""Text expressions: trimming, normalising names, tokens and word n-grams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of two or more letters, digits or underscores (Unicode aware).
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def normalised_name(col: Column) -> Column:
    """Trimmed and lower-cased name; NULL when the result is empty."""
    s = F.lower(strip_ws(col))
    return F.when(s != "", s)


def tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Tokens of ``text`` in order, without the stop words (repeats kept)."""
    toks = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    if not stop_words:
        return toks
    stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    return F.filter(toks, lambda t: ~F.array_contains(stop, t))


def ngrams(toks: Column, n: int) -> Column:
    """All n-grams of consecutive tokens, joined by single spaces (empty if too short)."""
    size = F.size(toks)
    grams = F.transform(
        F.sequence(F.lit(0), size - n),
        lambda i: F.array_join(F.slice(toks, i + 1, n), " "))
    return F.when(size >= n, grams).otherwise(F.array().cast("array<string>"))


def word_ngrams(toks: Column, max_n: int = 3) -> Column:
    """Every 1..max_n-gram of the token list, in one array."""
    return F.concat(*[ngrams(toks, n) for n in range(1, max_n + 1)])
