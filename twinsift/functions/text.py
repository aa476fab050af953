"""Tokenization and shingling. Text is not case-folded or normalised; null is treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.evaluation import ColumnFunction, evaluate_once

# Regex character classes that define a token for each of the two tokenizers.
ALNUM_CHARACTERS = r"\p{IsAlphabetic}0-9"
WORD_CHARACTERS = r"\p{L}\p{N}_"


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def alnum_tokens(text: Column) -> Column:
    """Tokenize text into runs of alphabetic characters and ASCII digits.

    A separator before the first run produces a leading empty token, and empty text produces a
    single empty token: ``"!a b"`` gives ``["", "a", "b"]`` and ``"!!!"`` gives ``[]``.
    """
    token_pattern = f"[{ALNUM_CHARACTERS}]+"
    leading_empty_pattern = rf"\A(?=[^{ALNUM_CHARACTERS}]++[{ALNUM_CHARACTERS}]|\z)"
    return _extract_matches(text, f"{token_pattern}|{leading_empty_pattern}")


def word_tokens(text: Column) -> Column:
    """Tokenize text into non-empty runs of letters, numbers and underscores."""
    return _extract_matches(text, f"[{WORD_CHARACTERS}]+")


def shingles(
    tokens: Column,
    size: int,
    min_tokens: int,
    transform: ColumnFunction = lambda shingle: shingle,
) -> Column:
    """Build space-joined shingles of ``size`` tokens in order, applying ``transform`` to each.

    Inputs with fewer than ``min_tokens`` tokens produce no shingles. Inputs that meet the minimum
    but have fewer than ``size`` tokens produce a single shingle containing all of them.
    """
    space = F.lit(" ")

    def build_shingles(words: Column) -> Column:
        def build_shingle(start: Column) -> Column:
            parts = [F.get(words, start)]
            for offset in range(1, size):
                parts += [space, F.get(words, start + offset)]
            return transform(F.concat(*parts))

        n_words = F.size(words)
        result = F.when(n_words < min_tokens, F.array())
        if min_tokens < size:
            result = result.when(
                n_words < size, F.array(transform(F.array_join(words, " ")))
            )
        return result.otherwise(
            F.transform(F.sequence(F.lit(0), n_words - size), build_shingle)
        )

    return evaluate_once(tokens, build_shingles)
