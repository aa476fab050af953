"""Shingle hash functions that map a string column to a bigint column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.functions.evaluation import evaluate_once


def _sha1_first_word(shingle: Column) -> Column:
    return F.conv(F.substring(F.sha1(shingle), 1, 8), 16, 10).cast("bigint")


def sha1_signed(shingle: Column) -> Column:
    """Return the first four bytes of the SHA-1 digest as a signed big-endian integer."""
    return F.shiftright(F.shiftleft(_sha1_first_word(shingle), 32), 32)


def sha1_unsigned(shingle: Column) -> Column:
    """Return the first four bytes of the SHA-1 digest as an unsigned little-endian integer."""

    def swap_bytes(word: Column) -> Column:
        return (
            F.shiftleft(word.bitwiseAND(0xFF), 24)
            .bitwiseOR(F.shiftleft(word.bitwiseAND(0xFF00), 8))
            .bitwiseOR(F.shiftright(word, 8).bitwiseAND(0xFF00))
            .bitwiseOR(F.shiftright(word, 24))
        )

    return evaluate_once(_sha1_first_word(shingle), swap_bytes)
