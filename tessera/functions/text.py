"""Text column expressions: normalisation and tokenisation for word counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters kept by normalisation: ASCII letters, ASCII digits and the space U+0020.
# Runs of other characters are deleted in one match each.
NON_WORD_CHARS = "[^A-Za-z0-9 ]+"
# The ASCII characters that normalisation deletes (controls, punctuation, symbols), built by rule.
ASCII_NON_WORD = "".join(chr(c) for c in range(128) if not (chr(c).isalnum() or c == 32))
# Line breaks: \r\n, a lone \r or a lone \n.
LINE_BREAK = "\r\n|\r|\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_word(col: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and the space.

    A line whose character count equals its byte count is pure ASCII; there a
    character-map ``translate`` does the deletion, which is several times
    cheaper than a regular expression.  Other lines use the regex.
    """
    c = _col(col)
    return F.when(F.length(c) == F.octet_length(c), F.translate(c, ASCII_NON_WORD, "")).otherwise(
        F.regexp_replace(c, NON_WORD_CHARS, ""))


def normalize_text(col: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and the space, then lower-case and trim.

    Deletion glues neighbours, so "don't" becomes "dont"; tabs and accented
    letters vanish as well.  ``trim`` removes spaces only.
    """
    return F.trim(F.lower(strip_non_word(col)))


def line_breaks_to_spaces(col: Column | str) -> Column:
    """Turn every line break into a space.

    Normalising a multi-line text line by line and splitting on spaces gives the
    same tokens as normalising it once after this replacement: the break only
    separates tokens.  It saves exploding the text into lines first.
    """
    return F.regexp_replace(_col(col), "[\r\n]", " ")


def tokenize(df: DataFrame, col: Column | str, keep_empty: bool = False, out: str = "word") -> DataFrame:
    """One row per token of ``col`` split on the single space U+0020.

    With ``keep_empty`` the empty tokens produced by leading, trailing or repeated
    spaces are kept (raw tokenisation); otherwise they are dropped.
    """
    tokens = df.select(F.explode(F.split(_col(col), " ")).alias(out))
    return tokens if keep_empty else tokens.where(F.col(out) != "")


def normalized_tokens(df: DataFrame, col: Column | str, out: str = "word", *carry: str) -> DataFrame:
    """Normalised, non-empty tokens of a text column, one row each, carrying extra columns.

    Trimming is skipped here: it only removes leading and trailing spaces, whose
    empty tokens are dropped anyway.
    """
    cleaned = F.lower(strip_non_word(col))
    exploded = df.select(*carry, F.explode(F.split(cleaned, " ")).alias(out))
    return exploded.where(F.col(out) != "")
