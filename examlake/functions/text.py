"""Predicates and normalization for free text. Null and the empty string are distinct values."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace: tab to carriage return, the four information separators, next-line and
# every separator character. The regex class \s covers only a subset of these.
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"

BYTE_ORDER_MARK = "\ufeff"

DIGEST_LENGTH = 64

# Maps each precomposed letter in the Latin blocks to its unaccented base letter.
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (decomposed := unicodedata.normalize("NFD", letter)) != letter
}


def matches_fully(text: Column, pattern: str) -> Column:
    """Check that the whole string matches. Unlike ``$``, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_present(text: Column) -> Column:
    """Check that a string is neither null nor empty. It is not trimmed, so a space passes."""
    return text.isNotNull() & (text != "")


def is_not_empty(text: Column) -> Column:
    """Check that a value is not the empty string; null passes."""
    return ~text.eqNullSafe("")


def has_text(text: Column) -> Column:
    """Check for a non-whitespace character. The result is unaffected by ``normalize_text``."""
    return text.isNotNull() & text.rlike(f"[^{WHITESPACE_CHARS}]")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "))


def normalize_text(text: Column) -> Column:
    """Lowercase the text and normalize its whitespace, preserving accents."""
    return normalize_whitespace(F.lower(text))


def strip_accents(text: Column) -> Column:
    """Remove accents from Latin letters, whether precomposed or written as combining marks."""
    translated = F.translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return F.regexp_replace(translated, r"\p{Mn}+", "")


def fold(text: Column) -> Column:
    """Build a match key by normalizing case and whitespace and stripping accents."""
    return strip_accents(normalize_text(text))


def hash_long_key(text: Column) -> Column:
    """Build a grouping or join key for free text: the text itself if short, else its SHA-256.

    Only digests are ``DIGEST_LENGTH`` bytes long, so hashed and unhashed keys never collide.
    """
    return F.when(F.octet_length(text) < DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def replace_sentinel(text: Column, sentinel: str, replacement: str) -> Column:
    """Replace values that exactly equal ``sentinel`` (case-sensitive)."""
    return F.when(text == sentinel, replacement).otherwise(text)
