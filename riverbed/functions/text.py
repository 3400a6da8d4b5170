"""Tokenising free text with built-in string expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The default kept alphabet: the ASCII letters a to z.
ASCII_LETTERS = "abcdefghijklmnopqrstuvwxyz"

_CLASS_SPECIAL = set("\\[]^-&")


def _char_class(alphabet: str) -> str:
    if alphabet == ASCII_LETTERS:
        return "a-z"
    return "".join("\\" + c if c in _CLASS_SPECIAL else c for c in dict.fromkeys(alphabet))


def tokens(line: Column, alphabet: str = ASCII_LETTERS) -> Column:
    """Array of tokens of ``line``.

    Lower-case, delete every character that is neither in ``alphabet`` nor a
    plain space (nothing is put in its place, so ``real-time`` becomes
    ``realtime`` and a tab joins its neighbours), split on runs of spaces and
    drop empty pieces.  Duplicates are kept in order.
    """
    cleaned = F.regexp_replace(F.lower(line), f"[^{_char_class(alphabet)} ]", "")
    return F.filter(F.split(cleaned, " +"), lambda t: t != "")


def capitalize(word: Column) -> Column:
    """First character upper-cased, the rest unchanged."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substring(word, 2, 1 << 30))
