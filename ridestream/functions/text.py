"""Tokenizer: lower-case, then split at every run of non-word ASCII characters.

A word character is an ASCII letter, an ASCII digit or the underscore, so
``Größe`` gives ``gr`` and ``e``. Lower-casing is Unicode-aware and happens
before the split, on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators: any run of characters other than ASCII letters, digits and underscore.
SEPARATOR = "[^A-Za-z0-9_]+"


def tokens(text: str | Column) -> Column:
    """Array of the tokens of ``text`` in order; null text gives an empty array."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(text), SEPARATOR)
    return F.coalesce(F.filter(parts, lambda w: w != F.lit("")), F.array().cast("array<string>"))
