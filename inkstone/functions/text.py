"""Text expressions shared by indexing and querying.

A token is a maximal run of Unicode letters (category L) and digits (category N) in the
lower-cased text. Documents and queries go through the same expression, so a query word
matches exactly the document words it should, whatever their case. Everything here is a
built-in JVM expression and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a run of letters and digits, any script.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def tokens(text: Column | str) -> Column:
    """Array of lower-case word tokens in text order, repeats kept; null text gives []."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(
        F.regexp_extract_all(F.lower(col), F.lit(WORD_PATTERN), F.lit(0)),
        F.array().cast("array<string>"),
    )


def distinct_tokens(text: Column | str) -> Column:
    """Distinct tokens of a text, the terms of a keyword query."""
    return F.array_distinct(tokens(text))


def word_counts(words: Column | str) -> Column:
    """Distinct words of a token list, each with its count: an array of (``term``, ``tf``).

    Equal words stand together once sorted, so a count is the distance to the next word's first place.
    """
    bound = lambda value, use: F.transform(F.array(value), use)[0]

    def counts(s: Column) -> Column:
        begins = lambda word, i: F.when((i == 0) | (word != F.get(s, i - 1)), i)
        first = F.filter(F.transform(s, begins), lambda i: i.isNotNull())
        count = lambda p, i, n: (F.coalesce(F.get(p, n + 1), F.size(s)) - i).cast("long")
        return bound(first, lambda p: F.transform(p, lambda i, n: F.struct(F.get(s, i).alias("term"), count(p, i, n).alias("tf"))))

    return bound(F.sort_array(words), counts)


def token_count(text: Column | str) -> Column:
    """Number of tokens in a text, as int, counted without building the token array."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_count(F.lower(F.coalesce(col, F.lit(""))), F.lit(WORD_PATTERN)).cast("int")


def has_word(text: Column | str) -> Column:
    """True when the text holds at least one letter or digit; false for null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.rlike(WORD_PATTERN), F.lit(False))
