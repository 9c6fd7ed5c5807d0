"""From published versions to an inverted index.

``field_rows`` applies each index's declared schema, ``tokenized_fields`` turns every indexed
field into its token list, and ``postings`` counts each distinct term per (version, field).
Only title and body carry text; other declared fields exist but are always empty.

At scale the expensive step is the term count. The words of a field are therefore counted inside
its row (``word_counts``), and counting shuffles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstone.functions.text import tokens, word_counts
from inkstone.operators.versions import VERSION_KEY, distinct_fields, field_flags, join_on_index
from inkstone.session import new_run_folder, written

TEXT_FIELDS = ("title", "body")
# Searched words that are sent to every executor, 8 bytes each; more are joined by a shuffle.
BROADCAST_TERMS = 4_000_000
# Postings that one task sorts, about.
SORTED_POSTINGS = 500_000


def field_text(field: str = "field") -> F.Column:
    return (
        F.when(F.col(field) == "title", F.col("title"))
        .when(F.col(field) == "body", F.col("body"))
        .otherwise(F.lit(None).cast("string"))
    )


def field_rows(versions: DataFrame, index_fields: DataFrame) -> DataFrame:
    """One row per version and declared field of its index, with the field's raw text and
    the declaration flags. Indexes without declared fields give no rows."""
    declared = F.collect_list(F.struct(F.col("field_name").alias("field"), "indexed", "stored"))
    fields = distinct_fields(index_fields).groupBy("index_id").agg(declared.alias("declared"))
    rows = join_on_index(versions, fields).select(*VERSION_KEY, "title", "body", F.inline("declared"))
    return rows.select(*VERSION_KEY, "field", field_text().alias("text"), "indexed", "stored")


def tokenized_fields(versions: DataFrame, index_fields: DataFrame, tokenizer=tokens) -> DataFrame:
    """One row per version and indexed field: token list in text order and its length.
    ``tokenizer`` maps a text column to its token array."""
    rows = field_rows(versions, index_fields).where("indexed")
    return rows.select(*VERSION_KEY, "field", tokenizer("text").alias("tokens")).withColumn(
        "dl", F.size("tokens").cast("int")
    )


def _indexed_tokens(field: str, tokenizer=tokens) -> Column:
    """Tokens of ``field`` in rows with their index's flags; none where it is not indexed."""
    return tokenizer(F.when(F.col(f"{field}_indexed"), F.col(field)))


def postings(
    versions: DataFrame,
    index_fields: DataFrame,
    terms: DataFrame | None = None,
    tokenizer=tokens,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per version, indexed field and distinct term: ``tf`` and the field's ``dl``.

    ``versions`` are distinct; their columns ``keep`` are added. With ``terms`` (columns ``index_id``,
    ``term``), postings of other terms are left out (see :func:`of_terms`).
    """
    fields = F.array(
        *[F.struct(F.lit(f).alias("field"), _indexed_tokens(f, tokenizer).alias("tokens")) for f in TEXT_FIELDS]
    )
    rows = join_on_index(versions, field_flags(index_fields)).select(*VERSION_KEY, *keep, F.inline(fields))
    return postings_from_tokens(rows.withColumn("dl", F.size("tokens").cast("int")), terms, keep)


def of_terms(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``rows`` whose (index_id, term) is in ``terms``.

    Words are compared by a 64-bit hash, so a rare other word may stay; searches look words up by name.
    The hashes are few bytes, so that the rows need no shuffle.
    """
    word = F.xxhash64("index_id", "term").alias("_word")
    known = written(terms.select(word).distinct(), new_run_folder(rows.sparkSession, "searched-words"))
    if known.count() <= BROADCAST_TERMS:
        known = F.broadcast(known)
    return rows.withColumn("_word", word).join(known, "_word", "left_semi").drop("_word")


def postings_from_tokens(tok: DataFrame, terms: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Postings of already tokenized fields (see :func:`tokenized_fields`), one row per version and field."""
    counted = tok.select(*VERSION_KEY, *keep, "field", "dl", F.inline(word_counts("tokens")))
    if terms is not None:
        counted = of_terms(counted, terms)
    return counted.select(*VERSION_KEY, "field", "term", "tf", "dl", *keep)


def counted_fields(versions: DataFrame, index_fields: DataFrame) -> DataFrame:
    """One row per version and indexed field: its length ``dl`` and its distinct words with their counts."""
    tok = tokenized_fields(versions, index_fields)
    return tok.select(*VERSION_KEY, "field", "dl", word_counts("tokens").alias("words"))


def sorted_postings(postings: DataFrame, keys: list[str]) -> DataFrame:
    """``postings`` sorted by ``keys`` in ranges of about ``SORTED_POSTINGS`` rows, so that a larger index needs
    more tasks and not larger ones. They are read three times: to count them, to find the ranges and to sort."""
    ranges = 1 + postings.count() // SORTED_POSTINGS
    return postings.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)


def field_totals(versions: DataFrame, index_fields: DataFrame) -> DataFrame:
    """Per index, commit and indexed field: distinct documents and summed token counts."""
    return totals_from_tokens(tokenized_fields(versions, index_fields))


def document_terms(versions: DataFrame, index_fields: DataFrame) -> DataFrame:
    """Distinct (index_id, doc_id, term) over all indexed fields of ``versions``, which hold each document
    once. Words are made distinct inside the row, so nothing is grouped."""
    words = F.array_distinct(F.concat(*[_indexed_tokens(f) for f in TEXT_FIELDS]))
    rows = join_on_index(versions, field_flags(index_fields))
    return rows.select("index_id", "doc_id", F.explode(words).alias("term"))


def totals_from_tokens(tok: DataFrame) -> DataFrame:
    """Field totals of already tokenized fields."""
    return tok.groupBy("index_id", "commit_id", "field").agg(
        # Versions are distinct per (index, commit, doc), so a row count is a distinct count.
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(F.col("dl").cast("long")).alias("n_tokens"),
    )


def field_lengths(tok: DataFrame) -> DataFrame:
    """Per version: token counts of its indexed title and body (0 when not indexed)."""
    return tok.groupBy(*VERSION_KEY).agg(
        F.coalesce(F.max(F.when(F.col("field") == "title", F.col("dl"))), F.lit(0)).alias("title_dl"),
        F.coalesce(F.max(F.when(F.col("field") == "body", F.col("dl"))), F.lit(0)).alias("body_dl"),
    )


def stored_fields(versions: DataFrame, index_fields: DataFrame) -> DataFrame:
    """One row per version: the stored title and body (null when that field is not stored,
    or the index declares no fields) and the flags."""
    flags = field_flags(index_fields)
    return join_on_index(versions, flags, "left").select(
        *VERSION_KEY,
        F.when(F.col("title_stored"), F.col("title")).alias("title"),
        F.when(F.col("body_stored"), F.col("body")).alias("body"),
        F.coalesce("title_stored", F.lit(False)).alias("title_stored"),
        F.coalesce("body_stored", F.lit(False)).alias("body_stored"),
    )
