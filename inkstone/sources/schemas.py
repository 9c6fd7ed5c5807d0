"""Declared schemas of the input tables and of the tables the library writes.

Tables are always read with these schemas, never inferred: partition inference would turn an
index id such as ``007`` into an integer, and a silently widened type would change results.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, BIN, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.BooleanType(),
    T.BinaryType(),
    T.TimestampNTZType(),
)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Input tables of a search store.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "search_indexes": _schema(("index_id", S), ("tenant", S), ("created_at", TS)),
    "index_fields": _schema(
        ("index_id", S), ("field_name", S), ("position", I), ("indexed", B), ("stored", B)
    ),
    "doc_feed": _schema(
        ("index_id", S), ("doc_id", L), ("commit_id", L), ("title", S), ("body", S), ("added_at", TS)
    ),
    "commit_log": _schema(("index_id", S), ("commit_id", L), ("committed_at", TS), ("writer_id", S)),
    "search_requests": _schema(
        ("request_id", L),
        ("index_id", S),
        ("query_text", S),
        ("top_k", I),
        ("as_of", TS),
        ("requested_at", TS),
    ),
    "metadata_writes": _schema(
        ("write_seq", L), ("index_id", S), ("path", S), ("content", BIN), ("written_at", TS)
    ),
    "catalog_metadata": _schema(("index_id", S), ("path", S), ("content", BIN), ("updated_at", TS)),
    "catalog_files": _schema(("index_id", S), ("path", S), ("deleted", B)),
    "object_listing": _schema(("object_key", S), ("size_bytes", L), ("last_modified", TS), ("etag", S)),
    "blob_chunks": _schema(
        ("write_id", L),
        ("index_id", S),
        ("path", S),
        ("chunk_seq", L),
        ("chunk", BIN),
        ("written_at", TS),
    ),
    "range_reads": _schema(
        ("read_id", L),
        ("index_id", S),
        ("path", S),
        ("start_byte", L),
        ("end_byte", L),
        ("requested_at", TS),
    ),
}

# Tables of a written search index.
POSTINGS = _schema(
    ("index_id", S),
    ("commit_id", L),
    ("doc_id", L),
    ("field", S),
    ("term", S),
    ("tf", L),
    ("dl", I),
)
FIELD_TOTALS = _schema(
    ("index_id", S), ("commit_id", L), ("field", S), ("n_docs", L), ("n_tokens", L)
)
STORED_FIELDS = _schema(
    ("index_id", S),
    ("commit_id", L),
    ("doc_id", L),
    ("title", S),
    ("body", S),
    ("title_stored", B),
    ("body_stored", B),
    ("title_dl", I),
    ("body_dl", I),
)
COMMIT_MARKERS = _schema(("index_id", S), ("commit_id", L), ("committed_at", TS), ("batch", S))

# Data tables of a written index carry the build run ("batch") that wrote them as their
# partition column; a commit marker names the batch that holds the commit.
BATCH = T.StructField("batch", S, True)
BUCKET = T.StructField("bucket", T.IntegerType(), True)

# Totals of each index after each commit time, and versions that a later commit replaced. Every build
# run writes both anew for the indexes it adds to.
SNAPSHOTS = _schema(
    ("index_id", S),
    ("committed_at", TS),
    ("last_commit_id", L),
    ("n_commits", L),
    ("n_docs", L),
    ("title_tokens", L),
    ("body_tokens", L),
)
REPLACED = _schema(("index_id", S), ("commit_id", L), ("doc_id", L), ("valid_to", TS))

INDEX_SCHEMAS: dict[str, T.StructType] = {
    "postings": POSTINGS,
    "field_totals": FIELD_TOTALS,
    "stored": STORED_FIELDS,
    "snapshots": SNAPSHOTS,
    "replaced": REPLACED,
    "commits": COMMIT_MARKERS,
}
