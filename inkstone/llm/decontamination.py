"""Benchmark decontamination as a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A document can only contain a
window if it contains all of its words, so it is enough to look for one of them: the word that is
rarest in the documents. Where a document has this word, its position gives the only place where
the window can start. The place must lie within the document, and the words there must equal the
window. All this happens while the documents are scanned; only confirmed places are shuffled.

Windows are sent to the executors in blocks of at most ``BLOCK_WINDOWS``, so a broadcast has a
fixed bound; a larger benchmark takes more scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.tables import ascii_lower, documents, drop_rows, join_rows, keyed, saved
from inkstone.sources.tables import table_path

WINDOW_WORDS = 13
BLOCK_WINDOWS = 50_000


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters (lower-cased) and characters outside ASCII."""
    return F.array_remove(F.split(ascii_lower(text), "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of each item, with a block number; an item of fewer words is one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.coalesce("text", F.lit(""))).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window_words)))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1))
    windows = items.select("item_id", "w", "length", starts.alias("start"))
    return windows.select("item_id", "length", F.slice("w", F.col("start"), F.col("length")).alias("window")).distinct()


def rarest_words(placed: DataFrame, windows: DataFrame) -> DataFrame:
    """Add to each window its rarest word (``word``) and that word's place in it (``at``)."""
    each = windows.select("*", F.posexplode("window").alias("at", "word"))
    wanted = each.select("word").distinct()
    counts = placed.join(F.broadcast(wanted), "word").groupBy("word").agg(F.count("*").alias("n"))
    return (
        each.join(counts, "word")
        .groupBy("item_id", "length", "window")
        .agg(F.min(F.struct("n", "word", "at")).alias("rarest"), F.count("*").alias("found"))
        # A word that no document has rules the window out.
        .where(F.col("found") == F.col("length"))
        .select("item_id", "length", "window", "rarest.word", "rarest.at")
    )


def contained_windows(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Every place where a window occurs: ``doc_id``, ``text_hash``, ``start``, ``length``, ``item_id``."""
    windows = saved(item_windows(benchmark, window_words), "benchmark-windows")
    blocks = max(1, -(-windows.count() // (BLOCK_WINDOWS // 2)))
    texts = keyed(docs).select("doc_id", "text_hash", words(F.col("text")).alias("words"))
    placed = texts.select("*", F.posexplode("words").alias("pos", "word"))
    found = []
    for block in range(blocks):
        some = windows.where(F.pmod(F.xxhash64("item_id", "window"), F.lit(blocks)) == block)
        prefixes = saved(rarest_words(placed.select("word"), some), "benchmark-prefixes")
        start = F.col("pos") - F.col("at")
        fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
        places = placed.join(F.broadcast(prefixes), "word").where(fits)
        exact = places.where(F.slice("words", start + 1, F.col("length")) == F.col("window"))
        found.append(exact.select("doc_id", "text_hash", start.alias("start"), "length", "item_id"))
    return reduce(DataFrame.unionByName, found)


def contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_share: int = 20
) -> DataFrame:
    """How much of each document comes from benchmark items.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window), ``items`` (ids found, sorted as strings), ``contaminated``
    (at least one word in ``min_share`` is hit). Null and empty texts have no words and are clean, as
    are all documents if the benchmark is empty. Items without a text or with no words are ignored.
    """
    places = contained_windows(docs, benchmark, window_words)
    hit = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    hits = (
        places.groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("items"))
        .select("doc_id", "text_hash", F.size(F.array_distinct(hit)).cast("long").alias("n_hit"), "items")
    )
    sizes = keyed(docs).select("doc_id", "text_hash", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    rows = join_rows(sizes, saved(hits, "benchmark-hits"), "left")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.select(
        "doc_id", "text_hash", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * min_share >= F.col("n_words"))).alias("contaminated"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents."""
    return drop_rows(docs, saved(contamination(docs, benchmark).where("contaminated").select("doc_id", "text_hash"), "contaminated"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return contamination(documents(spark, tables_dir), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
