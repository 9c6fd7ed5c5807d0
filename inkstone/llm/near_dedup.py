"""Near-duplicate detection with bottom-k sketches.

A document is the set of its word shingles, hashed once. Its sketch retains the k smallest hashes.
Two similar documents share most retained values, so each document is listed only under its rarest
ones: as many as it takes for two similar documents to meet in a list. A text whose retained values
are mostly its own is in no list at all, and a passage found everywhere brings nobody together.

A list never becomes pairs. Its most typical member is its hub, and all members of lists with the
same hub form a family. Families are cut into blocks, and each block is searched for links, starting
at the hub: the sketch of the union estimates the similarity, and the full sets confirm it. A search
follows links from member to member, so it reports a chain that connects them, not each pair. Members
that no chain connects with the hub, usually few, are then searched for in all other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkstone.llm.tables import documents, join_rows, keep_rows, keyed, saved
from inkstone.llm.word_arrays import Words, chunks, lists, mixed, range_hashes, words_of

RETAINED = 32
# A block holds about as many members, and shingles of them, at most.
BLOCK_MEMBERS = 1000
BLOCK_SHINGLES = 4_000_000
# A link is missed if its sketches agree less than this many standard deviations below the mean.
DEVIATIONS = 6


def least_shared(retained: int, percent: int) -> int:
    """Retained values that two documents of this similarity share, but for odds of about 1e-8."""
    share = percent / 100
    return max(1, math.floor(retained * share - DEVIATIONS * math.sqrt(retained * share * (1 - share))))


def shingle_sets(words: Words, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; fewer words than ``size`` are one shingle."""
    starts, hashes = words.windows(size)
    at = np.searchsorted(starts, words.bounds)
    hashes = hashes >> np.uint64(1)
    for i in range(len(words.bounds) - 1):
        first, last = words.bounds[i : i + 2]
        if 0 < last - first < size:
            short = range_hashes(mixed(words.hashes[first:last]), np.array([0]), np.array([last - first]))
            yield short >> np.uint64(1)
        else:
            yield np.unique(hashes[at[i] : at[i + 1]])


def _sketch_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = list(shingle_sets(words_of(batch.column("text"), lower=True), size))
            sketches = [s[:RETAINED] for s in sets]
            sums = [np.array([mixed(s, salt).sum(dtype=np.uint64) for s in sets]).view(np.int64) for salt in (1, 2)]
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sketches])])
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64())]
            columns += [pa.array(sums[0]), pa.array(sums[1]), lists(np.concatenate(sketches), bounds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "a", "b", "sketch"])

    return rows


def families(sets: DataFrame, percent: int) -> DataFrame:
    """Which distinct sets may be similar: rows of ``hub``, member ``node`` and its ``n_shingles``."""
    values = sets.select("node", "n_shingles", F.explode("sketch").alias("value"))
    shared = saved(values.groupBy("value").agg(F.count("*").alias("n")).where("n > 1"), "near-values")
    least = F.get(F.array(*[F.lit(least_shared(k, percent)) for k in range(1, RETAINED + 1)]), F.least("n_shingles", F.lit(RETAINED)).cast("int") - 1)
    nodes = (
        values.join(shared, "value")
        .groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"), F.sum("n").alias("weight"))
        .withColumn("listed", F.size("values") - least + 1).where("listed > 0")
    )
    listed = nodes.select("node", "n_shingles", "weight", F.explode(F.slice("values", F.lit(1), F.col("listed"))).alias("v"))
    listed = saved(listed.select("node", "n_shingles", "weight", "v.value"), "near-lists")
    hubs = listed.groupBy("value").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"), F.count("*").alias("n"))
    hubs = saved(hubs.where("n > 1").select("value", "hub"), "near-hubs")
    return saved(listed.join(hubs, "value").select("hub", "node", "n_shingles").distinct(), "near-families")


def in_blocks(members: DataFrame, block: str, blocks: str) -> DataFrame:
    """Deal the members of each hub into blocks; ``blocks`` is their number."""
    size = F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)
    sizes = saved(members.groupBy("hub").agg(F.ceil(size).cast("int").alias(blocks)), "near-sizes")
    return members.join(sizes, "hub").withColumn(block, F.pmod(F.xxhash64("node", F.lit(block)), F.col(blocks)).cast("int"))


def searches(members: DataFrame, guests: DataFrame | None = None) -> DataFrame:
    """In which searches each ``node`` takes part: one search for each block, or for each block and block of guests.

    The hub takes part in all of its family, so that a search connects most members at once.
    """
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    own = F.when(F.col("node") == F.col("hub"), every).otherwise(F.array("block"))
    if guests is None:
        rows = members.select("hub", "node", F.lit(-1).alias("i"), F.explode(own).alias("j"))
    else:
        parts = saved(guests.select("hub", "parts").distinct(), "near-parts")
        hosts = members.join(parts, "hub").withColumn("i", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        rows = hosts.select("hub", "node", "i", F.explode(own).alias("j"))
        rows = rows.union(guests.select("hub", "node", F.col("part").alias("i"), F.explode(every).alias("j"))).distinct()
    return rows.groupBy("node").agg(F.collect_list(F.struct("hub", "i", "j")).alias("pairs"))


def _member_rows(size: int):
    """The full shingle set of each text, once for each search."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            sets = list(shingle_sets(words_of(batch.column("text"), lower=True), size))
            pairs = batch.column("pairs")
            own = np.repeat(np.arange(len(sets)), np.diff(pairs.offsets.to_numpy()))
            flat = pairs.flatten()
            # Rows leave in batches of bounded size.
            filled = np.cumsum([len(sets[i]) for i in own]) // BLOCK_SHINGLES
            cuts = np.flatnonzero((np.diff(filled) > 0) | (np.arange(1, len(own)) % 2000 == 0)) + 1
            cuts = cuts.tolist()
            for at, end in zip([0, *cuts], [*cuts, len(own)]):
                part = own[at:end]
                some = [sets[i] for i in part]
                bounds = np.concatenate([[0], np.cumsum([len(s) for s in some])])
                fields = flat.slice(at, len(part)).flatten()
                columns = [*fields, batch.column("node").take(pa.array(part)), lists(np.concatenate(some), bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["hub", "i", "j", "node", "shingles"])

    return rows


def union_estimates(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one sketch to others, by the share of common values in the sketch of the union."""
    both = np.sort(np.concatenate([np.broadcast_to(one, others.shape), others], axis=1), axis=1)
    common = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != np.uint64(2**64 - 1))
    real = both != np.uint64(2**64 - 1)
    rank = np.cumsum(real, axis=1)
    rank[:, 1:] -= np.cumsum(common, axis=1)
    within = rank <= RETAINED
    return (common & within[:, 1:]).sum(axis=1) / np.maximum(1, np.where(within & real, rank, 0).max(axis=1))


def links_among(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all members (two or more) that any chain connects, and the members apart from the first."""
    sketches = np.full((len(sets), RETAINED), 2**64 - 1, np.uint64)
    for i, s in enumerate(sets):
        sketches[i, : min(RETAINED, len(s))] = s[:RETAINED]
    share = percent / 100
    sizes = np.array([len(s) for s in sets])
    kept = np.minimum(sizes, RETAINED)
    floor = share - DEVIATIONS * np.sqrt(share * (1 - share) / kept)
    rest, found, apart = np.arange(len(sets)), [], None
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            near = rest[union_estimates(sketches[one], sketches[rest]) >= np.minimum(floor[one], floor[rest])]
            if not len(near):
                continue
            values = np.concatenate([sets[i] for i in near])
            place = np.minimum(np.searchsorted(sets[one], values), len(sets[one]) - 1)
            starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
            common = np.add.reduceat((sets[one][place] == values).astype(np.int64), starts)
            linked = near[100 * common >= percent * (sizes[one] + sizes[near] - common)]
            found += [(int(nodes[one]), int(nodes[i])) for i in linked]
            queue += list(linked)
            rest = rest[~np.isin(rest, linked)]
        apart = rest if apart is None else apart
    return found, nodes[apart]


def _link_rows(percent: int):
    """Make each search; its rows follow one another. A row without ``v`` tells that ``u`` is apart from the hub."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, nodes, sets = None, [], []

        def links() -> pa.RecordBatch:
            # The hub comes first: most members are linked with it.
            order = sorted(range(len(nodes)), key=lambda i: (nodes[i] != pair[0], nodes[i]))
            found, apart = links_among(np.array(nodes)[order], [sets[i] for i in order], percent)
            found += [(int(node), None) for node in apart]
            columns = [[pair[0]] * len(found), *([x[k] for x in found] for k in (0, 1))]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["hub", "u", "v"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("hub", "i", "j", "node")))
            column = batch.column("shingles")
            values, bounds = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
            for k, (*key, node) in enumerate(keys):
                if key != pair:
                    if len(nodes) > 1:
                        yield links()
                    pair, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(values[bounds[k] : bounds[k + 1]].copy())
        if len(nodes) > 1:
            yield links()

    return rows


def found_links(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Make the searches in ``pairs`` of each ``node`` and its ``text``."""
    sets = members.mapInArrow(_member_rows(shingle_words), "hub long, i int, j int, node long, shingles array<long>")
    grouped = sets.repartition("hub", "i", "j").sortWithinPartitions("hub", "i", "j", "node")
    return saved(grouped.mapInArrow(_link_rows(percent), "hub long, u long, v long"), "near-found")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked ``node`` can reach, as ``root``."""
    both = saved(links.union(links.select("v", "u")).toDF("node", "other").distinct(), "near-links")
    roots = saved(both.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "near-roots")
    while True:
        around = both.join(roots.toDF("other", "root"), "other").groupBy("node").agg(F.min("root").alias("reached"))
        step = roots.join(around, "node").select("node", "root", F.least("root", "reached").alias("new"))
        # The root of the root is reached as well.
        jump = step.join(roots.toDF("new", "beyond"), "new")
        after = saved(jump.select("node", "root", F.least("new", "beyond").alias("new")), "near-roots")
        roots = after.select("node", F.col("new").alias("root"))
        if after.where("new != root").isEmpty():
            return roots


def near_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Connect documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to, itself included), ``kept`` (it is that document).
    Null texts and texts without words have no shingles and no links. A null ``doc_id`` is smaller
    than any other. Repeated rows get equal results.
    """
    texts = keyed(docs)
    columns = "doc_id long, text_hash long, n_shingles long, a long, b long, sketch array<long>"
    rows = saved(texts.mapInArrow(_sketch_rows(shingle_words), columns), "near-sketches")
    same = ["n_shingles", "a", "b"]
    # Equal sets are linked without being compared: the first document stands for all of them.
    sets = rows.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("doc_id", "text_hash", "sketch")).alias("first"))
    sets = saved(sets.select(F.monotonically_increasing_id().alias("node"), *same, "first.*"), "near-sets")

    families_of = in_blocks(families(sets, percent), "block", "blocks")
    large = families_of.where("blocks > 1")
    wanted = sets.select("node", "doc_id", "text_hash").join(searches(families_of), "node")
    # The same join at every size: the list of wanted texts grows with the corpus.
    members = join_rows(texts, saved(wanted, "near-wanted").hint("merge"), "inner")
    members = saved(members.select("node", "text", "pairs"), "near-texts")
    near_hub = found_links(members, shingle_words, percent)

    apart = near_hub.where("v is null").select("hub", F.col("u").alias("node"))
    guests = saved(in_blocks(large.join(apart, ["hub", "node"]), "part", "parts"), "near-guests")
    again = members.drop("pairs").join(searches(large, guests), "node")
    links = near_hub.union(found_links(again, shingle_words, percent)).where("v is not null")
    roots = components(links.select("u", "v"))

    rooted = sets.join(roots, "node", "left").select(*same, "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = saved(rooted.groupBy("root").agg(F.min(F.struct("doc_id")).alias("lowest")), "near-lowest")
    known = saved(rooted.drop("doc_id").join(lowest, "root").select(*same, "lowest"), "near-known")
    found = rows.drop("sketch").join(known, same, "left")
    component = F.when(F.col("lowest").isNull(), F.col("doc_id")).otherwise(F.col("lowest.doc_id"))
    return found.select(
        "doc_id", "text_hash", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    return keep_rows(docs, saved(near_groups(docs).where("kept").select("doc_id", "text_hash"), "near-keep"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: shingles of three words, similarity of 85 % or more."""
    return near_groups(documents(spark, tables_dir), shingle_words=3, percent=85).drop("text_hash")
