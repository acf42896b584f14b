"""Near duplicates: banded MinHash candidates, tested by growing evidence, then confirmed exactly.

1. Each text becomes its set of word shingles and a MinHash signature. Texts
   with equal sets are one node from here on, however many copies there are.
2. Signatures are cut into bands. Nodes that agree on a band share a bucket and
   are candidates.
3. A candidate pair's signatures are compared in batches. After each batch the
   pair is dropped if, given the agreements so far, the probability that it
   reaches the wanted similarity is below ``miss_probability``.
4. The survivors are confirmed on their full sets, and connected components
   of the links give the groups.

Buckets never give all their pairs. First, every node is compared with one member of
its buckets at a time. A bucket stays in these rounds as long as many of its members
find a link there, so a large group of near copies falls together in a few of them.
What is left are nodes that share a bucket but not much more, such as texts around one
common passage, or copies with many edits each. Their shingles are put in one order,
common ones last. Two sets that are alike enough must then share one of their first
shingles, so only nodes that do stay. Each of them is compared with the central member of
its buckets, and described by what differs there. Nodes close to the centre are linked
through it; two others can only be alike if they share enough of their differences,
which edits made apart from each other do not. So neither makes pairs in large groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.llm.components import connected_components
from tableshift.llm.shingles import mixed, shingle_sets
from tableshift.llm.tables import column, discard, free_name, read_table, sieve, sifted, stored

BANDS, BAND_ROWS = 48, 7  # misses a pair of similarity 0.8 with a probability of 1 in 80,000
HASHES = BANDS * BAND_ROWS
BATCH = 48  # signature values compared at once
WORTHWHILE = 32  # a bucket stays in the one-partner rounds while one in so many members finds a link
COMMON_SHINGLES = 200_000  # so many are known by name when shingles are put in order; any order finds all links
LEVELS = 7  # of distance from a centre; more of them make fewer pairs and more rows
PAIR = ["a", "b"]

_random = np.random.default_rng(20240301)
_FACTORS = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``HASHES`` hash functions over a set, as 32-bit numbers."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), 2048):
        np.minimum(least, (values[start : start + 2048, None] * _FACTORS + _OFFSETS).min(axis=0), out=least)
    return least


def _bucket_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature, different for different bands."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in values.reshape(BANDS, BAND_ROWS).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _prints(words: int):
    """Arrow batches of ``(id, text_key, text)`` to ``(id, text_key, n_shingles, node, keys)``, a key for each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, keys = [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                counts.append(len(shingles))
                nodes.append(blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                keys.append(_bucket_keys(signature(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(counts, pa.int64()), pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "text_key", "n_shingles", "node", "keys"],
            )

    return run


def _sets(words: int):
    """Arrow batches of ``(node, text)`` to ``(node, signature, shingles)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                sets = list(shingle_sets(part.column("text"), words))
                signatures = pa.array([signature(s).tobytes() for s in sets], pa.binary())
                shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([part.column("node"), signatures, shingles], ["node", "signature", "shingles"])

    return run


@cache
def least_agreements(compared: int, similarity: float, miss_probability: float) -> int:
    """How many of ``compared`` signature values must agree for a pair to stay.

    With an even prior, the similarity after ``m`` agreements among ``n`` values
    follows Beta(m + 1, n - m + 1). The chance that it is at least ``similarity``
    is that of at most ``m`` successes in ``n + 1`` trials of that probability.
    """
    chance, n = 0.0, compared + 1
    for m in range(compared + 1):
        chance += comb(n, m) * similarity**m * (1 - similarity) ** (n - m)
        if chance >= miss_probability:
            return m
    return compared


def _likely(similarity: float, miss_probability: float):
    """Arrow batches of pairs with their signatures to the pairs that may reach ``similarity``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, HASHES)
                for c in ("signature_a", "signature_b")
            )
            alive, agreed = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for end in range(BATCH, HASHES + 1, BATCH):
                part = slice(end - BATCH, end)
                agreed = agreed + (one[alive, part] == other[alive, part]).sum(axis=1)
                stay = agreed >= least_agreements(end, similarity, miss_probability)
                alive, agreed = alive[stay], agreed[stay]
            yield batch.select(PAIR).take(pa.array(alive))

    return run


def _confirmed(pairs: DataFrame, nodes: DataFrame, percent: int, miss_probability: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets reach the similarity."""

    def beside(pairs: DataFrame, value: str) -> DataFrame:
        for end in PAIR:
            pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(value).alias(f"{value}_{end}")), end)
        return pairs

    likely = beside(pairs, "signature").mapInArrow(_likely(percent / 100, miss_probability), "a binary, b binary")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return beside(likely, "shingles").where(100 * shared >= percent * union).select(PAIR)


def _sizes_allow(one: str, other: str, percent: int) -> Column:
    """Whether sets of these sizes can share ``percent`` of their union at all."""
    return 100 * F.least(one, other) >= percent * F.greatest(one, other)


def _next_partners(members: DataFrame, turn: int, percent: int) -> DataFrame:
    """``(a, b, bucket)``: for each node one member, of another component, of one of its buckets; others each turn.

    Members are drawn with more weight the more buckets they share with others. In a
    group of near copies those are the ones with few edits, which most others resemble.
    """
    drawn = (F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(1 << 30)) + 1) / float((1 << 30) + 1)
    order = -F.log(drawn) / F.pow("shared", F.lit(4))
    leaders = members.groupBy("bucket").agg(
        F.min(F.struct(order.alias("order"), F.col("node").alias("leader"), F.col("label").alias("leading"), F.col("size").alias("leading_size"))).alias("first")
    )
    return (
        members.join(leaders.select("bucket", "first.*"), "bucket")
        .where((F.col("label") != F.col("leading")) & _sizes_allow("size", "leading_size", percent))
        .groupBy(F.col("node").alias("a"))
        .agg(F.min(F.struct("order", "leader", "bucket")).alias("first"))
        .select("a", F.col("first.leader").alias("b"), "first.bucket")
    )


def _lively(partners: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets in which many of the nodes compared this turn found a link."""
    found = partners.join(links.select("a", "b", F.lit(1).alias("hit")), PAIR, "left").groupBy("bucket")
    return found.agg(F.count(F.lit(1)).alias("n"), F.count("hit").alias("hits")).where(F.col("hits") * WORTHWHILE >= F.col("n")).select("bucket")


def _first_shingles(common: np.ndarray, percent: int):
    """Arrow batches of ``(node, label, shingles)`` to ``(shingle, node, label, size)`` for the first shingles of each set.

    ``common`` lists shingles from common to rare; they come last in the order.
    """
    place = np.argsort(common)
    known = common[place]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            sizes = shingles.value_lengths().to_numpy(zero_copy_only=False)
            values = shingles.flatten().to_numpy(zero_copy_only=False)
            rank = np.full(len(values), -1 - len(common))
            if len(common):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                rank = np.where(known[at] == values, -place[at], rank)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((values, rank, owner))
            wanted = sizes - -(-sizes * percent // 100) + 1
            nth = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            first = order[nth < wanted[owner]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values[first]), *(batch.column(c).take(pa.array(owner[first])) for c in ("node", "label")), pa.array(sizes[owner[first]].astype(np.int32))],
                ["shingle", "node", "label", "size"],
            )

    return run


def _differences(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """``(centre, node, excess, least, apart)``: each node beside the central member of each of its buckets.

    The central member is the one that meets most others, so most buckets of a group agree on
    it. ``apart`` holds the shingles that only one of the two has. Two nodes a and b with
    the same centre are alike enough exactly if ``excess_a + excess_b`` is at most
    ``2 * (100 + percent)`` times the number of entries that their ``apart`` share.
    ``least`` is the centre's own excess, and no node has a smaller one.
    """
    company = members.join(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket").groupBy("node").agg(F.sum("n").alias("met"))
    centres = members.join(company, "node").groupBy("bucket").agg(F.max(F.struct("met", "node")).alias("most"))
    beside = members.join(centres.select("bucket", F.col("most.node").alias("centre")), "bucket").select("centre", "node").distinct()
    beside = beside.join(nodes.select("node", "shingles"), "node").join(nodes.select(F.col("node").alias("centre"), F.col("shingles").alias("central")), "centre")
    apart = F.concat(F.array_except("shingles", "central"), F.array_except("central", "shingles"))
    return beside.select("centre", "node", F.size("shingles").alias("size"), (F.size("central") * (percent - 100)).alias("least"), apart.alias("apart")).select(
        "centre", "node", (F.size("apart") * (100 + percent) - F.col("size") * (100 - percent)).alias("excess"), "least", "apart"
    )


def _meeting(members: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``members``, ``(node, label)``, that share one of their first shingles with another component."""
    sets = stored(nodes.select("node", "shingles").join(members, "node"), "open-sets")
    tenth = sets.where(F.pmod(F.xxhash64("node"), F.lit(10)) == 0).select(F.explode("shingles").alias("shingle")).groupBy("shingle").count()
    common = tenth.where("count > 1").orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).toArrow()
    common = common.sort_by([("count", "descending"), ("shingle", "ascending")]).column("shingle").to_numpy()
    first = stored(
        sets.select("node", "label", "shingles").mapInArrow(_first_shingles(common, percent), "shingle long, node binary, label binary, size int"), "first-shingles"
    )
    discard(sets)
    shared = first.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("shingle")
    return first.join(shared, "shingle", "left_semi").select("node", "label").distinct()


def _open_pairs(differences: DataFrame, labels: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """All pairs with a common centre, in different components, that may share enough of their differences from it.

    How many entries two nodes must share follows from their excess. So nodes are put on levels of
    excess, and for partners on each level a node shows only as many of its rarest entries as needed.
    """
    around = differences.join(labels.select("node", "label"), "node")
    mixed_up = around.groupBy("centre").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("centre")
    around = around.join(mixed_up, "centre", "left_semi")
    meeting = stored(_meeting(around.select("node", "label").distinct(), nodes, percent), "meeting")
    step = F.greatest(F.floor(-F.col("least") / 2), F.lit(1))
    level = F.least(F.floor((F.col("excess") - F.col("least")) / step), F.lit(LEVELS - 1)).cast("int")
    around = stored(around.join(meeting.select("node"), "node", "left_semi").withColumn("level", level), "around-centres")

    entries = around.select("centre", "node", F.explode("apart").alias("entry"))
    often = entries.groupBy("centre", "entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    rarest = entries.join(often, ["centre", "entry"]).groupBy("centre", "node").agg(F.sort_array(F.collect_list(F.struct("n", "entry"))).entry.alias("rarest"))
    levels = around.groupBy("centre").agg(F.collect_set("level").alias("levels"))
    needed = F.greatest(F.ceil((F.col("excess") + F.col("least") + F.col("partner") * step) / (2 * (100 + percent))), F.lit(1)).cast("int")
    shown = (
        around.drop("apart").join(rarest, ["centre", "node"]).join(levels, "centre").withColumn("partner", F.explode("levels"))
        .withColumn("shown", F.size("rarest") - needed + 1).where("shown > 0")
        .select(
            "centre", "node", "label", "excess", "level", F.size("rarest").alias("most"),
            F.least("level", "partner").alias("low"), F.greatest("level", "partner").alias("high"),
            F.explode(F.slice("rarest", F.lit(1), F.col("shown"))).alias("entry"),
        )
    )
    shown = stored(shown, "shown-differences")
    discard(around)
    key = ["centre", "entry", "low", "high"]
    one, other = (
        shown.where(F.col("level") == F.col(side)).select(*key, *[F.col(c).alias(f"{c}_{end}") for c in ("node", "label", "excess", "most")])
        for end, side in zip(PAIR, ("low", "high"))
    )
    enough = F.col("excess_a") + F.col("excess_b") <= 2 * (100 + percent) * F.least("most_a", "most_b")
    met = one.join(other, key).where("label_a <> label_b AND (low < high OR node_a < node_b)").where(enough)
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _undecided(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """``(bucket, node, size, shared, label)`` of the buckets whose members are in several components."""
    members = buckets.join(labels, "node")
    mixed_up = members.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    return stored(members.join(mixed_up.select("bucket"), "bucket", "left_semi").select("bucket", "node", "size", "shared", "label"), "undecided")


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` after ``links`` between nodes have joined their components."""
    ends = links
    for end in PAIR:
        ends = ends.join(labels.select(F.col("node").alias(end), F.col("label").alias(f"label_{end}")), end)
    merged = connected_components(ends.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")))
    merged = merged.select(F.col("node").alias("label"), F.col("label").alias("new"))
    return stored(labels.join(merged, "label", "left").select("node", "size", "shared", F.coalesce("new", "label").alias("label")), "labels")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    miss_probability: float = 1e-6,
) -> DataFrame:
    """Group the documents whose shingle sets are alike.

    Two documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` of their union, A-Z counting as a-z. Returns ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id that can be reached over
    links, the own one included) and ``kept`` (whether that is the own id), one
    row per input row. A shorter text is one shingle; one without words, like a
    NULL one, has none and is linked with nothing. Rows without an id are never
    the ones that others are named after, and are kept. Rows that repeat an id
    are marked by their own texts.
    """
    text = column(docs, text_col)
    rows = docs.select(column(docs, id_col).alias("id"), F.md5(text).alias("text_key"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    prints = stored(
        rows.mapInArrow(
            _prints(words), f"id {id_type}, text_key string, n_shingles long, node binary, keys array<long>"
        ),
        "shingle-prints",
    )
    different = stored(
        prints.where("node IS NOT NULL").groupBy("node").agg(F.first("keys").alias("keys"), F.min("text_key").alias("text_key")),
        "nodes",
    )
    everywhere = different.select("node", F.explode("keys").alias("bucket"))
    shared = stored(everywhere.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"), "shared-buckets")
    buckets = stored(
        sifted(everywhere, F.col("bucket"), sieve(shared, "bucket"), "likely").where("likely").select("bucket", "node").join(shared, "bucket", "left_semi"),
        "buckets",
    )
    candidates = stored(different.select("node", "text_key").join(buckets.select("node").distinct(), "node", "left_semi"), "candidates")
    texts = (
        sifted(rows, F.col("text_key"), sieve(candidates, "text_key"), "candidate")
        .where("candidate")
        .join(candidates.select("text_key"), "text_key", "left_semi")
        .groupBy("text_key")
        .agg(F.first("text").alias("text"))
        .join(candidates.select("text_key", "node"), "text_key")
    )
    sets = texts.select("node", "text").mapInArrow(_sets(words), "node binary, signature binary, shingles array<long>")
    nodes = stored(sets, "candidate-sets")

    sizes = nodes.select("node", F.size("shingles").alias("size"))
    labels = stored(sizes.join(buckets.groupBy("node").agg(F.count(F.lit(1)).alias("shared")), "node").withColumn("label", F.col("node")), "labels")
    rounds, turn = buckets, 0
    while True:
        members = _undecided(rounds, labels)
        partners = stored(_next_partners(members, turn, percent), "partners")
        links = stored(_confirmed(partners.select(PAIR), nodes, percent, miss_probability), "links")
        discard(members)
        if links.isEmpty():
            break
        labels, turn = _joined(labels, links), turn + 1
        rounds = stored(rounds.join(_lively(partners, links), "bucket", "left_semi"), "lively-buckets")
        discard(partners)
    members = _undecided(buckets, labels)
    if not members.isEmpty():
        differences = stored(_differences(members, nodes, percent), "differences")
        links = stored(differences.where("node <> centre AND excess + least <= 0").select(F.col("node").alias("a"), F.col("centre").alias("b")), "links")
        if not links.isEmpty():
            labels = _joined(labels, links)
        pairs = stored(_open_pairs(differences, labels, nodes, percent), "open-pairs")
        discard(differences)
        links = stored(_confirmed(pairs, nodes, percent, miss_probability), "links")
        discard(pairs)
        if not links.isEmpty():
            labels = _joined(labels, links)
    discard(members)
    discard(nodes)

    grouped = stored(
        prints.select("id", "n_shingles", "node").join(labels.select("node", "label"), "node", "left").select("id", "n_shingles", F.coalesce("label", "node").alias("label")),
        "labelled",
    )
    groups = stored(
        grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("label", "first"),
        "groups",
    )
    component = F.coalesce("first", "id")
    return grouped.join(groups, "label", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | F.col("id").eqNullSafe(component)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` with one document left of each group of ``near_duplicates``, columns unchanged."""
    gone = free_name(docs, "gone")
    dropped = near_duplicates(docs, id_col, text_col, **options).where("NOT kept").select(F.col(f"`{id_col}`").alias(gone))
    return docs.join(stored(dropped, "near-copies"), column(docs, id_col) == F.col(gone), "left_anti")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of all ``documents`` that share at least 80% of their four-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4)
