"""Near-duplicate documents by DartMinHash signatures and banded joining.

A document is a weighted set of word shingles. Darts fall at random on the
plane of weight and rank that every shingle owns, at places fixed by its hash,
and count if they hit below the shingle's weight. Each dart belongs to one
coordinate of the signature, which keeps the dart of lowest rank. Two sets
then agree on a coordinate with a probability equal to their weighted Jaccard
similarity, and the work depends on the number of darts, not on set size times
signature length.

Signatures are cut into bands. Documents that share a band are compared with
the band's most central member. Where members are still in different classes
afterwards, those that share one of their rarest shingles are compared too.
Links are decided on the exact similarity of the shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.llm.batches import slices
from petrolake.llm.components import connected_components
from petrolake.llm.shingles import BASE, distinct, mix, shingle_hashes
from petrolake.session import materialize

# 24 bands of 6 coordinates find a pair of similarity 0.8 with probability 0.9993.
BANDS = 24
ROWS = 6
# Bytes of text signed at once.
BYTES_AT_ONCE = 512 * 1024
# Keeps bounds on set sizes from failing by an error of floating-point numbers.
ROUNDING = 1e-6
UNSET = np.uint64(2**64 - 1)


def _throw(keys: np.ndarray, rows: np.ndarray, heights: np.ndarray, limits: np.ndarray, best: np.ndarray) -> None:
    """Throw darts at regions of unit weight, up to the rank limit of each row, into ``best``.

    Along each region ranks grow by exponential steps, so darts fall evenly.
    """
    size = best.shape[1]
    flat = best.reshape(-1)
    ranks = np.zeros(len(keys))
    partial = bool((heights < 1).any())
    scale = (2**32 - 1) / limits
    turn = 0
    while len(keys):
        turn += 1
        dart = mix(keys + np.uint64(turn * BASE % 2**64))
        ranks = ranks - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54)
        near = np.flatnonzero(ranks < limits[rows])
        keys, rows, ranks, dart = keys[near], rows[near], ranks[near], dart[near]
        spot = mix(dart)
        order = (ranks * scale[rows]).astype(np.uint64) << np.uint64(32) | dart & np.uint64(2**32 - 1)
        place = rows * size + ((spot & np.uint64(2**32 - 1)) % np.uint64(size)).astype(np.int64)
        if partial:
            # Where in the region the dart landed decides whether it hits below the weight.
            heights = heights[near]
            hit = (spot >> np.uint64(32)).astype(np.float64) * 2.0**-32 < heights
            place, order = place[hit], order[hit]
        np.minimum.at(flat, place, order)


def signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, count: int, size: int) -> np.ndarray:
    """Signature of ``size`` coordinates for each of ``count`` weighted sets.

    ``hashes``, ``rows`` and ``weights`` list the elements; every set has one
    at least. About size * ln(size) darts fill a signature; sets left with an
    empty coordinate are thrown at again, twice as deep.
    """
    layers = np.ceil(weights).astype(np.int64)
    element = np.repeat(np.arange(len(hashes)), layers)
    layer = np.arange(len(element)) - np.repeat(np.cumsum(layers) - layers, layers)
    keys = mix(hashes[element] + layer.astype(np.uint64) * np.uint64(BASE))
    heights = np.minimum(weights[element] - layer, 1.0)
    rows = rows[element]
    limits = size * (np.log(size) + 2) / np.bincount(rows, heights, count)
    best = np.full((count, size), UNSET)
    open_rows = np.ones(count, bool)
    while open_rows.any():
        best[open_rows] = UNSET
        at = open_rows[rows]
        _throw(keys[at], rows[at], heights[at], limits, best)
        open_rows = (best == UNSET).any(axis=1)
        limits[open_rows] *= 2
    return (best & np.uint64(2**32 - 1)).astype(np.uint32)


def _sign(docs: DataFrame, bands: int, rows: int, words: int) -> DataFrame:
    """(id, key, bands) of every document; documents that share a band value are candidates."""
    schema = T.StructType(
        [
            docs.schema["id"],
            T.StructField("key", T.StringType()),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )

    def lists(values: np.ndarray) -> pa.ListArray:
        ends = pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32))
        return pa.ListArray.from_arrays(ends, pa.array(values.reshape(-1)))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BYTES_AT_ONCE):
            hashes, owners = shingle_hashes(batch.column("text"), words)
            hashes, owners, _ = distinct(hashes, owners)
            marks = signatures(hashes, owners, np.ones(len(hashes)), batch.num_rows, bands * rows)
            values = np.tile(np.arange(bands, dtype=np.uint64), (batch.num_rows, 1))
            for i in range(rows):
                values = mix(values * np.uint64(BASE) + marks[:, i::rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("key"), lists(values.view(np.int64))], names=["id", "key", "bands"]
            )

    return docs.select("id", "key", "text").mapInArrow(sign, schema)


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the distinct shingles of each text, as 32-bit hashes."""
    schema = T.StructType([docs.schema["id"], T.StructField("shingles", T.ArrayType(T.IntegerType()))])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, owners = shingle_hashes(batch.column("text"), words)
            hashes, owners, _ = distinct(hashes >> np.uint64(32), owners)
            ends = np.searchsorted(owners, np.arange(batch.num_rows + 1)).astype(np.int32)
            values = pa.array(hashes.astype(np.uint32).view(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(pa.array(ends), values)], names=["id", "shingles"]
            )

    return docs.select("id", "text").mapInArrow(collect, schema)


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have a Jaccard similarity of at least ``threshold``."""
    both = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .filter(both >= threshold * (F.size("of_a") + F.size("of_b") - both))
        .select("a", "b")
    )


def _central_members(in_bands: DataFrame) -> DataFrame:
    """(band, centre) of every band with several members.

    The centre is the member that meets the most others over all its bands: in
    a group of edited copies this is the text closest to all of them.
    """
    sizes = in_bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = in_bands.join(sizes, "band")
    crowds = shared.groupBy("node").agg(F.sum("n").alias("crowd"))
    return (
        shared.select("band", "node").join(crowds, "node")
        .groupBy("band").agg(F.max_by("node", F.struct("crowd", -F.col("node"))).alias("centre"))
    )


def _unsettled(in_bands: DataFrame, classes: DataFrame) -> DataFrame:
    """(id, class) of documents that share a band with one of another class, the centre aside.

    Everyone has been compared with the centre already.
    """
    placed = in_bands.filter("node != centre").join(classes, "node", "left")
    placed = placed.select("band", "node", F.coalesce("component", "node").alias("class"))
    mixed = placed.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low != high")
    return placed.join(mixed, "band").select(F.col("node").alias("id"), "class").distinct()


def _pairs_by_rare_shingles(docs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (a, b) of different classes that may reach ``threshold``; no pair that does is missing.

    With the shingles of every set in one order, rarest first, similar sets
    have their first common shingle near the start of both, since all others
    they share must follow it. Copies with many edits of their own start with
    shingles that nobody else has, so a large group of them makes few pairs.
    """
    docs = materialize(docs.join(sets, "id").withColumn("n", F.size("shingles")), "unsettled")
    owned = docs.select("id", "class", "n", F.explode("shingles").alias("shingle"))
    shared = owned.groupBy("shingle").agg(F.count(F.lit(1)).alias("owners")).filter("owners > 1")
    ordered = (
        owned.join(shared, "shingle").groupBy("id", "class", "n")
        .agg(F.array_sort(F.collect_list(F.struct("owners", "shingle"))).alias("common"))
    )
    # Shingles without a second owner come first; they need no row of their own.
    starts = (
        ordered.select("id", "class", "n", (F.col("n") - F.size("common")).alias("own"), F.posexplode("common"))
        .select("id", "class", "n", F.col("col.shingle").alias("shingle"), (F.col("n") - F.col("own") - F.col("pos")).alias("left"))
        .filter(F.col("left") >= threshold * F.col("n") - ROUNDING)
    )
    starts = materialize(starts, "rare-shingles")
    # Of two similar sets the smaller one has the tighter bound.
    bound = threshold / (1 + threshold)
    small = starts.filter(F.col("left") >= 2 * bound * F.col("n") - ROUNDING).alias("s")
    fits = F.least("s.left", "l.left") >= bound * (F.col("s.n") + F.col("l.n")) - ROUNDING
    return (
        small.join(starts.alias("l"), "shingle")
        .filter((F.col("s.n") <= F.col("l.n")) & (F.col("s.class") != F.col("l.class")) & fits)
        .select(F.greatest("s.id", "l.id").alias("a"), F.least("s.id", "l.id").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    threshold: float = 0.8,
    words: int = 5,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Class of every document among its near duplicates.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``threshold``; linked documents form
    classes. Returns one row per row of ``docs``: the id, ``class_id`` (the
    smallest id in its class) and ``kept`` (whether it is that document).

    Equal texts are one class, NULL and empty texts among them; a text of
    fewer words than a shingle is one shingle. Rows without an id are not
    compared: their class is NULL and they are kept. Rows that repeat an id
    stay or go together. An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = source.filter("id is not null").withColumn("key", F.md5("text"))
    signed = materialize(_sign(known, bands, rows, words), "signatures")
    nodes = signed.groupBy("key").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    nodes = materialize(nodes, "distinct-texts")

    in_bands = nodes.select("node", F.explode("bands").alias("band"))
    in_bands = materialize(in_bands.join(_central_members(in_bands), "band"), "shared-bands")
    # The members grow with the corpus, so this join is never a broadcast.
    members = in_bands.select(F.col("node").alias("id")).distinct().hint("merge")
    sets = shingle_sets(known.join(members, "id", "left_semi"), words).dropDuplicates(["id"])
    sets = materialize(sets, "shingles")
    larger, smaller = F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")
    first_pairs = materialize(in_bands.filter("node != centre").select(larger, smaller).distinct(), "pairs")
    links = materialize(_similar(first_pairs, sets, threshold), "links")
    classes = connected_components(links)

    late_pairs = _pairs_by_rare_shingles(_unsettled(in_bands, classes), sets, threshold)
    late_pairs = materialize(late_pairs.join(first_pairs, ["a", "b"], "left_anti"), "pairs")
    late_links = materialize(_similar(late_pairs, sets, threshold), "links")
    if not late_links.isEmpty():
        classes = connected_components(links.unionByName(late_links))

    named = nodes.select("key", "node").join(classes, "node", "left").select("key", F.coalesce("component", "node").alias("class_id"))
    compared = signed.select("id", "key").join(named, "key").select("id", "class_id")
    rest = source.filter("id is null").select("id", F.lit(None).cast(source.schema["id"].dataType).alias("class_id"))
    return compared.unionByName(rest).select(
        F.col("id").alias(id_col), "class_id", F.coalesce(F.col("id") == F.col("class_id"), F.lit(True)).alias("kept")
    )
