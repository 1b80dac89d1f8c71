"""Splitting long texts into overlapping chunks and stitching their encodings.

A long text is cut into blocks, and each chunk is a block plus the start of
the next one. Tasks work on chunks independently and report where, inside the
shared stretch, the text can safely be divided. Neighbouring chunks are then
stitched at the first place that both report.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petrolake.session import materialize

BLOCK_CHARS = 32_768
OVERLAP_CHARS = 512


def text_key(text: Column) -> Column:
    """Identifies a text, so that equal texts are chunked once."""
    return F.md5(text)


def chunks(texts: DataFrame, block: int, overlap: int) -> DataFrame:
    """Overlapping chunks of the column ``text``, one row each.

    Returns (key, part, at, chunk, last): ``at`` is the code point at which
    the chunk starts. Equal texts give one set of chunks.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block}}}"), F.lit(0))
    parts = texts.select(text_key(F.col("text")).alias("key"), blocks.alias("blocks")).select(
        "key",
        F.posexplode(
            F.transform(
                "blocks",
                lambda b, i: F.struct(
                    F.concat(b, F.coalesce(F.left(F.get("blocks", i + 1), F.lit(overlap)), F.lit(""))).alias("chunk"),
                    (i == F.size("blocks") - 1).alias("last"),
                ),
            )
        ).alias("part", "piece"),
    )
    # Grouping also spreads the chunks of one text over the tasks.
    return (
        parts.groupBy("key", "part")
        .agg(F.first("piece").alias("piece"))
        .select("key", "part", (F.col("part").cast("long") * block).alias("at"), "piece.chunk", "piece.last")
    )


def stitch(proposed: DataFrame) -> DataFrame:
    """Choose the cut between neighbouring chunks.

    ``proposed`` has, per (key, part), ``head`` and ``tail``: arrays of code
    points of the whole text, in order, at which it may be divided in the
    stretch shared with the previous and the next chunk. Adds ``cut_from``
    and ``cut_to``, and ``aligned``: false for every chunk of a text if any
    neighbours of it agree on no place.
    """
    order = Window.partitionBy("key").orderBy("part")
    common = F.array_min(F.array_intersect("tail", F.lead("head").over(order)))
    return (
        proposed.withColumn("cut_to", F.when(~F.col("last"), common))
        .withColumn("cut_from", F.lag("cut_to").over(order))
        .withColumn("aligned", F.every(F.col("last") | F.col("cut_to").isNotNull()).over(Window.partitionBy("key")))
    )


def encode_long(
    texts: DataFrame,
    propose: Callable[[DataFrame, int], DataFrame],
    finish: Callable[[DataFrame, DataFrame], DataFrame],
    block: int = BLOCK_CHARS,
    overlap: int = OVERLAP_CHARS,
    places: bool = False,
) -> DataFrame:
    """Encode the column ``text`` of long texts chunk by chunk.

    ``propose`` turns chunks and their overlap into places to divide them, and ``finish`` takes
    the chunks with the stitched cuts and returns one row per key. Texts whose
    neighbours do not align are tried again with blocks and overlaps four
    times as long, until a text fits in one block, which needs no cut.

    The cuts come without the places proposed, unless ``finish`` needs those
    (``places``): so small a table can be joined without moving the chunks.
    """
    done = None
    while True:
        pieces = materialize(chunks(texts, block, overlap), "chunks")
        stitched = stitch(propose(pieces, overlap))
        stitched = materialize(stitched if places else stitched.drop("head", "tail"), "cuts")
        result = finish(pieces, stitched.filter("aligned"))
        done = result if done is None else done.unionByName(result)
        open_keys = stitched.filter("not aligned").select("key").distinct()
        if open_keys.isEmpty():
            return done
        texts = texts.join(open_keys, text_key(F.col("text")) == F.col("key"), "left_semi")
        block, overlap = block * 4, overlap * 4
