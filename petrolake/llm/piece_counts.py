"""Token counts under a sentencepiece model, with long texts counted in parallel.

Overlapping chunks of a long text are encoded with the offset of every token.
Neighbouring chunks are spliced at a boundary that both have and that no piece
of the vocabulary can span, so what lies on either side cannot change it.
Where neighbours share no such boundary, the overlap is widened.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petrolake.llm import overlap

# sentencepiece writes a space as this character.
SPACE = "▁"


@functools.lru_cache(maxsize=2)
def _model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@functools.lru_cache(maxsize=2)
def _piece_bytes(content: bytes) -> np.ndarray:
    """Bytes of text that each id stands for; fails if a piece can span a word's start."""
    model = _model(content)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError("the vocabulary has pieces that span the start of a word")
    return np.array(
        [1 if model.is_byte(i) else len(p.replace(SPACE, " ").encode()) for i, p in enumerate(pieces)], np.int64
    )


def count_column(text: Column, model) -> Column:
    """Number of tokens of a text column; ``model`` is a broadcast model file."""

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = _model(model.value)
        for texts in batches:
            yield pa.array([len(processor.encode(t.as_py() or "")) for t in texts], pa.int64())

    return count(text)


def _offsets(pieces: DataFrame, shared: int, model) -> DataFrame:
    """Encode chunks; report word starts in the shared stretches with the tokens before them."""

    def places(chunk: str, ends: np.ndarray, low: int, high: int) -> tuple[list[int], list[int]]:
        before = len(chunk[:low].encode())
        spots, tokens = [], []
        position = low
        for m in re.finditer(r"(?<=[^ ]) ", chunk[low:high]):
            before += len(chunk[position : low + m.start()].encode())
            position = low + m.start()
            n = int(np.searchsorted(ends, before, side="right"))
            if n and ends[n - 1] == before:
                spots.append(position)
                tokens.append(n)
        return spots, tokens

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, sizes = _model(model.value), _piece_bytes(model.value)
        for batch in batches:
            rows = []
            for at, chunk, last in zip(*(batch.column(c).to_pylist() for c in ("at", "chunk", "last"))):
                # The model reads both characters as a space; only one has a single byte.
                chunk = chunk.replace(SPACE, " ")
                ids = processor.encode(chunk)
                # The first token holds a space that the model puts in front.
                ends = np.cumsum(sizes[ids]) - 1
                head = places(chunk, ends, 0, shared)
                tail = ([], []) if last else places(chunk, ends, len(chunk) - shared, len(chunk))
                rows.append(([at + p for p in head[0]], head[1], [at + p for p in tail[0]], tail[1], len(ids)))
            head, head_tokens, tail, tail_tokens, tokens = map(list, zip(*rows)) if rows else ([],) * 5
            lists = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("key", "part", "last")]
                + [pa.array(x, lists) for x in (head, head_tokens, tail, tail_tokens)]
                + [pa.array(tokens, pa.int64())],
                names=["key", "part", "last", "head", "head_tokens", "tail", "tail_tokens", "tokens"],
            )

    return pieces.select("key", "part", "at", "chunk", "last").mapInArrow(
        propose,
        "key string, part int, last boolean, head array<long>, head_tokens array<long>, "
        "tail array<long>, tail_tokens array<long>, tokens long",
    )


def count_tokens(
    docs: DataFrame,
    text_col: str,
    model,
    block: int = overlap.BLOCK_CHARS,
    shared: int = overlap.OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of every whole text.

    Texts longer than ``block`` code points are counted in chunks; the sum
    equals the count of the whole text. NULL and empty texts have 0 tokens,
    repeated rows get equal counts, an existing column ``n_tokens`` is
    replaced, and an empty table gives an empty result.
    """
    docs = docs.drop("n_tokens")
    is_long = F.coalesce(F.length(text_col) > block, F.lit(False))
    short = docs.filter(~is_long).withColumn("n_tokens", count_column(F.col(text_col), model))
    long = docs.filter(is_long)
    if long.isEmpty():
        return short

    def finish(_: DataFrame, cuts: DataFrame) -> DataFrame:
        def tokens_before(cut: str, spots: str, tokens: str) -> Column:
            return F.element_at(tokens, F.array_position(spots, F.col(cut)).cast("int"))

        until = F.when(F.col("last"), F.col("tokens")).otherwise(tokens_before("cut_to", "tail", "tail_tokens"))
        since = F.when(F.col("part") == 0, F.lit(0)).otherwise(tokens_before("cut_from", "head", "head_tokens"))
        return cuts.groupBy("key").agg(F.sum(until - since).alias("n_tokens"))

    counted = overlap.encode_long(
        long.select(F.col(text_col).alias("text")), lambda p, s: _offsets(p, s, model), finish, block, shared, places=True
    )
    joined = long.join(counted, overlap.text_key(long[text_col]) == counted["key"])
    long = joined.select(*[long[c] for c in docs.columns], counted["n_tokens"])
    return short.unionByName(long)
