"""Byte-level BPE encoding and decoding.

Short texts are encoded as they are. A long text is pre-tokenised in
overlapping chunks; where the pre-token boundaries of neighbours fall together
again, the text is divided, and the pieces are encoded independently. Decoding
concatenates the raw bytes of the tokens.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.llm import overlap
from petrolake.llm.batches import slices

# The split pattern that the rank files are made for.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pattern decides on a match from at most this many characters after it.
LOOKAHEAD = 3


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> list[bytes]:
    encoding = _encoding(ranks)
    return [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]


def _id_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays).astype(np.int32) if arrays else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def encode_column(docs: DataFrame, text_col: str, ranks) -> DataFrame:
    """Replace a text column by ``token_ids`` (array of INT); NULL counts as empty.

    ``ranks`` is a broadcast variable with the content of a rank file.
    """
    others = [c for c in docs.columns if c != text_col]
    ids_type = T.ArrayType(T.IntegerType())
    schema = T.StructType([*docs.select(*others).schema.fields, T.StructField("token_ids", ids_type)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in slices(batches, text_col):
            ids = [encoding.encode_to_numpy(t.as_py() or "", disallowed_special=()) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), _id_lists(ids)], names=[*others, "token_ids"]
            )

    return docs.mapInArrow(encode, schema)


def decode_column(ids: Column, ranks) -> Column:
    """The bytes that token ids stand for."""

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        table = _token_bytes(ranks.value)
        return pa.array((b"".join(map(table.__getitem__, x.values.tolist())) for x in lists), pa.binary())

    return decode(ids)


def digest_column(ids: Column, ranks) -> Column:
    """Number and digest of token ids, and the digest of the bytes they stand for.

    Returns (n_tokens, ids_sha256, decoded_sha256); the decoded bytes never leave the worker.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(lists: pa.Array) -> pa.Array:
        table = _token_bytes(ranks.value)
        own, decoded = [], []
        for x in lists:
            numbers = x.values.to_numpy()
            own.append(hashlib.sha256(numbers.astype("<u4")).hexdigest())
            decoded.append(hashlib.sha256(b"".join(map(table.__getitem__, numbers.tolist()))).hexdigest())
        columns = [pa.array(lists.value_lengths(), pa.int64()), pa.array(own, pa.string()), pa.array(decoded, pa.string())]
        return pa.StructArray.from_arrays(columns, names=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(ids)


def _boundaries(pieces: DataFrame, shared: int) -> DataFrame:
    """Pre-token boundaries in the stretches that chunks share with their neighbours."""

    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = regex.compile(SPLIT_PATTERN)
        for batch in batches:
            heads, tails = [], []
            for at, chunk, last in zip(*(batch.column(c).to_pylist() for c in ("at", "chunk", "last"))):
                # After white space a cut could change how the run of it is split.
                ends = [m.end() for m in pattern.finditer(chunk) if not chunk[m.end() - 1].isspace()]
                heads.append([at + e for e in ends if e <= shared])
                safe = len(chunk) - LOOKAHEAD
                tails.append([] if last else [at + e for e in ends if len(chunk) - shared <= e < safe])
            places = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("key", "part", "at", "last")] + [pa.array(heads, places), pa.array(tails, places)],
                names=["key", "part", "at", "last", "head", "tail"],
            )

    return pieces.select("key", "part", "at", "chunk", "last").mapInArrow(
        propose, "key string, part int, at long, last boolean, head array<long>, tail array<long>"
    )


def encode_texts(
    docs: DataFrame,
    text_col: str,
    ranks,
    block: int = overlap.BLOCK_CHARS,
    shared: int = overlap.OVERLAP_CHARS,
) -> DataFrame:
    """Replace the text column by ``token_ids``, the byte-level BPE ids of every text.

    A text longer than ``block`` code points is encoded in pieces by several
    tasks; the ids equal those of the whole text. NULL and empty texts have no
    ids, repeated rows get equal ids, an existing column ``token_ids`` is
    replaced, and an empty table gives an empty result.
    """
    docs = docs.drop("token_ids")
    is_long = F.coalesce(F.length(text_col) > block, F.lit(False))
    short = encode_column(docs.filter(~is_long), text_col, ranks)
    long = docs.filter(is_long)

    def finish(pieces: DataFrame, cuts: DataFrame) -> DataFrame:
        begin = F.coalesce(F.col("cut_from") - F.col("at"), F.lit(0)).cast("int")
        end = F.coalesce(F.col("cut_to") - F.col("at"), F.length("chunk")).cast("int")
        return (
            pieces.join(cuts.select("key", "part", "cut_from", "cut_to"), ["key", "part"])
            .select("key", "part", F.substring("chunk", begin + 1, end - begin).alias("piece"))
            .transform(encode_column, "piece", ranks)
            .groupBy("key")
            .agg(F.array_sort(F.collect_list(F.struct("part", "token_ids"))).alias("parts"))
            .select("key", F.flatten("parts.token_ids").alias("token_ids"))
        )

    if long.isEmpty():
        return short
    encoded = overlap.encode_long(
        long.select(F.col(text_col).alias("text")), _boundaries, finish, block, shared
    )
    # Only the key of a long text moves to its ids, not the text.
    keyed = long.withColumn("_text_key", overlap.text_key(F.col(text_col))).drop(text_col)
    return short.unionByName(keyed.join(encoded.withColumnRenamed("key", "_text_key"), "_text_key").drop("_text_key"))
