"""Token ids of a corpus in compact files.

The more often an id occurs, the smaller the number it is written as. Numbers
take one to four whole bytes; their lengths stand apart, four to a control
byte, so that a reader finds all lengths with one table lookup and gathers all
numbers at once.

A token dataset is a folder with ``documents``, Parquet files in ascending
order of the document id with the columns ``part``, ``place`` (ids of the part
before the document), ``n_tokens``, ``control`` and ``data``, and with
``ranks``, which has the id that each number stands for.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from petrolake.llm.batches import runs, slices
from petrolake.llm.words import flat, sums, take
from petrolake.session import materialize, spread

# Distinct parts of words whose ids a worker remembers.
REMEMBERED = 50_000
# Ids written at once.
SLICE_IDS = 1 << 20
# Bytes of each of the four numbers that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of numbers below 2**32."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    fours[: len(numbers)] = extra
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    used = np.arange(4) <= extra[:, None]
    return control.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` wrote."""
    lengths = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    numbers = np.zeros((n, 4), np.uint8)
    numbers[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return numbers.view("<u4").ravel()


@functools.lru_cache(maxsize=2)
def word_encoder(content: bytes) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the ids of several words in turn, and their number for each word.

    The tokenizer must drop white space. Words of visible ASCII characters and accented Latin letters are
    put into lower case and split by Arrow, and each distinct part of them is encoded once; the tokenizer
    itself handles all other words.
    """
    tokenizer = Tokenizer.from_str(content.decode())
    special = [re.escape(token.content) for token in tokenizer.get_added_tokens_decoder().values()]
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    unusual = "|".join([r"[^!-~\x{c0}-\x{12f}\x{131}-\x{17f}]", *special])
    part = f"({json.loads(content)['pre_tokenizer']['pretokenizers'][0]['pattern']['Regex']})"
    if tokenizer.encode(" a \n a ", add_special_tokens=False).ids != tokenizer.encode("a", add_special_tokens=False).ids * 2:
        raise ValueError("the tokenizer has tokens for white space")

    @functools.lru_cache(maxsize=REMEMBERED)
    def part_ids(text: str) -> tuple[int, ...]:
        if not text.isascii():
            text = byte_level.pre_tokenize_str(text)[0][0]
        return tuple([token.id for token in tokenizer.model.tokenize(text)])

    def ids(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        is_unusual = pc.match_substring_regex(words, unusual)
        usual = words.filter(pc.invert(is_unusual))
        # A line end closes every part, so the last part of each list is empty and has no ids.
        parts = pc.split_pattern(pc.replace_substring_regex(pc.utf8_lower(usual), part, "\\1\n"), "\n")
        distinct = parts.flatten().dictionary_encode()
        values, lengths = flat([part_ids(text) for text in distinct.dictionary.to_pylist()], np.int32)
        codes = distinct.indices.to_numpy()
        others = [tokenizer.encode(word, add_special_tokens=False).ids for word in words.filter(is_unusual).to_pylist()]
        other_values, other_lengths = flat(others, np.int32)
        values = np.concatenate([values[take(lengths, codes)], other_values])
        lengths = np.concatenate([sums(lengths[codes], parts.value_lengths().to_numpy()), other_lengths])
        # Back into the order of the words.
        order = np.argsort(np.argsort(is_unusual.to_numpy(zero_copy_only=False), kind="stable"))
        return values[take(lengths, order)], lengths[order]

    return ids


def encode_words(texts: pa.Array, ids: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]], end_id: int) -> pa.ListArray:
    """Ids of every text, followed by ``end_id``."""
    words = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    distinct = words.flatten().dictionary_encode()
    values, lengths = ids(distinct.dictionary)
    codes = distinct.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])[np.concatenate([[0], np.cumsum(words.value_lengths())])]
    closed = np.insert(values[take(lengths, codes)], ends[1:], end_id)
    return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(closed))


def encode_texts(texts: DataFrame, tokenizer, end_id: int) -> DataFrame:
    """Token ids of every text, from (id, text) to (id, ids); ``tokenizer`` is a broadcast tokenizer file."""
    schema = T.StructType([texts.schema["id"], *T.StructType.fromDDL("ids array<int>").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_encoder(tokenizer.value)
        for batch in slices(batches, "text"):
            lists = encode_words(batch.column("text"), ids, end_id)
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=schema.names)

    return texts.mapInArrow(encode, schema)


def write_tokens(docs: DataFrame, id_col: str, text_col: str, tokenizer, end_id: int, folder: str) -> None:
    """Encode every text and write the ids to a new token dataset.

    Documents lie in ascending order of ``id_col``, NULL first; rows with equal
    ids are ordered by their tokens. NULL and empty texts have the end id
    alone. An empty table gives an empty dataset.
    """
    texts = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    encoded = materialize(encode_texts(texts, tokenizer, end_id), "token-ids")
    # One row per id of the vocabulary.
    counts = encoded.select(F.explode("ids").alias("token")).groupBy("token").count()
    by_rank = [row["token"] for row in counts.orderBy(F.desc("count"), "token").collect()]
    spark = docs.sparkSession
    ranks = spark.createDataFrame([(by_rank,)], "ids array<int>")
    ranks.write.parquet(f"{folder}/ranks")
    known = spark.sparkContext.broadcast(np.argsort(np.array(by_rank, np.int64)))
    sorted_ids = spark.sparkContext.broadcast(np.sort(np.array(by_rank, np.int64)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, part = 0, TaskContext.get().partitionId()
        pieces = (
            batch.slice(start, stop - start)
            for batch in batches
            for start, stop in runs(batch.column("ids").value_lengths().to_numpy(), SLICE_IDS)
        )
        for batch in pieces:
            lists = batch.column("ids")
            sizes = lists.value_lengths().to_numpy()
            numbers = known.value[np.searchsorted(sorted_ids.value, lists.flatten().to_numpy())]
            ends = np.cumsum(sizes, dtype=np.int64)
            packed = [pack(numbers[end - size : end]) for end, size in zip(ends, sizes)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([part] * len(sizes), pa.int32()),
                    pa.array(place + ends - sizes, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([control for control, _ in packed], pa.binary()),
                    pa.array([data for _, data in packed], pa.binary()),
                ],
                names=schema.names,
            )
            place += int(ends[-1])

    columns = T.StructType.fromDDL("part int, place long, n_tokens long, control binary, data binary")
    schema = T.StructType([encoded.schema["id"], *columns.fields])
    tie = F.xxhash64("ids")
    ordered = encoded.withColumn("tie", tie).repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")
    ordered.select("id", "ids").mapInArrow(write, schema).write.parquet(f"{folder}/documents")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read a token dataset: ``id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids``."""
    by_rank = spark.sparkContext.broadcast(np.array(spark.read.parquet(f"{folder}/ranks").first()["ids"], np.int32))
    documents = spark.read.parquet(f"{folder}/documents")

    @F.arrow_udf("array<int>")
    def decode(control: pa.Array, data: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = zip(control.to_pylist(), data.to_pylist(), sizes.to_pylist())
        ids = [by_rank.value[unpack(c, d, n)] for c, d, n in rows]
        ends = np.concatenate([[0], np.cumsum(sizes.to_numpy())])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))

    # One row per file part.
    totals = documents.groupBy("part").agg(F.sum("n_tokens").alias("size")).orderBy("part").collect()
    starts = np.cumsum([0, *(row["size"] for row in totals)]).tolist()
    before = spark.createDataFrame([(row["part"], start) for row, start in zip(totals, starts)], "part int, before long")
    return documents.join(F.broadcast(before), "part").select(
        "id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", decode("control", "data", "n_tokens").alias("token_ids")
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of ids written as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def digest(lists: pa.Array) -> pa.Array:
        return pa.array((zlib.crc32(x.values.to_numpy().astype("<u4")) for x in lists), pa.int64())

    return digest(ids)
