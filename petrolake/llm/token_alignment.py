"""Which tokens of two tokenizers stand for the same bytes of a text.

Both encode the same bytes. Where a token of each ends at the same byte, the
text is cut; the tokens between two cuts form a group, and every token of one
side is linked with every token of the other side in its group. Over a whole
corpus the links show which ids of the two vocabularies correspond.

A space after another character starts a new token under both tokenizers, so
each distinct word of a slice is encoded and aligned once. Many distinct words
are encoded as one text, and their tokens are compared with NumPy.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.llm.batches import slices
from petrolake.llm.byte_bpe import SPLIT_PATTERN
from petrolake.llm.words import number_words, sums, take
from petrolake.session import materialize, spread

# sentencepiece writes a space as this character.
SPACE = "▁"
# A space that ends the text stays with the last word.
WORD_START = re.compile(r"(?s)(?<=\S)(?= .)")
# Distinct words encoded at once.
RUN = 4096
# An id pair as one number: the first id times this, plus the second.
SECOND = 1 << 32


class Words(NamedTuple):
    """How several words align.

    Per word: whether both encodings give back its bytes, the tokens of each side, the groups, their
    text, and the number of linked id pairs. ``pairs`` and ``times`` have, for all words in turn, the
    linked ids and how often they are linked; a pair may stand there once for each group.
    """

    same_bytes: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    n_pairs: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def common_ends(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each side up to every byte at which tokens of both sides end.

    ``sizes_a`` and ``sizes_b`` hold the number of bytes of every token.
    """
    ends_a, ends_b = np.cumsum(sizes_a, dtype=np.int64), np.cumsum(sizes_b, dtype=np.int64)
    at = np.searchsorted(ends_b, ends_a)
    both = np.append(ends_b, -1)[at] == ends_a
    return np.flatnonzero(both) + 1, at[both] + 1


def align(ids_a: list[int], sizes_a: list[int], ids_b: list[int], sizes_b: list[int]) -> list[tuple[list[int], list[int]]]:
    """Cut two encodings of the same bytes into groups at the ends that both have."""
    cuts = [(0, 0), *zip(*common_ends(sizes_a, sizes_b))]
    return [(ids_a[a:c], ids_b[b:d]) for (a, b), (c, d) in pairwise(cuts)]


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if visible, else from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@functools.lru_cache(maxsize=2)
def _byte_level(content: bytes) -> tuple[tiktoken.Encoding, list[bytes]]:
    """Encoder and token bytes of a byte-level BPE vocabulary in JSON whose ids follow its merges."""
    model, characters = json.loads(content)["model"], _byte_characters()
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"]]
    if any(model["vocab"][token] != 256 + i for i, token in enumerate(merged)):
        raise ValueError("the ids of the vocabulary do not follow the order of its merges")
    ranks = {bytes(map(characters.__getitem__, t)): i for t, i in model["vocab"].items() if i < 256 + len(merged)}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return encoding, [encoding.decode_single_token_bytes(i) for i in range(len(ranks))]


@functools.lru_cache(maxsize=2)
def _pieces(content: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """Encoder and token bytes of a piece model; fails if a piece can span a word's start."""
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any(SPACE in name.lstrip(SPACE) for name in names):
        raise ValueError("the vocabulary has pieces that span the start of a word")
    table = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
    return model, table


@functools.lru_cache(maxsize=2)
def word_aligner(vocabulary: bytes, model: bytes) -> Callable[[list[str]], Words]:
    """A function that encodes and aligns words, each given with the space in front of it."""
    (first, bytes_a), (second, bytes_b) = _byte_level(vocabulary), _pieces(model)
    lengths_a, lengths_b = (np.fromiter(map(len, table), np.int64, len(table)) for table in (bytes_a, bytes_b))
    # Every id as it is written before another id of its side, before the other side, and before the next group.
    most = max(len(bytes_a), len(bytes_b))
    written = [f"{i}{mark}" for mark in ",|;" for i in range(most)]
    widths = np.fromiter(map(len, written), np.int64, len(written))

    def align_run(names: list[str]) -> Words | None:
        """Align words as one text; None if the encodings differ from it or run across the start of a word."""
        text = "".join(names)
        ids_a = first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        ids_b = np.array(second.encode(text[1:]), np.int64)
        sides = ((bytes_a, ids_a), (bytes_b, ids_b))
        if any(b"".join(map(table.__getitem__, ids.tolist())) != text.encode() for table, ids in sides):
            return None
        cuts_a, cuts_b = common_ends(lengths_a[ids_a], lengths_b[ids_b])
        ends = np.cumsum(lengths_a[ids_a])[cuts_a - 1]
        word_ends = np.cumsum([len(name.encode()) for name in names], dtype=np.int64)
        last = np.searchsorted(ends, word_ends)
        if not np.array_equal(ends[last], word_ends):
            return None
        n_groups = np.diff(last + 1, prepend=0)
        in_a, in_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        of_a, of_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)

        marked = np.empty(len(ids_a) + len(ids_b), np.int64)
        marked[np.arange(len(ids_a)) + (cuts_b - in_b)[of_a]] = ids_a + most * np.isin(np.arange(len(ids_a)), cuts_a - 1)
        marked[np.arange(len(ids_b)) + cuts_a[of_b]] = ids_b + 2 * most * np.isin(np.arange(len(ids_b)), cuts_b - 1)
        groups = "".join(map(written.__getitem__, marked.tolist()))
        stops = np.cumsum(widths[marked])[(cuts_a + cuts_b)[last] - 1].tolist()

        # Equal ids of a group are linked at once.
        (own_a, times_a), (own_b, times_b) = (
            np.unique(of * SECOND + ids, return_counts=True) for of, ids in ((of_a, ids_a), (of_b, ids_b))
        )
        distinct_a, distinct_b = (np.bincount(own // SECOND, minlength=len(in_a)) for own in (own_a, own_b))
        left = np.repeat(np.arange(len(own_a)), distinct_b[own_a // SECOND])
        right = take(distinct_b, own_a // SECOND)
        return Words(
            np.ones(len(names), bool),
            np.diff(cuts_a[last], prepend=0),
            np.diff(cuts_b[last], prepend=0),
            n_groups,
            [groups[start : stop - 1] for start, stop in pairwise([0, *stops])],
            sums(distinct_a * distinct_b, n_groups),
            own_a[left] % SECOND * SECOND + own_b[right] % SECOND,
            times_a[left] * times_b[right],
        )

    def align_parts(names: list[str]) -> Iterator[Words]:
        done = align_run(names)
        if done is not None:
            yield done
        elif len(names) == 1:
            none = np.zeros(1, np.int64)
            yield Words(np.zeros(1, bool), none, none, none, [""], none, none[:0], none[:0])
        else:
            yield from align_parts(names[: len(names) // 2])
            yield from align_parts(names[len(names) // 2 :])

    def aligned(names: list[str]) -> Words:
        parts = [part for at in range(0, max(1, len(names)), RUN) for part in align_parts(names[at : at + RUN])]
        return Words(*(sum(own, []) if isinstance(own[0], list) else np.concatenate(own) for own in zip(*parts)))

    return aligned


def _words(text: str | None) -> list[str]:
    return WORD_START.split(" " + text) if text else []


ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "slice long, links array<int>, times array<int>, slice_pairs array<long>, slice_docs array<int>"
)


def _align_slice(texts: list[str | None], aligned: Callable[[list[str]], Words]) -> list[pa.Array]:
    """The columns of ``ALIGNED`` but ``slice`` for the texts of one slice.

    ``links`` holds positions in ``slice_pairs``, the id pairs of the slice,
    which stand in its first row with the number of texts that link them.
    """
    names, codes, sizes = number_words(map(_words, texts))
    words = aligned(names)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    differs = np.bincount(rows[~words.same_bytes[codes]], minlength=len(sizes)) > 0
    codes, rows = codes[~differs[rows]], rows[~differs[rows]]
    sizes = np.bincount(rows, minlength=len(sizes))
    totals = [sums(values[codes], sizes) for values in (words.n_a, words.n_b, words.n_groups)]
    digests = [
        hashlib.sha256(";".join(map(words.groups.__getitem__, own.tolist())).encode()).hexdigest() if len(own) else ""
        for own in np.split(codes, np.cumsum(sizes)[:-1])
    ]
    # Links per text and id pair, from the distinct words of each text.
    used, repeats = np.unique(rows * max(1, len(names)) + codes, return_counts=True)
    row, code = np.divmod(used, max(1, len(names)))
    pairs, keys = np.unique(words.pairs, return_inverse=True)
    chosen = take(words.n_pairs, code)
    linked, where = np.unique(np.repeat(row, words.n_pairs[code]) * max(1, len(pairs)) + keys[chosen], return_inverse=True)
    links = np.zeros(len(linked), np.int64)
    np.add.at(links, where, words.times[chosen] * np.repeat(repeats, words.n_pairs[code]))
    row, pair = np.divmod(linked, max(1, len(pairs)))
    bounds = np.searchsorted(row, np.arange(len(sizes) + 1))
    others = [None] * (len(sizes) - 1)
    return [
        *map(pa.array, totals),
        pa.array(sums(links, np.diff(bounds))),
        pa.array(digests, pa.string()),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(pair, pa.int32())),
        pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(links, pa.int32())),
        pa.array([pairs, *others], pa.list_(pa.int64())),
        pa.array([np.bincount(pair, minlength=len(pairs)), *others], pa.list_(pa.int32())),
    ]


def _align_texts(docs: DataFrame, vocabulary, model) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligned = word_aligner(vocabulary.value, model.value)
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, "text"), first):
            columns = _align_slice(batch.column("text").to_pylist(), aligned)
            columns.insert(5, pa.array([number] * batch.num_rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=schema.names)

    schema = T.StructType([docs.schema["row"], *T.StructType.fromDDL(ALIGNED).fields])
    return docs.mapInArrow(run, schema)


def _count_links(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up what the corpus knows about the links of every text of a slice."""
    documents, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    at = pairs.column("link").to_numpy()
    documents[at], best[at] = pairs.column("documents").to_numpy(), pairs.column("best").to_numpy()
    links = docs.column("links").combine_chunks()
    times, sizes = docs.column("times").combine_chunks().flatten().to_numpy(), links.value_lengths().to_numpy()
    links = links.flatten().to_numpy()
    added = docs.drop_columns(["slice", "links", "times"])
    added = added.append_column("n_best", pa.array(sums(best[links] * times, sizes)))
    return added.append_column("count_sum", pa.array(sums(documents[links] * times, sizes)))


def align_tokens(docs: DataFrame, text_col: str, vocabulary, model) -> DataFrame:
    """Replace the text column by figures on how the tokens of two tokenizers align in it.

    ``vocabulary`` is the broadcast JSON file of a byte-level BPE tokenizer
    (A), ``model`` the broadcast file of a sentencepiece model (B). Both encode
    the text with a space in front; strings of special tokens are plain text.
    Adds ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links
    to the B id that the most documents link with their A id (ties included);
    ``count_sum``, for all links the number of documents that link their two
    ids; and ``groups_sha256``, a digest of the groups.

    NULL and empty texts, and texts that a tokenizer does not give back byte
    by byte, have no tokens: zeros and an empty digest. Every row counts as a
    document, repeated ones too. Columns with the names of added ones are
    replaced; an empty table gives an empty result.
    """
    results = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    others = [F.col(c) for c in docs.columns if c not in (text_col, *results)]
    rows = docs.select(F.struct(*others).alias("row"), F.col(text_col).alias("text"))
    aligned = materialize(_align_texts(spread(rows), vocabulary, model), "aligned-texts")
    held = (
        aligned.filter("slice_pairs is not null")
        .select("slice", F.posexplode(F.arrays_zip("slice_pairs", "slice_docs")).alias("link", "held"))
        .select("slice", "link", F.col("held.slice_pairs").alias("pair"), F.col("held.slice_docs").alias("docs"))
    )
    counts = materialize(held.groupBy("pair").agg(F.sum("docs").alias("documents")), "linked-ids")
    first_id = F.shiftright("pair", 32).alias("first_id")
    # One row per id of the first vocabulary.
    highest = counts.groupBy(first_id).agg(F.max("documents").alias("highest"))
    counts = counts.withColumn("first_id", first_id).join(F.broadcast(highest), "first_id")
    known = held.join(counts, "pair").select(
        F.col("slice").alias("of_slice"), "link", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best")
    )
    docs = aligned.drop("slice_pairs", "slice_docs")
    schema = T.StructType(
        [f for f in docs.schema.fields if f.name not in ("slice", "links", "times")]
        + [T.StructField(name, T.LongType()) for name in ("n_best", "count_sum")]
    )
    counted = docs.groupBy("slice").cogroup(known.groupBy("of_slice")).applyInArrow(_count_links, schema)
    return counted.select("row.*", *results)
