"""Dropping lines that recur across documents, by a tree of line templates.

Words with digits and words without letters are variable fields; the others
are constant. Lines are filed in a tree as a log parser files them: by their
number of constant words, then by the leading ones. In each leaf the line of
the earliest document is the template, and lines that agree with it but for a
few words recur. Shorter lines allow no free edit; there a word is a variable
field only once several documents fill the same place with different words.
Lines of few constant words are compared by exact form: alone, where more
documents have to share them, and together with a neighbouring line.

An edit near the start, or a word gained or lost, moves a line to another leaf.
So each line also hangs from further leaves: runs of its leading and trailing
words, and bands of minimum hashes over its word pairs. In every leaf lines are
compared with its one template, so the work grows with the number of lines,
however many share a leaf. A line is dropped only if it agrees with a line that
is kept, never through a chain of similar lines.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrolake.llm.batches import slices
from petrolake.llm.shingles import BASE, INVERSE, _powers, hash_words, mix
from petrolake.session import materialize

# Constant words that have to agree before edits are allowed.
DEPTH = 4
# Lines with fewer constant words have no template.
MIN_TOKENS = 5
# Documents that have to share such a line, or to fill a variable field; two are enough otherwise.
SHORT_DOCS = 5
# Bytes from which a line of a single word counts as long.
LONG_WORD = 20
# Share of equal words, beyond the first DEPTH, from which two lines have one template.
AGREEMENT = 0.8
# 4 bands of 3 minimum hashes find a line of 50 words with two edits with probability 0.98,
# where the leaves by leading and trailing words have not found it yet.
BANDS = 4
ROWS = 3
BYTES_AT_ONCE = 1024 * 1024
# Scripts written without spaces: every character counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _run_hasher(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and lengths of runs of words to hashes of the runs."""
    length = 1 << max(10, len(hashes).bit_length())
    up, down = _powers(BASE, length), _powers(INVERSE, length)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return lambda start, size: mix((sums[start + size] - sums[start]) * down[start] + size.astype(np.uint64))


def _leaves(words: np.ndarray, counts: np.ndarray, depth: int) -> np.ndarray:
    """The leaves of lines of ``counts`` words each, one row per line; the first is that of the template tree."""
    starts = np.cumsum(counts) - counts
    pairs = mix(words * np.uint64(BASE) + np.roll(words, -1))
    # The last word of a line has no next one.
    last = starts + counts - 1
    pairs[last] = pairs[last - 1]
    keys = []
    for band in range(BANDS):
        key = np.full(len(counts), band, np.uint64)
        for row in range(ROWS):
            factor = mix(np.array([band * ROWS + row + 1], np.uint64)) | np.uint64(1)
            key = mix(key * np.uint64(BASE) + np.minimum.reduceat(pairs * factor, starts))
        keys.append(key)
    # Between a quarter and half of the line, and equal for most neighbouring lengths.
    part = 1 << np.log2(counts / 2).astype(np.int64)
    run = _run_hasher(words)
    leaf = mix(run(starts, np.minimum(depth, counts)) + counts.astype(np.uint64))
    return np.column_stack([leaf, *keys, run(starts, part), ~run(last + 1 - part, part)])


def _field_keys(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every word of every line, a key of the line's length, the word's place, and all other words."""
    starts = np.repeat(np.cumsum(counts) - counts, counts)
    size = np.repeat(counts, counts)
    at = np.arange(len(words)) - starts
    run = _run_hasher(words)
    before, after = run(starts, at), run(starts + at + 1, size - at - 1)
    return mix(mix(before * np.uint64(BASE) + after) + at.astype(np.uint64))


def _file_texts(texts: pa.Array, depth: int, min_tokens: int, agreement: float) -> tuple[np.ndarray, list[pa.Array]]:
    """The text that each filed line is from, and the columns at, form, needed, leaves, fields and words."""
    encoded = [UNSPACED.sub(r" \g<0> ", t.as_py() or "").encode() for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    breaks = np.flatnonzero(data == 10)
    first_line = np.searchsorted(breaks, np.cumsum([0, *(len(e) + 1 for e in encoded)])[:-1])
    begin, end, hashes = hash_words(data)
    line = np.searchsorted(breaks, begin)
    # Bytes C2 and E2 begin punctuation and symbols.
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 0xC3) & (data != 0xE2)
    digit = (data >= 48) & (data <= 57)
    lettered = constant = np.zeros(0, bool)
    if len(begin):
        lettered = np.logical_or.reduceat(letter, begin)
        constant = lettered & ~np.logical_or.reduceat(digit, begin)

    words, counts = hashes[constant], np.bincount(line[constant], minlength=len(breaks))
    forms = _run_hasher(words)(np.cumsum(counts) - counts, counts)
    filed = np.flatnonzero(counts >= min_tokens)
    editable = counts - 1 - depth >= agreement * (counts - depth)
    editable &= counts >= max(min_tokens, 2)
    # Shorter lines allow no free edit, but a variable field beside min_tokens constant words.
    fielded = ~editable & (counts > min_tokens)
    fields = _field_keys(words[fielded[line[constant]]], counts[fielded])
    words = words[editable[line[constant]]]
    leaves = _leaves(words, counts[editable], depth) if len(words) else np.zeros((0, BANDS + 3), np.uint64)

    sizes = np.bincount(line, minlength=len(breaks))
    exact = _run_hasher(hashes)(np.cumsum(sizes) - sizes, sizes)
    short = (sizes > 0) & (counts < min_tokens)
    alone = np.flatnonzero(short & (np.bincount(line[lettered], minlength=len(breaks)) > 0))
    long_word = (sizes == 1) & (np.bincount(line, end - begin, len(breaks)) >= LONG_WORD)
    # Neighbours with enough constant words between them; blank lines do not part them.
    filled = np.flatnonzero(sizes)
    text = np.searchsorted(first_line, filled, side="right")
    near = np.flatnonzero((text[1:] == text[:-1]) & (counts[filled[1:]] + counts[filled[:-1]] >= min_tokens))
    before, after = filled[near], filled[near + 1]
    both = mix(exact[before] * np.uint64(BASE) + exact[after])

    rows = np.concatenate([filed, alone, before[short[before]], after[short[after]]])
    forms = np.concatenate([forms[filed], ~exact[alone], both[short[before]], both[short[after]]])
    needed = np.full(len(rows), 2, np.int32)
    needed[len(filed) : len(filed) + len(alone)] = np.where(long_word[alone], 2, SHORT_DOCS)

    def ends(size: np.ndarray) -> np.ndarray:
        own = np.zeros(len(rows) + 1, np.int32)
        own[1 : len(filed) + 1] = size[filed]
        return np.cumsum(own, dtype=np.int32)

    def lists(size: np.ndarray, values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(ends(size)), pa.array(values.reshape(-1).view(np.int64)))

    short_words = (words >> np.uint64(48)).astype("<u2")
    owner = np.searchsorted(first_line, rows, side="right") - 1
    return owner, [
        pa.array((rows - first_line[owner]).astype(np.int32)),
        pa.array(forms.view(np.int64)),
        pa.array(needed),
        lists(editable * (BANDS + 3), leaves),
        lists(fielded * counts, fields),
        pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends(2 * editable * counts)), pa.py_buffer(short_words)]),
    ]


def _filed_lines(docs: DataFrame, depth: int, min_tokens: int, agreement: float) -> DataFrame:
    """(id, at, form, needed, leaves, fields, words) of every line that may recur; words are 16-bit hashes.

    ``needed`` is the number of documents from which the form is boilerplate. A
    short line has a row for each way in which it is compared.
    """
    schema = T.StructType(
        [
            docs.schema["id"],
            T.StructField("at", T.IntegerType()),
            T.StructField("form", T.LongType()),
            T.StructField("needed", T.IntegerType()),
            T.StructField("leaves", T.ArrayType(T.LongType())),
            T.StructField("fields", T.ArrayType(T.LongType())),
            T.StructField("words", T.BinaryType()),
        ]
    )

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BYTES_AT_ONCE):
            owner, columns = _file_texts(batch.column("text"), depth, min_tokens, agreement)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), *columns], names=schema.names)

    return docs.filter("id is not null and text is not null").mapInArrow(file, schema)


def common_words(a: bytes, b: bytes) -> int:
    """Length of the longest common subsequence of two lists of 16-bit words."""
    a, b = np.frombuffer(a, "<u2"), np.frombuffer(b, "<u2")
    ends = 0
    for _ in range(2):
        # Equal words at the start, then at the end.
        size = min(len(a), len(b))
        differ = np.flatnonzero(a[:size] != b[:size])
        same = int(differ[0]) if len(differ) else size
        ends += same
        a, b = a[same:][::-1], b[same:][::-1]
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    # One bit per word of a; a zero marks a step of the subsequence.
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        hit = row & places.get(word, 0)
        row = (row + hit | row - hit) & full
    return ends + len(a) - row.bit_count()


def _agreeing(pairs: DataFrame, depth: int, agreement: float) -> DataFrame:
    """The pairs (form, leader, first) whose words agree in order, words gained or lost included."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = []
            for a, b in zip(batch.column("words").to_pylist(), batch.column("of_leader").to_pylist()):
                least = depth + agreement * (max(len(a), len(b)) // 2 - depth)
                same.append(min(len(a), len(b)) // 2 >= least and common_words(a, b) >= least)
            yield batch.select(["form", "leader", "first"]).filter(pa.array(same, pa.bool_()))

    schema = T.StructType([pairs.schema[name] for name in ("form", "leader", "first")])
    return pairs.select(*schema.names, "words", "of_leader").mapInArrow(compare, schema)


def _settle(edges: DataFrame) -> DataFrame:
    """(form, first): for every line that agrees with a kept one, the document that keeps it.

    ``edges`` lead from a form to an earlier one that it agrees with. A form
    without edges is kept, and forms that agree with a kept one go; a form
    whose earlier ones all went is kept in the next turn.
    """
    settled = None
    while True:
        later = edges.select(F.col("form").alias("leader")).distinct()
        gone = edges.join(later, "leader", "left_anti").groupBy("form").agg(F.min("first").alias("first"))
        gone = materialize(gone, "settled-lines")
        settled = gone if settled is None else settled.union(gone)
        left = edges.join(gone.select("form"), "form", "left_anti")
        edges = materialize(left.join(gone.select(F.col("form").alias("leader")), "leader", "left_anti"), "open-lines")
        if edges.isEmpty():
            return settled


def _led(keyed: DataFrame, values: int) -> DataFrame:
    """(form, leader, first) of all forms under a key and its earliest one, where ``values`` documents brought new forms."""
    led = keyed.groupBy("key").agg(F.min(F.struct("id", "form")).alias("lead"), F.min("form").alias("low"), F.max("form").alias("high"))
    led = led.filter("low != high").select("key", "lead")
    if values > 2:
        brought = keyed.groupBy("key", "form").agg(F.min("id").alias("id")).select("key", "id").distinct()
        led = led.join(brought.groupBy("key").count().filter(F.col("count") >= values).select("key"), "key")
    pairs = keyed.select("key", "form").join(led, "key").filter("form != lead.form")
    return pairs.select("form", F.col("lead.form").alias("leader"), F.col("lead.id").alias("first")).distinct()


def match_templates(filed: DataFrame, depth: int = DEPTH, agreement: float = AGREEMENT) -> DataFrame:
    """(form, first) of the lines that agree with a different line, which document ``first`` keeps."""
    pairs = materialize(_led(filed.select("id", "form", F.explode("leaves").alias("key")), 2), "line-pairs")
    # The members grow with the corpus, so this join is never a broadcast.
    members = pairs.select("form").union(pairs.select("leader")).distinct().hint("merge")
    # One row per form before the join, so that a very common line is one row there too.
    words = filed.filter("octet_length(words) > 0").groupBy("form").agg(F.first("words").alias("words"))
    words = words.join(members, "form", "left_semi")
    words = materialize(words, "line-words")
    both = pairs.join(words, "form").join(words.toDF("leader", "of_leader"), "leader")
    by_field = _led(filed.select("id", "form", F.explode("fields").alias("key")), SHORT_DOCS)
    return _settle(materialize(_agreeing(both, depth, agreement).union(by_field), "agreeing-lines"))


def drop_recurring_lines(
    docs: DataFrame, id_col: str, text_col: str, depth: int = DEPTH, min_tokens: int = MIN_TOKENS, agreement: float = AGREEMENT
) -> DataFrame:
    """Remove recurring lines from all documents but the one with the smallest id.

    Returns ``docs`` with the text rewritten and ``dropped_lines``, the number
    of lines removed (an existing column of that name is replaced). A line of
    fewer than ``min_tokens`` constant words recurs if ``SHORT_DOCS`` documents
    have it, or two have it beside the same line. Repeats inside one document
    stay. NULL texts stay NULL; rows without an id are left as they are and
    count for nothing; rows that repeat an id count as one document. A text may
    end up empty. An empty table gives an empty result.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    filed = materialize(_filed_lines(slim, depth, min_tokens, agreement), "lines")
    forms = (
        filed.groupBy("form", "id").agg(F.min("needed").alias("needed"))
        .groupBy("form").agg(F.min("id").alias("own"), F.min("needed").alias("needed"), F.count(F.lit(1)).alias("documents"))
    )
    recurring = (
        forms.join(match_templates(filed, depth, agreement), "form", "left")
        .filter("first is not null or documents >= needed")
        .select("form", F.coalesce("first", "own").alias("first"))
    )
    # Written first, so that the join can split a line that very many documents have.
    recurring = materialize(recurring, "recurring-lines").hint("merge")
    dropped = filed.select("id", "at", "form").join(recurring, "form").filter("id != first").select("id", "at")
    dropped = materialize(dropped.groupBy("id").agg(F.collect_set("at").alias("at")), "dropped-lines")
    # As one column, the caller's columns cannot clash with those joined here.
    whole = docs.drop("dropped_lines").select(F.struct("*").alias("row"))
    # The list grows with the corpus, so this join is never a broadcast.
    joined = whole.join(dropped.hint("merge"), F.col("row")[id_col] == F.col("id"), "left")
    before = F.col("row")[text_col]
    kept = F.filter(_lines(before), lambda line, at: ~F.array_contains(F.col("at"), at))
    text = F.when(F.col("at").isNull(), before).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("at"), F.lit(0)).alias("dropped_lines"))
