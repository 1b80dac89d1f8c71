"""Exact ranked search of many items over all documents with two trees.

Items and documents are each arranged in a tree whose nodes hold, for every
term, the largest weight below them. The weights of a document node summed
over the terms of an item node bound every score between the two. If that
bound is under the weakest score that each of these items has already in its
list, the whole batch of pairs is skipped; nothing else is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from petrolake.llm.batches import slices
from petrolake.session import materialize, spread

# Children of a tree node.
BRANCHES = 8
# Weights held at once for the documents of one tree (8 bytes each).
TREE_WEIGHTS = 1 << 20
# Items searched in one pass over the documents.
BLOCK_ITEMS = 1_000

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Every byte of a text as a term has it: A to Z in lower case, other ASCII but letters and figures as a space.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def terms_of(text: str | None) -> list[str]:
    """Terms of a text: runs of letters, figures and characters outside ASCII; only A to Z are lower-cased."""
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Per document (id, text): ``n`` terms in all, and positions and counts of those in the vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = T.StructType([docs.schema["id"], *T.StructType.fromDDL("n long, terms array<int>, counts array<int>").fields])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(known.value, pa.string())
        for batch in slices(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "")
            _, ends, letters = texts.buffers()
            letters = pa.py_buffer(TERM_BYTES[np.frombuffer(letters or b"", np.uint8)])
            texts = pa.StringArray.from_buffers(len(texts), ends, letters, offset=texts.offset)
            found = pc.split_pattern(texts, " ")
            rows, found = pc.list_parent_indices(found).to_numpy(), found.flatten()
            full = pc.not_equal(found, "").to_numpy(zero_copy_only=False)
            at = pc.fill_null(pc.index_in(found, words), -1).to_numpy()
            used, counts = np.unique(rows[at >= 0] * len(words) + at[at >= 0], return_counts=True)
            row, term = np.divmod(used, max(1, len(words)))
            bounds = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.bincount(rows[full], minlength=len(texts)), pa.int64()),
                    pa.ListArray.from_arrays(bounds, pa.array(term, pa.int32())),
                    pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32())),
                ],
                names=schema.names,
            )

    return docs.mapInArrow(count, schema)


class Items(NamedTuple):
    """A node over the items ``low`` to ``high``, with all their terms."""

    low: int
    high: int
    terms: np.ndarray
    children: list["Items"]


def item_tree(items: list[np.ndarray], low: int = 0) -> Items:
    """Tree over items, given as arrays of term positions, in their order."""
    if len(items) == 1:
        return Items(low, low + 1, items[0], [])
    step = BRANCHES ** max(0, math.ceil(math.log(len(items), BRANCHES) - 1e-9) - 1)
    children = [item_tree(items[i : i + step], low + i) for i in range(0, len(items), step)]
    return Items(low, low + len(items), np.unique(np.concatenate([c.terms for c in children])), children)


class Lists:
    """The best documents of every item: scores and document numbers, best first."""

    def __init__(self, n_items: int, k: int):
        self.k = k
        self.weakest = np.zeros(n_items, np.int64)
        self.scores = [np.zeros(0, np.int64)] * n_items
        self.docs = [np.zeros(0, np.int64)] * n_items

    def offer(self, item: int, scores: np.ndarray, docs: np.ndarray) -> None:
        """Add documents; among equal scores the lower number stays."""
        scores, docs = np.concatenate([self.scores[item], scores]), np.concatenate([self.docs[item], docs])
        best = np.lexsort((docs, -scores))[: self.k]
        self.scores[item], self.docs[item] = scores[best], docs[best]
        if len(best) == self.k:
            self.weakest[item] = self.scores[item][-1]


def _visit(node: Items, levels: list[np.ndarray], level: int, rows: np.ndarray, docs: np.ndarray, best: Lists) -> int:
    """Search below an item node and the document nodes ``rows`` of a level."""
    bounds = levels[level][np.ix_(rows, node.terms)].sum(axis=1)
    possible = bounds >= max(1, best.weakest[node.low : node.high].min())
    rows = rows[possible]
    if not len(rows):
        return 0
    if level and (not node.children or node.high - node.low <= BRANCHES**level):
        below = (rows[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
        return _visit(node, levels, level - 1, below[below < len(levels[level - 1])], docs, best)
    if node.children:
        return sum(_visit(child, levels, level, rows, docs, best) for child in node.children)
    best.offer(node.low, bounds[possible].astype(np.int64), docs[rows])
    return len(rows)


def search(items: Items, weights: np.ndarray, docs: np.ndarray, best: Lists) -> int:
    """Offer every item the documents that can enter its list; returns the scores computed.

    ``weights`` has a row of whole numbers per document and a column per term.
    Their sums stay below 2**53, so floating-point sums are exact.
    """
    order = np.lexsort((weights.max(axis=1), weights.argmax(axis=1)))
    levels, docs = [weights[order]], docs[order]
    while len(levels[-1]) > BRANCHES:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), BRANCHES), axis=0))
    return _visit(items, levels, len(levels) - 1, np.arange(len(levels[-1])), docs, best)


def _search_parts(counted: DataFrame, items: list[np.ndarray], value: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The best ``k`` documents of every item in each task's share of the documents."""
    shared = counted.sparkSession.sparkContext.broadcast((items, value))
    rows_at_once = max(BRANCHES, TREE_WEIGHTS // len(value))
    schema = T.StructType([T.StructField("item", T.IntegerType()), counted.schema["id"], T.StructField("score", T.LongType())])

    def weigh(part: pa.RecordBatch, value: np.ndarray) -> np.ndarray:
        lists, n = part.column("terms"), part.column("n").to_numpy()
        sizes, terms = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
        tf = part.column("counts").flatten().to_numpy().astype(np.int64)
        length = np.repeat(10 + 90 * n * n_docs // n_terms, sizes)
        weights = np.zeros((len(n), len(value)))
        weights[np.repeat(np.arange(len(n)), sizes), terms] = value[terms] * (10**9 * tf // (1000 * tf + 8 * length))
        return weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, value = shared.value
        tree, best = item_tree(items), Lists(len(items), k)
        # Documents are numbered in the order of their ids, so that ties fall to the lower id.
        number, names = 0, {}
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once):
                part = batch.slice(start, rows_at_once)
                search(tree, weigh(part, value), np.arange(number, number + part.num_rows), best)
                listed = np.unique(np.concatenate(best.docs)).tolist()
                names = {d: names[d] if d < number else part.column("id")[d - number].as_py() for d in listed}
                number += part.num_rows
        yield pa.RecordBatch.from_pylist(
            [
                {"item": i, "id": names[doc], "score": score}
                for i in range(len(items))
                for doc, score in zip(best.docs[i].tolist(), best.scores[i].tolist())
            ],
            schema=to_arrow_schema(schema),
        )

    return counted.sortWithinPartitions("id").mapInArrow(run, schema)


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame | None:
    """The best ``k`` documents (item, rank, id, score) of items given by their texts; None if nothing matches."""
    terms = [sorted(set(terms_of(text))) for text in texts]
    vocabulary = sorted(set().union(*terms))
    counted = materialize(count_terms(docs, vocabulary), "counted-terms")
    n_docs, n_terms = counted.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of these items.
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    if not held:
        return None
    value = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1))) for t in range(len(vocabulary))])
    # Items that share their commonest terms become neighbours in the tree.
    numbers = {term: i for i, term in enumerate(vocabulary)}
    known = [sorted((numbers[t] for t in own if numbers[t] in held), key=lambda t: (-held[t], t)) for own in terms]
    order = sorted((i for i, own in enumerate(known) if own), key=known.__getitem__)
    found = _search_parts(counted.filter("size(terms) > 0"), [np.array(known[i]) for i in order], value, n_docs, n_terms, k)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    places = F.array(*map(F.lit, order))
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.withColumn("item", F.get(places, F.col("item")))


def rank_documents(
    docs: DataFrame, id_col: str, text_col: str, items: DataFrame, item_col: str, item_text_col: str, k: int = 10
) -> DataFrame:
    """The ``k`` documents that score highest for every item: (``item_col``, rank, ``id_col``, score).

    A document's score adds up, over the item's distinct terms, a weight that
    falls with the number of documents holding the term and rises with its
    count in the document, less so in long documents. Only scores above 0 are
    listed; equal scores rank by ascending document id, NULL first.

    Items are searched in blocks of ``BLOCK_ITEMS``. NULL and empty texts have
    no terms, on either side. Every row counts as an item or document of its
    own, repeated ones too. Other columns are ignored; an empty table on either
    side gives an empty result.
    """
    spark = docs.sparkSession
    texts = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    wanted = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    result = spark.createDataFrame(
        [], T.StructType([wanted.schema["item_id"], *T.StructType.fromDDL("rank int").fields, texts.schema["id"], T.StructField("score", T.LongType())])
    )
    rows = wanted.toLocalIterator()
    while block := list(islice(rows, BLOCK_ITEMS)):
        found = _search_block(texts, [row["text"] for row in block], k)
        if found is not None:
            names = spark.createDataFrame(
                [(i, row["item_id"]) for i, row in enumerate(block)],
                T.StructType([T.StructField("item", T.IntegerType()), wanted.schema["item_id"]]),
            )
            result = result.unionByName(found.join(F.broadcast(names), "item").select(*result.columns))
    return result.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
