"""Ranked search, token alignment and token files against plain versions, on small texts made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from petrolake.llm import reports, token_alignment, token_files, tree_search

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

# Invented texts with white space, marks and strings that tokenizers treat specially.
ODD_TEXTS = [
    None, "", " ", "  \n ", "plain words, twice", "plain words, twice", "two  spaces   and\ttabs \n\n lines ",
    "no break \x1c separator\x1f\x0b here", "<|endoftext|> and x<|startoftext|>y <s> </s> <unk>",
    "é ́mark Σίσυφος ΣΑΣ İstanbul", "漢字かな交じり文 한국어 ไทย", "🙂🙃 🏳️‍🌈 �", "with ▁ in▁side", "don't WE'LL 1234 5,6",
    "a" * 3000, "͸ odd", "tail  ",
]


def texts(spark, rows=ODD_TEXTS):
    """Texts with ids, and further columns whose names the operators use themselves."""
    schema = "doc long, text string, slice string, row int, id string, n_a long, score int, item int"
    return spark.createDataFrame([(i, t, "s", i, None, -1, 0, 0) for i, t in enumerate(rows)], schema)


def best_by_counting(docs, items, k):
    """Score every document for every item."""
    counts = [(i, Counter(tree_search.terms_of(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    for name, text in items:
        scores = []
        for doc, own in counts:
            length = 10 + 90 * own.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * length))
                for t in set(tree_search.terms_of(text)) & own.keys()
            )
            scores += [(-score, doc is not None, doc)] if score else []
        yield from ((name, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1))


def test_terms_lower_only_latin_capitals():
    assert tree_search.terms_of("Ab-C1 ÉÀ_x y\x7f") == ["ab", "c1", "ÉÀ", "x y"]


def test_search_finds_what_scoring_all_pairs_finds(spark, monkeypatch):
    monkeypatch.setattr(tree_search, "BLOCK_ITEMS", 20)
    monkeypatch.setattr(tree_search, "TREE_WEIGHTS", 3000)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]

    def some(n):
        return " ".join(rng.choices(words, weights=range(60, 0, -1), k=n))

    docs = [(i, some(rng.randrange(1, 60))) for i in range(300)]
    docs += [(400 + i, docs[7][1]) for i in range(15)] + [(500, None), (501, ""), (502, "--"), (503, "W1 w1 É")]
    items = [(i % 30, some(rng.randrange(1, 12))) for i in range(33)] + [(40, None), (41, "nowhere"), (None, "w1 é"), (42, docs[7][1])]
    found = tree_search.rank_documents(
        texts(spark, []).select("doc", "text", "item", "score").unionByName(
            spark.createDataFrame(docs, "doc long, text string"), allowMissingColumns=True).repartition(3),
        "doc", "text", spark.createDataFrame(items, "item long, text string"), "item", "text",
    )
    assert found.columns == ["item", "rank", "doc", "score"]
    assert Counter(map(tuple, found.collect())) == Counter(best_by_counting(docs, items, 10))


def test_search_skips_batches():
    rng = np.random.default_rng(1)
    weights = np.zeros((4096, 64))
    weights[np.arange(4096), rng.integers(0, 64, 4096)] = rng.integers(1, 1000, 4096)
    best = tree_search.Lists(64, 5)
    scored = tree_search.search(tree_search.item_tree([np.array([i]) for i in range(64)]), weights, np.arange(4096), best)
    assert scored < 64 * 4096 / 20
    assert all(best.scores[i].tolist() == sorted(weights[:, i].astype(int).tolist())[:-6:-1] for i in range(64))


def test_search_of_empty_tables(spark):
    docs, items = texts(spark), spark.createDataFrame([(1, "words")], "item int, text string")
    assert tree_search.rank_documents(docs, "doc", "text", items.limit(0), "item", "text").count() == 0
    assert tree_search.rank_documents(docs.limit(0), "doc", "text", items, "item", "text").count() == 0


def test_groups_end_where_both_sides_end():
    groups = token_alignment.align([1, 2, 3], [2, 1, 3], [4, 5, 6], [3, 2, 1])
    assert groups == [([1, 2], [4]), ([3], [5, 6])]


@needs_tokenizers
def test_alignment_equals_that_of_whole_texts(spark):
    vocabulary, model = (reports.vocabulary(spark, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    first, second = Tokenizer.from_str(vocabulary.value.decode()), sentencepiece.SentencePieceProcessor(model_proto=model.value)
    first.encode_special_tokens = True
    characters = token_alignment._byte_characters()
    expected, held = {}, Counter()
    for i, text in enumerate(ODD_TEXTS):
        a, b = (first.encode(" " + text).ids, second.encode(text)) if text else ([], [])
        ends_a = list(accumulate(len(first.id_to_token(x)) for x in a))
        bytes_b = [1 if second.is_byte(x) else len(second.id_to_piece(x).replace("▁", " ").encode()) for x in b]
        if not text or second.decode(b) != text or "▁" in text:
            expected[i] = (0, 0, [], Counter())
            continue
        assert bytes(characters[c] for x in a for c in first.id_to_token(x)) == (" " + text).encode()
        ends_b = list(accumulate(bytes_b))
        groups = []
        for low, high in zip([0, *(common := sorted(set(ends_a) & set(ends_b)))], common):
            groups.append(([x for x, e in zip(a, ends_a) if low < e <= high], [x for x, e in zip(b, ends_b) if low < e <= high]))
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys)
        expected[i] = (len(a), len(b), groups, links)
        held.update(links.keys())
    highest = {x: max(n for (z, _), n in held.items() if z == x) for x, _ in held}
    rows = token_alignment.align_tokens(texts(spark).repartition(3), "text", vocabulary, model).collect()
    assert len(rows) == len(ODD_TEXTS) and {r["slice"] for r in rows} == {"s"}
    for r in rows:
        n_a, n_b, groups, links = expected[r["doc"]]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (n_a, n_b, len(groups), links.total()), ODD_TEXTS[r["doc"]]
        assert r["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if n_a else "")
        assert r["n_best"] == sum(n for p, n in links.items() if held[p] == highest[p[0]])
        assert r["count_sum"] == sum(n * held[p] for p, n in links.items())
    assert token_alignment.align_tokens(texts(spark).limit(0), "text", vocabulary, model).count() == 0


@needs_tokenizers
def test_words_align_together_as_they_do_alone(spark):
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    aligned = token_alignment.word_aligner(*(reports.vocabulary(spark, name).value for name in names))
    # Words made up here; some end in white space or start with more of it, and one is not given back byte by byte.
    words = [" plain", " Größe", " 漢字12", "  indented", " end \n", "  next", " a▁b", " aaaaaaaaaaaaaaaaaaaa", " <s>", "   "]
    together, alone = aligned(words), [aligned([word]) for word in words]
    assert together.same_bytes.tolist() == [word != " a▁b" for word in words]
    assert together.groups == [word.groups[0] for word in alone]
    for name in ("n_a", "n_b", "n_groups", "n_pairs", "pairs", "times"):
        assert getattr(together, name).tolist() == [x for word in alone for x in getattr(word, name).tolist()], name


def test_numbers_of_every_length_come_back():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7])
    for n in range(len(numbers) + 1):
        control, data = token_files.pack(numbers[:n])
        assert token_files.unpack(control, data, n).tolist() == numbers[:n].tolist()
        assert len(control) == -(-n // 4)


@needs_tokenizers
def test_token_files_hold_the_ids_of_whole_texts(spark, tmp_path):
    tokenizer = reports.vocabulary(spark, "word_bpe_49k.json")
    whole = Tokenizer.from_str(tokenizer.value.decode())
    docs = texts(spark).withColumn("doc", F.when(F.col("doc") != 4, F.col("doc")))
    token_files.write_tokens(docs.repartition(5), "doc", "text", tokenizer, 1, f"{tmp_path}/tokens")
    rows = sorted(token_files.read_tokens(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r["start"])
    order = [4, *(i for i in range(len(ODD_TEXTS)) if i != 4)]
    assert [r["id"] for r in rows] == [None, *order[1:]]
    assert [r["token_ids"] for r in rows] == [[*whole.encode(ODD_TEXTS[i] or "", add_special_tokens=False).ids, 1] for i in order]
    assert [r["start"] for r in rows] == [0, *accumulate(r["n_tokens"] for r in rows)][:-1]
    token_files.write_tokens(docs.limit(0), "doc", "text", tokenizer, 1, f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


@needs_tokenizers
def test_words_keep_their_ids_when_encoded_together(spark):
    content = reports.vocabulary(spark, "word_bpe_49k.json").value
    whole = Tokenizer.from_str(content.decode())
    # Words made up here, with every visible Latin character next to others.
    words = ["", "It's", "<|endoftext|>x", "漢字12", "a\tb", "e\u0301", *(f"A{chr(c)}b{chr(c)}" for c in range(33, 0x180))]
    ids, sizes = token_files.word_encoder(content)(pa.array(words))
    expected = [whole.encode(word, add_special_tokens=False).ids for word in words]
    assert sizes.tolist() == [len(own) for own in expected]
    assert ids.tolist() == [i for own in expected for i in own]
