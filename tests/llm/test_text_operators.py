"""Text and vector operators against brute force, on small rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from petrolake.llm import (
    byte_bpe,
    contextual_pii,
    curve_shards,
    dart_minhash,
    fingerprints,
    line_quality,
    line_templates,
    overlap,
    piece_counts,
    reports,
    source_mix,
    vector_forest,
)

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(n))


def table(spark, texts, schema="id long, text string, source string, lang string, key string, node long"):
    """Texts with ids, and further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 5 else None, None, "k", i) for i, t in enumerate(texts)], schema)


def test_shards_have_equal_counts_and_gapless_slots(spark):
    docs = table(spark, [words(i, i % 7) for i in range(101)]).withColumn("size", F.length("text"))
    rows = curve_shards.place_on_curve(docs, "id", "size", shards=16).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(16)}
    assert len(rows) == 101 and {len(s) for s in slots.values()} == {6, 7}
    assert all(s == list(range(len(s))) for s in slots.values())
    assert curve_shards.place_on_curve(docs.limit(0), "id", "size").count() == 0


def test_curve_visits_neighbouring_cells(spark):
    cells = spark.range(512).select(*[F.expr(f"cast(id div {8**i} % 8 as int)").alias(c) for i, c in enumerate("xyz")])
    path = cells.orderBy(curve_shards.hilbert_index(F.array("x", "y", "z"), 3, 3)).collect()
    assert all(sum(abs(a[i] - b[i]) for i in range(3)) == 1 for a, b in zip(path, path[1:]))


def test_mix_meets_targets_and_caps(spark):
    sizes = [("a", 10)] * 100 + [("b", 10)] * 1000 + [("c", 10)] * 1000 + [(None, 0)]
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes)], "id long, source string, size long")
    mixed = source_mix.mix_copies(docs, "id", "source", "size")
    got = {r["source"]: r for r in mixed.groupBy("source").agg(F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect()}
    # a stops at three times its 1000; b and c share the other 18000 as 2 to 1.
    assert [round(got[s]["target"]) for s in ("a", "b", "c", None)] == [3000, 12000, 6000, 0]
    assert all(abs(got[s]["taken"] - got[s]["target"]) <= 20 and got[s]["most"] <= 3 for s in "abc")
    assert source_mix.emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]


def test_personal_data_by_pattern_and_context(spark):
    # Invented addresses and numbers.
    seeds = [f"please call me on +1 (555) 010-{1000 + i} soon" for i in range(12)]
    texts = [*seeds, "please call me on 555 010 2222 soon", "mail a.b@c.example, 300.1.1.1 or 10.0.0.1", "4111 1111 1111 1111", "", None]
    rows = contextual_pii.find_personal_data(table(spark, texts), "id", "text").orderBy("id").collect()
    assert [len(r["base"]) for r in rows] == [1] * 12 + [0, 2, 1, 0, 0]
    assert [(s["start"], s["end"]) for s in rows[12]["found"]] == [(18, 30)]
    assert sum(len(r["found"]) for r in rows) == 1


def test_personal_data_is_counted_by_kind(spark, tmp_dir):
    # Invented addresses and numbers.
    texts = ["a.b@c.example", "10.0.0.1 then a.b@c.example and d@e.example", "+1 555 010 1000", "4111 1111 1111 1111", None]
    table(spark, texts).withColumnRenamed("id", "doc_id").write.parquet(f"{tmp_dir}/documents.parquet")
    rows = reports.personal_data_spans(spark, tmp_dir).orderBy("doc_id").collect()
    counts = [(r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in rows]
    assert counts == [(1, 0, 0, 0), (2, 1, 0, 0), (0, 0, 0, 1), (0, 0, 1, 0), (0, 0, 0, 0)]


def test_identifiers_in_a_list_share_its_context(spark):
    # Invented numbers.
    seeds = [f"please call me on +1 (555) 010-{1000 + i} soon" for i in range(12)]
    lists = ["call me on 555 010 2222 or 555 010 3333, or else 555 010 4444", "call me on +1 555 010 5555 or 555 010 6666"]
    rows = contextual_pii.find_personal_data(table(spark, [*seeds, *lists]), "id", "text").orderBy("id").collect()
    assert [[s["start"] for s in r["found"]] for r in rows[12:]] == [[11, 27, 49], [30]]


def test_fingerprints_estimate_shared_shingles(spark):
    a, b = words(1, 400), words(2, 400)
    half = " ".join([*a.split()[:300], *b.split()[:100]])
    one, near, far, empty, blank = fingerprints.sketch(pa.array([a, half, b, None, " \n"]))
    agree = lambda x, y: (np.mean(x == y) - 1 / 16) / (15 / 16)
    assert abs(agree(one, near) - 296 / 496) < 0.12 and agree(one, far) < 0.08
    assert (empty == blank).all()


def test_near_duplicates_match_exact_similarity(spark):
    base = words(3, 200).split()
    edited = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 200, 10)]
    texts = [" ".join(base), *edited, *[words(i, 200) for i in range(10, 20)], "", None, "one", "one"]
    rows = dart_minhash.near_duplicates(table(spark, texts), "id", "text").orderBy("id").collect()
    assert [r["class_id"] for r in rows] == [0] * 21 + list(range(21, 31)) + [31, 31, 33, 33]
    assert dart_minhash.near_duplicates(table(spark, ["a"]).limit(0), "id", "text").count() == 0


def test_rare_shingles_lose_no_similar_pair(spark):
    rng = random.Random(7)
    sets = [rng.sample(range(60), rng.randint(40, 58)) for _ in range(60)] + [[1], [1], [1, 2, 3, 4], [1, 2, 3, 4, 5]]
    rows = spark.createDataFrame(list(enumerate(sets)), "id long, shingles array<int>")
    docs = rows.select("id", (F.col("id") % 50).alias("class"))
    found = {(r["a"], r["b"]) for r in dart_minhash._pairs_by_rare_shingles(docs, rows, 0.8).collect()}
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if a % 50 != b % 50]
    similar = {(a, b) for a, b in pairs if 5 * len(set(sets[a]) & set(sets[b])) >= 4 * len(set(sets[a]) | set(sets[b]))}
    assert len(similar) > 50 and similar <= found < set(pairs)


def test_weighted_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**62, 300).astype(np.uint64)
    a, b = rng.uniform(0.1, 3, 300), rng.uniform(0.1, 3, 300)
    marks = dart_minhash.signatures(np.tile(hashes, 2), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 2000)
    assert abs((marks[0] == marks[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.05


def test_recurring_lines_stay_in_their_first_document(spark):
    texts = ["own words here in one\nPage 3 of 90 in this report", "Page 4 of 90 in this report\nsomething else is said over here", "short line\nx", "short line", None, ""]
    rows = line_templates.drop_recurring_lines(table(spark, texts), "id", "text").orderBy("id").collect()
    assert [r["text"] for r in rows] == [texts[0], "something else is said over here", *texts[2:]]


def kept_lines(spark, texts):
    return [r["text"] for r in line_templates.drop_recurring_lines(table(spark, texts), "id", "text").orderBy("id").collect()]


def test_lines_with_words_gained_lost_or_changed_recur(spark):
    line = words(4, 60).split()
    edited = [line[1:], [*line[:30], "more", *line[30:]], ["changed", *line[1:]], [*line[:2], "x", *line[2:50], "y", *line[51:]]]
    texts = [" ".join(line), *[" ".join(e) for e in edited], words(5, 60)]
    assert kept_lines(spark, texts) == [texts[0], "", "", "", "", texts[5]]


def test_chained_lines_stay_unless_they_agree_with_a_kept_one(spark):
    line, texts = words(6, 40).split(), []
    for i in range(14):
        texts.append(" ".join(line))
        line[3 * i % 39 : 3 * i % 39 + 3] = words(700 + i, 3).split()
    kept = [t for t in kept_lines(spark, texts) if t]
    shared = lambda a, b: sum(x == y for x, y in zip(a.split(), b.split())) / 40
    assert kept[0] == texts[0] and len(kept) > 3
    assert all(t in kept or max(shared(t, k) for k in kept) >= 0.8 for t in texts)


def test_dropped_lines_match_brute_force(spark):
    rng = random.Random(11)
    bases = [words(800 + i, rng.randint(12, 60)).split() for i in range(12)]
    texts = []
    for _ in range(60):
        lines = []
        for base in rng.sample(bases, 2):
            line = list(base)
            for _ in range(rng.randint(0, max(1, len(line) // 25))):
                line[rng.randrange(len(line))] = words(rng.randrange(10**6), 1)
            lines.append(" ".join(line))
        texts.append("\n".join([*lines, words(rng.randrange(10**6), 20)]))
    agree = lambda a, b: len(a) == len(b) and sum(x == y for x, y in zip(a, b)) - 4 >= 0.8 * (len(a) - 4)
    expected, earlier = [], []
    for text in texts:
        stay = [line for line in text.split("\n") if not any(agree(line.split(), e) for e in earlier)]
        earlier += [line.split() for line in stay]
        expected.append("\n".join(stay))
    assert kept_lines(spark, texts) == expected


def test_words_that_many_documents_fill_differently_are_fields(spark):
    # Made-up bylines.
    names = ["anna", "bela", "cora", "dina", "emil", "fred"]
    lines = [f"posted by {n} in local news today" for n in names]
    assert kept_lines(spark, lines) == [lines[0], *[""] * 5]
    assert kept_lines(spark, lines[:4]) == lines[:4]
    assert kept_lines(spark, ["\n".join(lines[:5]), lines[5]]) == ["\n".join(lines[:5]), lines[5]]


def test_columns_named_like_those_of_the_operator_survive(spark):
    docs = table(spark, [words(9, 30)] * 3).select("id", "text", *[F.col("node").alias(c) for c in ("at", "row", "first", "_of", "form")])
    rows = line_templates.drop_recurring_lines(docs, "id", "text").orderBy("id").collect()
    assert [(r["at"], r["row"], r["form"], r["dropped_lines"]) for r in rows] == [(i, i, i, int(i > 0)) for i in range(3)]


def test_short_lines_recur_in_many_documents_or_beside_the_same_line(spark):
    own = [words(20 + i, 12) for i in range(6)]
    common = [f"{line}\nRead more" for line in own]
    assert kept_lines(spark, common) == [common[0], *own[1:]]
    assert kept_lines(spark, common[:4]) == common[:4]
    copied = [f"The end.\n\n{own[0]}\n7", f"The end.\n\n{own[0]}\n7\n{own[1]}", f"The end.\n{own[2]}"]
    assert kept_lines(spark, copied) == [copied[0], f"\n{own[1]}", copied[2]]
    # Made-up sentences in a script without spaces; the second differs in one character.
    unspaced = ["本网站的所有内容均受版权保护请勿转载", "本网站的所有内容均受版权保护请勿传载", "今天的天气很好我们一起去公园散步吧"]
    assert kept_lines(spark, unspaced) == [unspaced[0], "", unspaced[2]]


def test_unrelated_lines_of_one_shape_stay(spark):
    texts = ["12 7.5 30 41 5 66", "9 8 7 6 5 4", "| 1 | 2 | 3 | 4 | 5 |", "| 6 | 7 | 8 | 9 | 0 |", "the price of oil rose", "the price of oil fell"]
    assert kept_lines(spark, texts) == texts


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 16))
    x = np.concatenate([centres, centres[:30] + rng.normal(scale=0.05, size=(30, 16)), centres[:5]])
    label = [i % 2 for i in range(60)] + [i % 2 for i in range(30)] + [i % 2 for i in range(5)]
    rows = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, label))]
    odd = [(95, None, 0), (96, [0.0] * 16, 0), (97, [float("nan")] * 16, 0), (98, x[0].tolist(), None), (99, [], 1)]
    found = vector_forest.near_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>, label int"), "id", "v", "label")
    got = {r["id"]: r for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.98) & (np.equal.outer(label, label))
    assert [got[i]["n_links"] for i in range(95)] == (linked.sum(1) - 1).tolist()
    assert all(got[i]["component_id"] == i and got[i]["n_links"] == 0 for i in range(95, 100))


def test_line_field_tells_shouted_lines_from_prose():
    good = ["\n".join(words(100 * d + i, 12).capitalize() + "." for i in range(5)) for d in range(40)]
    bad = ["\n".join(words(9000 + 100 * d + i, 12).upper().replace(" ", "!! ") for i in range(5)) for d in range(40)]
    field = line_quality.fit_field(good[:30] + bad[:30], np.repeat([1, 0], 30))
    scores = line_quality.score_texts(pa.array([*good[30:], *bad[30:], "", None]), field)
    assert (scores[:10] > 0.7).all() and (scores[10:20] < 0.3).all() and np.isfinite(scores).all()


def test_marginals_match_all_label_sequences():
    score, steps = np.array([0.3, -1.0, 0.7]), np.array([[0.5, -0.2], [0.1, 0.4]])
    weights = {y: np.exp(score @ y + steps[y[0], y[1]] + steps[y[1], y[2]]) for y in np.ndindex(2, 2, 2)}
    expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(3)]
    assert np.allclose(line_quality.marginals(score, np.array([3]), steps)[0], expected)


@needs_tokenizers
def test_long_texts_are_encoded_like_whole_ones(spark):
    rng = random.Random(5)
    parts = ["a", " ", "  ", "\n\n", " don't", "'re", "12", "é", "▁", "🙂", "!!", " the"]
    texts = ["".join(rng.choices(parts, k=n)) for n in (2000, 300, 2)] + ["x" * 900, " " * 900, "", None, "<s> <|endoftext|>"]
    docs = table(spark, texts + texts[:1])
    ranks, model = (reports.vocabulary(spark, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    encoded = byte_bpe.encode_texts(docs, "text", ranks, block=100, shared=16)
    ids = {r["id"]: r["token_ids"] for r in encoded.collect()}
    decoded = encoded.select("id", byte_bpe.decode_column(F.col("token_ids"), ranks).alias("b")).collect()
    counts = {r["id"]: r["n_tokens"] for r in piece_counts.count_tokens(docs, "text", model, block=100, shared=16).collect()}
    for i, text in enumerate(texts + texts[:1]):
        assert ids[i] == byte_bpe._encoding(ranks.value).encode_ordinary(text or "")
        assert counts[i] == len(piece_counts._model(model.value).encode(text or ""))
    assert {r["id"]: bytes(r["b"]).decode() for r in decoded} == {i: t or "" for i, t in enumerate(texts + texts[:1])}


def test_quality_sample_is_chosen_by_id(spark):
    docs = table(spark, ["a good line of words\n" * 3 if i % 2 else "$$ 99 !!\n" * 300 for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (7000, 0)], "id long, good int")
    field = line_quality.fit_on(docs, labels, "id", "text", "good")
    scores = {r["id"]: r["score"] for r in line_quality.score_documents(docs, "id", "text", field).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60))
    field = line_quality.fit_on(docs.limit(0), labels, "id", "text", "good")
    assert [r["score"] for r in line_quality.score_documents(docs.limit(2), "id", "text", field).collect()] == [0.5, 0.5]


@needs_tokenizers
def test_long_texts_do_not_move_to_their_ids(spark):
    docs = spark.createDataFrame([(1, "some words " * 50), (2, "short")], "id int, text string")
    encoded = byte_bpe.encode_texts(docs, "text", reports.vocabulary(spark, "byte_bpe_50k.tiktoken"), block=100, shared=16)
    joins = [line for line in encoded._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    # A join on a digest of the text would carry the text itself through the shuffle.
    assert joins and not any("md5" in join for join in joins)
    assert encoded.columns == ["id", "token_ids"] and encoded.count() == 2


def test_cuts_of_long_texts_are_small(spark):
    def propose(pieces, shared):
        place = F.col("at") + 2
        # Neighbours agree on the place two characters after the start of the later one.
        return pieces.select("key", "part", "at", "last", F.array(place).alias("head"), F.array(place + 10).alias("tail"))

    def finish(pieces, cuts):
        assert "head" not in cuts.columns and "tail" not in cuts.columns
        return cuts.groupBy("key").agg(F.max("cut_to").alias("end"))

    texts = spark.createDataFrame([("0123456789" * 3,)], "text string")
    assert [r["end"] for r in overlap.encode_long(texts, propose, finish, 10, 4).collect()] == [22]
