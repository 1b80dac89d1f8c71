"""The corpus pipeline and the table reports, on small tables with odd rows made up here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from petrolake.llm import reports

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join("".join(rng.choices("abcdefgh", k=4)) for _ in range(12)).capitalize() + "." for _ in range(5))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good prose, shouted junk, copies, and rows with NULLs, repeated ids and clashing column names."""
    path = str(tmp_path_factory.mktemp("corpus"))
    junk = [prose(900 + i).upper().replace(" ", "!! ") for i in range(40)]
    rows = [(i, prose(i), "a" if i % 3 else "b") for i in range(60)] + [(100 + i, t, "a") for i, t in enumerate(junk)]
    # Copies, a missing id, a missing source, and an id that a good and a bad text share.
    rows += [(200, prose(1), "a"), (None, prose(300), "a"), (None, junk[0], "a"), (201, prose(301), None), (202, prose(302), "b"), (202, junk[1], "b")]
    rows += [(203, None, "a"), (204, "", None), (205, prose(303).replace("\n", " ") * 30, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    clashing = [F.lit(7).alias(c) for c in ("copies", "_size", "row", "size", "at", "_key", "_class", "digest", "round_trip")]
    docs = docs.select("doc_id", "text", F.lit("en").alias("lang"), "source", F.length("text").alias("n_chars"), *clashing)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i < 60), 0) for i in [*range(60), *range(100, 140)]], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_pipeline_keeps_good_documents_once(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
    ids = [r["doc_id"] for r in kept.select("doc_id").collect()]
    assert {*range(60), 201, 202, 205} <= set(ids) and not {*range(100, 140)} & set(ids)
    # The good text without an id stays and the bad one goes; so do the two that share an id.
    assert ids.count(None) == 1 and ids.count(202) == 1


def test_pipeline_encodes_what_it_mixes(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and all(r["round_trip"] and r["copies"] == 7 for r in rows)
    assert {r["doc_id"] for r in rows} <= {*range(60), 200, 201, 202, 203, 204, 205, None}


def test_empty_tables_give_empty_results(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for report in (reports.document_quality, reports.document_shards, reports.mixed_sources, reports.byte_bpe_round_trip):
        assert report(spark, str(tmp_path)).count() == 0


def test_reports_have_one_row_per_document(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for report in (
        reports.document_quality,
        reports.document_shards,
        reports.personal_data_spans,
        reports.mixed_sources,
        reports.byte_bpe_round_trip,
        reports.document_token_counts,
        reports.near_duplicate_documents,
        reports.deduplicated_lines,
    ):
        found = report(spark, folder).select("doc_id")
        assert found.exceptAll(docs.select("doc_id")).isEmpty() and found.count() == docs.count(), report.__name__
