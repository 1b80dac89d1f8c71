"""Each operator applied to the tables of a source folder.

Every function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.llm import (
    byte_bpe,
    contextual_pii,
    curve_shards,
    dart_minhash,
    line_quality,
    line_templates,
    piece_counts,
    source_mix,
    token_alignment,
    token_files,
    tree_search,
    vector_forest,
)
from petrolake.session import scratch_dir

# Documents from this score on count as good.
GOOD_SCORE = 0.7
# The id that closes every document in token files.
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of near-equal row count, cut along a Hilbert curve over language, source and size."""
    docs = _table(spark, sf_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = curve_shards.place_on_curve(docs, "doc_id", "size")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "lang", "source",
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and spans of the fixed patterns, and all spans."""
    found = contextual_pii.find_personal_data(_table(spark, sf_dir, "documents"), "doc_id", "text")
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(contextual_pii.KINDS)
    ]
    every = F.array_sort(F.concat("base", "found"))
    return found.select(
        "doc_id",
        *counts,
        F.sha2(contextual_pii.spans_text(F.col("base")), 256).alias("base_sha256"),
        contextual_pii.spans_text(every).alias("spans"),
        F.size("found").cast("long").alias("n_by_context"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"))
    mixed = source_mix.mix_copies(docs, "doc_id", "source", "size")
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )


def vocabulary(spark: SparkSession, name: str, folder: str | None = None):
    """A tokenizer file as a broadcast value; such files are a few MB at most."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the bytes decoded from them, as digests.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = vocabulary(spark, "byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(_table(spark, sf_dir, "documents").select("doc_id", "text"), "text", ranks)
    digests = byte_bpe.digest_column(F.col("token_ids"), ranks)
    return encoded.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 4096
) -> DataFrame:
    """Tokens of every document under the 32k piece model, and whether they exceed a context of ``limit``.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    model = vocabulary(spark, "piece_bpe_32k.model", tokenizer_dir)
    counted = piece_counts.count_tokens(_table(spark, sf_dir, "documents").select("doc_id", "text"), "text", model)
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five-word shingles, similarity 0.8 or more."""
    return dart_minhash.near_duplicates(_table(spark, sf_dir, "documents"), "doc_id", "text")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document has too."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs, "doc_id", "text")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of equal label with a cosine of 0.98 or more: links and components."""
    return vector_forest.near_vectors(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "label")


def learnt_quality(spark: SparkSession, sf_dir: str) -> line_quality.LineField:
    """The quality model, fitted on the labelled documents that are not held out."""
    labels = _table(spark, sf_dir, "labels").select("doc_id", "quality").filter(~_held_out())
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_quality.fit_on(docs, labels, "doc_id", "text", "quality")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from fitting."""
    docs = _table(spark, sf_dir, "documents")
    scored = line_quality.score_documents(docs, "doc_id", "text", learnt_quality(spark, sf_dir))
    return scored.select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return tree_search.rank_documents(
        _table(spark, sf_dir, "documents"), "doc_id", "text", _table(spark, sf_dir, "benchmark"), "item_id", "text"
    )


def aligned_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    return token_alignment.align_tokens(
        _table(spark, sf_dir, "documents").select("doc_id", "text"),
        "text",
        vocabulary(spark, "byte_bpe_50k.json", tokenizer_dir),
        vocabulary(spark, "piece_bpe_32k.model", tokenizer_dir),
    )


def stored_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to compact files; report what the files hold.

    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer = vocabulary(spark, "word_bpe_49k.json", tokenizer_dir)
    folder = scratch_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, sf_dir, "documents"), "doc_id", "text", tokenizer, END_OF_DOCUMENT, folder)
    return token_files.read_tokens(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", token_files.ids_crc32(F.col("token_ids")).alias("ids_crc32")
    )
