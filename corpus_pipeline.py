"""From raw documents to token ids for training.

Each stage takes (spark, docs, sf_dir) and returns the documents it keeps, with
all their columns; the last returns token ids in place of the text. Between
stages the documents are written to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrolake.llm import byte_bpe, dart_minhash, line_quality, line_templates, reports, source_mix
from petrolake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model does not reject; each row is judged by its own text."""
    # Equal texts have equal scores, so a text's digest tells which rows to reject.
    digest = F.md5(F.coalesce(docs["text"], F.lit("")))
    texts = docs.select(digest.alias("digest"), "text")
    scores = line_quality.score_documents(texts, "digest", "text", reports.learnt_quality(spark, sf_dir))
    rejected = materialize(scores.filter(F.col("score") < reports.GOOD_SCORE).select("digest").distinct(), "rejected")
    return docs.join(rejected, digest == rejected["digest"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that an earlier document has too.

    Rows without an id stay as they are; a text may end up empty.
    """
    others = F.struct(*[c for c in docs.columns if c not in ("text", "n_chars")])
    slim = docs.select("doc_id", "text", others.alias("row"))
    shorter = line_templates.drop_recurring_lines(slim, "doc_id", "text")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return shorter.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates; rows without an id stay, rows that share one stay or go together."""
    classes = dart_minhash.near_duplicates(docs, "doc_id", "text")
    copies = materialize(classes.filter(~F.col("kept")).select("doc_id"), "near-copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to the target weights of their sources; rows without a source are one source."""
    sized = docs.select("doc_id", "source", source_mix.word_count(F.col("text")).alias("size"), F.struct("*").alias("row"))
    mixed = source_mix.mix_copies(sized, "doc_id", "source", "size").select("row", "copies")
    return source_mix.emit_copies(mixed).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, checked to decode to the bytes of its text.

    NULL texts count as empty. Columns named token_ids or round_trip are replaced.
    """
    ranks = reports.vocabulary(spark, "byte_bpe_50k.tiktoken")
    others = F.struct(*[c for c in docs.columns if c not in ("text", "token_ids", "round_trip")])
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    encoded = byte_bpe.encode_texts(docs.select("text", others.alias("row"), digest.alias("digest")), "text", ranks)
    same = byte_bpe.digest_column(F.col("token_ids"), ranks)["decoded_sha256"] == F.col("digest")
    return encoded.select("row.*", "token_ids", same.alias("round_trip"))


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
