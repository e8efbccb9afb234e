"""The operators applied to whole tables: one function of a session and a source folder for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.llm import (
    centroids,
    importance,
    line_quality,
    near_duplicates,
    neighbours,
    packing,
    pages,
    secrets,
    segmentations,
    token_files,
    toxicity,
    vector_duplicates,
)
from ranklens.session import new_run_dir

TOKENIZER, END_ID, SEQUENCE_TOKENS = "word_bpe_49k.json", 1, 4096


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    docs = _table(spark, source_dir, "documents")
    pieces = packing.document_pieces(docs, _tokenizer(), END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers and places of secrets in every document."""
    docs = _table(spark, source_dir, "documents")
    ratios = secrets.log_ratios(secrets.labelled_strings(docs))
    found = secrets.secret_spans(docs, ratios)
    base = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
                        secrets.span_list(F.col("spans")).alias("spans"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold of each."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), path, _tokenizer(), END_ID)
    stored = token_files.read_token_files(spark, path)
    return token_files.id_checksums(stored)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, from labels outside the held-out quarter."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    sample = toxicity.training_sample(docs, labels.where(~held_out))
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(sample))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    table = _table(spark, source_dir, "embeddings")
    return neighbours.nearest_vectors(table, table.where("vec_id % 20 = 0"), 20)


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return vector_duplicates.vector_duplicates(_table(spark, source_dir, "embeddings"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    table = _table(spark, source_dir, "pages")
    return pages.extract_text(table, pages.train_labeller(table))


def sampled_segmentations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two different sampled segmentations of every document, each with the digest of the text it decodes to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    samples = segmentations.sample_segmentations(_table(spark, source_dir, "documents"), model, 2)
    return segmentations.decode_segmentations(samples, model).withColumn("text_sha256", F.sha2("text", 256)).drop("text")


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    return line_quality.judge_documents(_table(spark, source_dir, "documents"))


def clustered_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding among eight."""
    return centroids.cluster_vectors(_table(spark, source_dir, "embeddings"))


def drawn_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by likeness to the benchmark texts, and the scores of all."""
    return importance.draw_documents(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
