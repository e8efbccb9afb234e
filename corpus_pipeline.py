"""From raw documents to packed training sequences.

Toxic documents go, one document of each class of near-duplicates stays,
secrets are blotted out, and what is left is packed into sequences. Each
stage takes the stored result of the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.llm import near_duplicates, packing, queries, secrets, toxicity
from ranklens.llm.columns import free_name
from ranklens.session import new_run_dir

LEAST_TOXIC_SCORE = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below LEAST_TOXIC_SCORE; the lexicon comes from the labelled ones."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    lexicon = toxicity.learn_lexicon(toxicity.training_sample(docs, labels))
    return toxicity.below_score(docs, lexicon, LEAST_TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class; documents without an id stay.

    Documents are told apart by id and text: two texts under one id are two
    documents, and a repeated one stays once."""
    row = free_name(docs, "_row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    named = keyed.where("doc_id is not null")
    classes = near_duplicates.near_duplicate_classes(named, id_col=row).select(F.col("doc_id").alias(row), "class_id").distinct()
    first = (classes.join(named.select(row, "doc_id").distinct(), row)
             .groupBy("class_id").agg(F.min(F.struct("doc_id", row)).alias("first")))
    staying = first.select(f"first.{row}").union(keyed.where("doc_id is null").select(row))
    return keyed.join(staying, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def blot_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    return secrets.without_secrets(docs, secrets.log_ratios(secrets.labelled_strings(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    pieces = packing.document_pieces(docs, tokenizer, queries.END_ID, queries.SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, queries.SEQUENCE_TOKENS)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("secrets", blot_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each result is stored in the shared folder and read again."""
    docs, root = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet"), new_run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
