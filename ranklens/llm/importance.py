"""Drawing documents that resemble a target: importance resampling.

Words fall into hash buckets. A bucket's gain compares how often it occurs in
the target texts and in all documents, and a document's weight sums the gains
of its words. With Gumbel noise added, the highest scores are a sample without
replacement in proportion to the weights.

Exact ranks come from parallel sorting by regular sampling. Each partition is
sorted on its own and yields evenly spaced rows; these give the limits that
cut all rows into segments. Rows of a segment meet in one task, and its ranks
continue from the sizes of the segments before.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ranklens.llm.byte_words import pieces, text_bytes
from ranklens.sources.scratch import Scratch
from ranklens.llm.tokens import slices

BUCKETS, LEAST_WORDS = 10_000, 20
#: A segment aims at this many rows; there are at most MOST_SEGMENTS, larger ones if need be.
SEGMENT_ROWS, MOST_SEGMENTS = 1_000_000, 500

_BYTES = np.arange(256, dtype=np.uint8)
#: A to Z in lower case; all other bytes as they are.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)
WORD_BYTE = (_BYTES >= 0x30) & (_BYTES <= 0x39) | (_BYTES >= 0x61) & (_BYTES <= 0x7A) | (_BYTES >= 0x80)


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every run of 1 to ``longest`` words, and the number of words of each text."""
    data, bounds = text_bytes(texts)
    words = pieces(LOWER[data], bounds, WORD_BYTE)
    text, bucket, runs = [], [], words.distinct.take(pa.array(words.code)) if longest > 1 else None
    for size in range(1, longest + 1):
        distinct, code, owner = words.distinct, words.code, words.text
        if size > 1:
            whole = owner[size - 1 :] == owner[: max(len(owner) - size + 1, 0)]
            at = np.flatnonzero(whole)
            coded = pc.binary_join_element_wise(*(runs.take(pa.array(at + k)) for k in range(size)), pa.scalar(" ", pa.large_string())).dictionary_encode()
            distinct, code, owner = coded.dictionary, coded.indices.to_numpy(), owner[at]
        sums = np.fromiter((zlib.crc32(w) % buckets for w in distinct.cast(pa.large_binary()).to_pylist()), np.int64, len(distinct))
        text.append(owner)
        bucket.append(sums[code])
    return np.concatenate(text), np.concatenate(bucket), np.bincount(words.text, minlength=len(texts))


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, some in slices(batch.column(0)):
                counts += np.bincount(feature_buckets(some, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log ratio of each bucket's share in the target to that in the source, rounded down."""
    s_all, t_all, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row."""
    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                n = len(texts)
                text, bucket, words = feature_buckets(texts, longest, len(gains))
                weight = np.zeros(n, np.int64)
                np.add.at(weight, text, gains[bucket])
                figures = (words, np.bincount(text, minlength=n), weight)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, n), *(pa.array(f.astype(np.int64)) for f in figures)],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    return columns.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def regular_samples(rows: DataFrame, per_run: int) -> pd.DataFrame:
    """Evenly spaced rows (``score, doc_id``) of every sorted partition, each with the number of rows it stands for."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Twice as many as asked for are held; then every other one goes.
        held, step, seen = pd.DataFrame({"score": np.zeros(0, np.int64), "doc_id": np.zeros(0, np.int64)}), 1, 0
        for batch in batches:
            held = pd.concat([held, batch.iloc[-seen % step :: step]])
            seen += len(batch)
            while len(held) > 2 * per_run:
                held, step = held.iloc[::2], step * 2
        yield held.assign(rows=step)

    ordered = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), "doc_id")
    return ordered.mapInPandas(run, "score long, doc_id long, rows long").toPandas()


def segment_limits(samples: pd.DataFrame, segments: int) -> list[tuple[int, int]]:
    """The first row of every segment but the first, so that segments hold about equally many rows."""
    ordered = samples.sort_values(["score", "doc_id"], ascending=[False, True])
    before = ordered["rows"].cumsum() - ordered["rows"]
    share = before * segments // max(int(ordered["rows"].sum()), 1)
    limits = ordered[share.diff() > 0][["score", "doc_id"]].drop_duplicates()
    return list(limits.itertuples(index=False, name=None))


def ranked(rows: DataFrame, drawn: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Adds ``rank``: 1, 2, 3 ... by falling score and rising doc_id up to ``drawn``, null beyond.

    ``rows`` must be stored, as it is read several times."""
    total = rows.count()
    segments = min(max(-(-total // segment_rows), 1), MOST_SEGMENTS)
    limits = segment_limits(regular_samples(rows, 4 * segments), segments)
    segment = F.lit(0)
    if limits:
        # Highest scores first: a row lies behind each limit that is not after it.
        keys = F.array(*(F.struct(F.lit(-score).alias("low"), F.lit(doc).alias("doc_id")) for score, doc in limits))
        segment = F.size(F.filter(keys, lambda key: key <= F.struct((-F.col("score")).alias("low"), F.col("doc_id"))))
    placed = rows.withColumn("_segment", segment)
    sizes = dict(placed.groupBy("_segment").count().collect())
    starts = {k: sum(n for other, n in sizes.items() if other < k) for k in sizes}
    # Segments that start behind the last drawn place need no ranks.
    needed = [k for k in sizes if starts[k] < drawn]
    if not needed:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    before = F.create_map(*(F.lit(x) for k in needed for x in (k, starts[k])))
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(F.desc("score"), "doc_id")) + before[F.col("_segment")]
    first = placed.where(F.col("_segment") <= max(needed)).withColumn("rank", place.cast("long"))
    first = first.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = placed.where(F.col("_segment") > max(needed)).withColumn("rank", F.lit(None).cast("long"))
    return first.unionByName(rest).drop("_segment")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, longest: int = 1, buckets: int = BUCKETS,
                   least_words: int = LEAST_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row with an id; drawn ones have a rank.

    ``percent`` of the documents with at least ``least_words`` words are drawn,
    rounded down. Words are runs of letters and digits, A to Z in lower case;
    features are all runs of 1 to ``longest`` words.

    A null or empty text has no features and weight 0. Rows that repeat an id
    are documents each and get neighbouring ranks if their texts agree. Rows
    without an id are left out of the result, but their words count."""
    source = bucket_counts(docs, text_col, longest, buckets)
    gains = bucket_gains(source, bucket_counts(target, text_col, longest, buckets))
    chance = F.conv(F.substring(F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / 4294967296.0)))
    scored = weighted(docs.where(F.col(id_col).isNotNull()), gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise)
    scored = Scratch(docs.sparkSession, "importance").keep(scored, "scores")
    long_enough = scored.where(F.col("n_words") >= least_words)
    drawn = long_enough.count() * percent // 100
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(long_enough, drawn).unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
