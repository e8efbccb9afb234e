"""Token ids of a corpus in compact files.

Ids are renumbered by how often the corpus uses them, so that the commonest
256 take one byte. A document's ranks are stored as two byte strings: data
bytes, 1 to 4 for each rank, and control bytes, which hold four 2-bit lengths
each. The files are Parquet with one row per document, in ascending document
order, beside a table that turns ranks back into ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ranklens.sources.scratch import Scratch
from ranklens.llm.tokens import slices, word_encoder

#: Bytes of each of the four values under a control byte.
CODE_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    code = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    quads = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    quads[: len(ranks)] = code
    control = quads.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    raw = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control.astype(np.uint8).tobytes(), raw[np.arange(4) <= code[:, None]].tobytes()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The numbers that ``pack_ranks`` stored."""
    lengths = CODE_LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return raw.view("<u4").reshape(-1)


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, ids``: whole texts as little-endian unsigned 32-bit ids with ``end_id`` last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                flat, counts = encoder.encode(texts)
                stops = np.cumsum(counts)
                rows = [np.append(flat[stop - n:stop], end_id).astype("<u4").tobytes() for n, stop in zip(counts, stops)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(counts + 1, pa.int64()), pa.array(rows, pa.binary())],
                    ["doc_id", "n_tokens", "ids"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, n_tokens long, ids binary")


def id_frequencies(encoded: DataFrame) -> DataFrame:
    """``id, n`` for every id in use."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_py(), "<u4"))
                if len(found) > len(total):
                    total, found = found, total
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    return encoded.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encodes ``docs`` and writes the files below ``path``, which must not exist.

    Null and empty texts hold only the end id. Null ids come first; documents
    of one id stand next to each other, ordered by content. Other columns are
    not stored. The ranks fill at most one row for each entry of the
    tokenizer's vocabulary, which is what the tasks receive."""
    spark = docs.sparkSession
    encoded = Scratch(spark, "token-ids").keep(encode_documents(docs, tokenizer, end_id, id_col, text_col), "ids")
    ids = [r["id"] for r in id_frequencies(encoded).orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame(list(enumerate(ids)), "rank long, id long").coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(max(ids, default=0) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [pack_ranks(rank_of[np.frombuffer(x.as_py(), "<u4")]) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))],
                ["doc_id", "n_tokens", "control", "data"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the ids before each document within its file."""
        before = 0
        for batch in batches:
            stops = before + np.cumsum(batch.column(2).to_numpy())
            yield batch.append_column("start_in_shard", pa.array(stops - batch.column(2).to_numpy(), pa.int64()))
            before = int(stops[-1]) if len(stops) else before

    packed = encoded.mapInArrow(pack, "doc_id long, n_tokens long, control binary, data binary")
    ordered = packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n_tokens", "data", "control")
    (ordered.select(F.spark_partition_id().alias("shard"), "*")
     .mapInArrow(number, "shard int, doc_id long, n_tokens long, control binary, data binary, start_in_shard long")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` from the files; start counts the ids of all documents before it."""
    stored = spark.read.parquet(f"{path}/documents")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    id_of = np.array([r["id"] for r in ranks], "<u4")
    # One row for each file that was written.
    totals = sorted((r["shard"], r["n"]) for r in stored.groupBy("shard").agg(F.sum("n_tokens").alias("n")).collect())
    before, first = {}, 0
    for shard, n in totals:
        before[shard], first = first, first + n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard, doc_id, n, control, data, start = batch.columns
            starts = start.to_numpy() + np.array([before[s] for s in shard.to_pylist()], np.int64)
            rows = [id_of[unpack_ranks(c.as_py(), d.as_py(), k)].tobytes() for c, d, k in zip(control, data, n.to_pylist())]
            yield pa.RecordBatch.from_arrays([doc_id, pa.array(starts, pa.int64()), n, pa.array(rows, pa.binary())],
                                             ["doc_id", "start", "n_tokens", "ids"])

    columns = stored.select("shard", "doc_id", "n_tokens", "control", "data", "start_in_shard")
    return columns.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def id_checksums(ids: DataFrame) -> DataFrame:
    """Replaces the column ``ids`` by ``ids_crc32``."""
    return ids.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
