"""Packing documents into training sequences of a fixed length.

Only lengths matter, so groups of some thousand pieces are packed side by
side: best fit first, then a local search between the sequences that still
have room. The search moves a piece, or exchanges one piece for one or two
smaller ones, whenever the fuller sequence gains, which raises the sum of
squared fills until sequences run empty. What stays loose in each group is
packed again across groups.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.sources.scratch import Scratch
from ranklens.llm.tokens import slices, word_encoder

#: Pieces that are packed together.
GROUP_PIECES = 8192
#: An exchange must move at least this share of a sequence, which bounds the number of exchanges.
LEAST_GAIN = 1 / 64


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for every length, longest first, each into the fullest bin with room."""
    bins, room, n = np.zeros(len(lengths), np.int64), [], 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, b = room.pop(at)
        else:
            free, b, n = capacity, n, n + 1
        bins[i] = b
        if free > size:
            insort(room, (free - size, b))
    return bins


def improve(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search between underfull bins, from the emptiest on; ends when no exchange gains."""
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    least = -(-int(lengths.sum()) // capacity)
    stuck = np.zeros(len(fill), bool)
    while np.count_nonzero(fill) > least:
        loose = np.flatnonzero((fill > 0) & (fill < capacity) & ~stuck)
        if not len(loose):
            break
        source = int(loose[np.argmin(fill[loose])])
        others = np.flatnonzero((fill[bins] < capacity) & (bins != source) & (fill[bins] >= fill[source]))
        own = np.flatnonzero(bins == source)
        stuck[source] = True
        for i in own[np.argsort(-lengths[own], kind="stable")]:
            change = _exchange(lengths, bins, fill, capacity, int(i), others)
            if change is not None:
                target, back = change
                moved = int(lengths[i] - lengths[back].sum())
                bins[i], bins[back] = target, source
                fill[source] -= moved
                fill[target] += moved
                stuck[[source, target]] = False
                break
    return np.unique(bins, return_inverse=True)[1]


def _exchange(lengths, bins, fill, capacity, i, others):
    """The bin that takes piece i and what it gives back (nothing, one or two pieces), filling it best."""
    size = int(lengths[i])
    if not len(others):
        return None
    room = capacity - fill[bins[others]]
    fits = room >= size
    if fits.any():
        return int(bins[others[fits][np.argmin(room[fits])]]), np.zeros(0, np.int64)
    gain = size - lengths[others]
    fits = (gain >= capacity * LEAST_GAIN) & (gain <= room)
    if fits.any():
        best = others[fits][np.argmin((room - gain)[fits])]
        return int(bins[best]), np.array([best])
    # Two for one: pairs of neighbours by length within each bin.
    order = others[np.lexsort((lengths[others], bins[others]))]
    for step in (1, 2, 3):
        a, b = order[:-step], order[step:]
        gain = size - lengths[a] - lengths[b]
        fits = (bins[a] == bins[b]) & (gain >= capacity * LEAST_GAIN) & (gain <= capacity - fill[bins[a]])
        if fits.any():
            k = np.flatnonzero(fits)[np.argmax(gain[fits])]
            return int(bins[a[k]]), np.array([a[k], b[k]])
    return None


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and whether its bin is the emptiest."""
    bins = improve(lengths, best_fit(lengths, capacity), capacity)
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    fill = np.bincount(bins, lengths).astype(np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    offsets[order] = ends - lengths[order] - (np.cumsum(fill) - fill)[bins[order]]
    return bins, offsets, bins == (np.argmin(fill) if len(fill) else 0)


def document_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Tokenised documents, cut only where they are longer than ``capacity``.

    ``doc_id, piece, start, length, ids_crc32``; null and empty texts are one
    piece that holds only the end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                flat, counts = encoder.encode(texts)
                stops, rows = np.cumsum(counts), []
                for i, (n, stop) in enumerate(zip(counts, stops)):
                    ids = np.append(flat[stop - n:stop], end_id).astype("<u4")
                    for piece, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((i, piece, start, len(part), zlib.crc32(part.tobytes())))
                at, *values = map(np.array, zip(*rows))
                doc_id = batch.column(0).slice(first, len(texts)).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [doc_id, pa.array(values[0], pa.int32()), *(pa.array(v, pa.int64()) for v in values[1:])],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_pieces(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Every piece gets a place; the places of a sequence are gapless from 0. All
    columns of ``pieces`` stay, but for earlier ones of the two names. An empty
    table gives an empty result."""
    spark = pieces.sparkSession
    scratch = Scratch(spark, "packing")
    pieces = scratch.keep(pieces.drop("sequence_id", "offset", "_group", "_loose"), "pieces")
    names = pieces.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def grouped(rows: DataFrame, first: int) -> tuple[DataFrame, int]:
        groups = -(-rows.count() // group_pieces)
        salt = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(max(groups, 1))).cast("long")

        def pack(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values([c for c in ("length", "doc_id", "piece") if c in group], ascending=False)
            bins, offsets, loose = place(group["length"].to_numpy(), capacity)
            number = (first + group.pop("_group").to_numpy()) * 4 * group_pieces + bins
            return group.assign(sequence_id=number, offset=offsets, _loose=loose)

        packed = rows.withColumn("_group", salt).groupBy("_group").applyInPandas(
            pack, f"{schema}, sequence_id long, offset long, _loose boolean")
        return scratch.keep(packed, "packed"), groups

    packed, groups = grouped(pieces, 0)
    if groups > 1:
        again, _ = grouped(packed.where("_loose").select(*names), groups)
        packed = packed.where("not _loose").union(again)
    return packed.drop("_loose")
