"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of 64 random projections and sorts all
vectors by these bits, so that close vectors mostly stand side by side. The
number of passes grows with the table, so that a pair just at the threshold
meets with the same chance at every size. Every vector is compared with all
its neighbours in the order, also across the borders of partitions. Links of
all passes together form components, inside which every vector's links are
then counted exactly, block against block.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.llm.graph import connected_components
from ranklens.sources.scratch import Scratch
from ranklens.llm.vectors import all_vectors, directions, stack

COSINE = 0.9
#: Vectors before it in each order that a vector is compared with at least.
NEIGHBOURS = 128
#: Chance that a pair just at the threshold meets in some pass, if vectors are spread evenly; passes made in any case.
RECALL, LEAST_PASSES = 0.99, 20
BLOCK_VECTORS = 1024
KEYED = "size int, pass int, key long, row long, scale double, error double, codes binary"
FOUND = "a long, b long, sure boolean, part int, place long, row long, scale double, error double, codes binary"


def _bits(signs: np.ndarray) -> np.ndarray:
    """Rows of 64 truth values as signed 64-bit numbers."""
    return np.packbits(signs, axis=1).view(">u8").astype(np.uint64).view(np.int64).reshape(-1)


def passes_needed(vectors: int, cosine: float) -> int:
    """Passes after which a pair at ``cosine`` has met with a chance of RECALL.

    Two vectors are neighbours when they agree in so many leading bits that
    only NEIGHBOURS of all vectors share them."""
    agree = 1 - math.acos(cosine) / math.pi
    meet = agree ** max(0.0, math.log2(max(vectors, 1) / NEIGHBOURS))
    return LEAST_PASSES if meet == 1 else max(LEAST_PASSES, math.ceil(math.log(1 - RECALL) / math.log(1 - meet)))


def sorted_keys(batches: Iterator[pa.RecordBatch], passes: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and pass: its key in that pass, and its direction in steps of ``scale``.

    ``error`` is the length of what rounding to steps has changed."""
    for batch in batches:
        frame = batch.to_pandas()
        for size, group in frame.groupby(frame["vector"].map(len)):
            vectors = stack(group["vector"])
            vectors /= np.abs(vectors).max(axis=1)[:, None]
            vectors /= np.linalg.norm(vectors, axis=1)[:, None]
            scale = np.abs(vectors).max(axis=1) / 127
            steps = np.rint(vectors / scale[:, None]).astype(np.int8)
            error = np.linalg.norm(vectors - steps * scale[:, None], axis=1)
            codes = pa.array([x.tobytes() for x in steps], pa.binary())
            same = [pa.array(group["row"].to_numpy()), pa.array(scale), pa.array(error), codes]
            for number in range(passes):
                key = _bits(vectors @ directions(size, 64, number) > 0)
                place = [pa.array(np.full(len(key), x, np.int32)) for x in (size, number)]
                yield pa.RecordBatch.from_arrays([*place, pa.array(key), *same], KEYED.replace(",", "").split()[::2])


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of the component of each of ``n`` nodes."""
    root = np.arange(n)
    while (root[a] != root[b]).any():
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root != root[root]).any():
            root = root[root]
    return root


def _close_pairs(frame: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links among neighbouring rows of equally long vectors.

    Rows that certainly link are joined to the first of their group. Pairs
    that rounding leaves open follow with ``sure`` false, unless they are in
    one group already."""
    row, error = frame["row"].to_numpy(), frame["error"].to_numpy()
    steps = np.frombuffer(b"".join(frame["codes"]), np.int8).reshape(len(frame), -1)
    vectors = (steps * frame["scale"].to_numpy()[:, None]).astype(np.float32)
    found = []
    for at in range(0, len(frame), NEIGHBOURS):
        first, end = max(0, at - NEIGHBOURS), at + NEIGHBOURS
        near = vectors[first:end] @ vectors[at:end].T
        a, b = np.nonzero(near >= least - 3 * error.max() - 1e-5)
        near, a, b = near[a, b], a + first, b + at
        off = error[a] + error[b] + error[a] * error[b] + 1e-5
        keep = (a < b) & (near >= least - off)
        found.append((a[keep], b[keep], (near >= least + off)[keep]))
    a, b, sure = (np.concatenate(x) for x in zip(*found))
    group = _groups(len(frame), a[sure], b[sure])
    joined, open_ = np.flatnonzero(group != np.arange(len(frame))), group[a] != group[b]
    return pd.DataFrame({"a": np.concatenate([row[group[joined]], row[a[open_]]]), "b": np.concatenate([row[joined], row[b[open_]]]),
                         "sure": np.arange(len(joined) + open_.sum()) < len(joined)})


def neighbour_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links (a, b, sure) between neighbours of a sorted partition, and the partition's first and last NEIGHBOURS rows."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sure", pa.bool_()), ("part", pa.int32()), ("place", pa.int64()),
                        ("row", pa.int64()), ("scale", pa.float64()), ("error", pa.float64()), ("codes", pa.binary())])
    part, seen, tail = TaskContext.get().partitionId(), 0, None

    def out(frame: pd.DataFrame) -> pa.RecordBatch:
        columns = [pa.array(frame[f.name], f.type) if f.name in frame else pa.nulls(len(frame), f.type) for f in schema]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for batch in batches:
        frame = batch.select(["row", "scale", "error", "codes"]).to_pandas().assign(part=part)
        frame["place"] = np.arange(seen, seen + len(frame))
        seen += len(frame)
        yield out(frame[frame["place"] < NEIGHBOURS])
        frame = frame if tail is None else pd.concat([tail, frame])
        for _, rows in frame.groupby(frame["codes"].map(len)):
            yield out(_close_pairs(rows, least))
        tail = frame.tail(NEIGHBOURS)
    if tail is not None:
        yield out(tail[tail["place"] >= NEIGHBOURS])


def links_in_order(ordered: DataFrame, scratch: Scratch, least: float) -> DataFrame:
    """``a, b, sure`` for neighbours in the order of a range-partitioned, sorted table.

    Rows near a border between partitions are numbered through and compared
    once more, those of each border in a task of their own."""
    search = lambda batches: neighbour_pairs(batches, least)
    found = scratch.keep(ordered.mapInArrow(search, FOUND), "neighbours")
    ends = found.where("place is not null")
    sizes = sorted((r["part"], r["size"]) for r in ends.groupBy("part").agg((F.max("place") + 1).alias("size")).collect())
    starts = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    numbered = ordered.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part int, start long")
    ends = ends.join(numbered, "part").withColumn("place", F.col("place") + F.col("start")).drop("start")
    strip = lambda place: F.floor(place / NEIGHBOURS)
    near = numbered.where("start > 0").select(
        F.col("start").alias("border"), F.explode(F.sequence(strip(F.col("start") - NEIGHBOURS), strip(F.col("start") + NEIGHBOURS))).alias("strip"))
    across = ends.withColumn("strip", strip(F.col("place"))).join(near, "strip").where(F.abs(F.col("place") - F.col("border")) <= NEIGHBOURS)
    across = across.repartition("border").sortWithinPartitions("border", "place").mapInArrow(search, FOUND)
    return found.union(across).where("a <> b").select("a", "b", "sure")


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a / np.linalg.norm(a, axis=1)[:, None]) @ (b / np.linalg.norm(b, axis=1)[:, None]).T


def _verified(pairs: DataFrame, rows: DataFrame, least: float) -> DataFrame:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)
    side = lambda name: rows.select(F.col("row").alias(name), F.col("vector").alias(f"v{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    cosine = dot("va", "vb") / F.sqrt(dot("va", "va") * dot("vb", "vb"))
    return both.where((F.size("va") == F.size("vb")) & (cosine >= least)).select("a", "b")


def _link_counts(rows: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """``row, links`` of every row in a component. Small components share a task, large ones are split into blocks."""
    members = rows.join(roots, rows["row"] == roots["node"]).select("root", "row", "copies", "vector")
    sizes = roots.groupBy("root").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK_VECTORS).cast("int")
    members = members.join(sizes, "root").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    members = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    shared = -(-roots.count() // BLOCK_VECTORS) or 1
    task = F.when(F.col("blocks") > 1, F.col("root")).otherwise(-1 - F.pmod(F.xxhash64("root"), F.lit(shared)))
    keyed = members.select(task.alias("task"), F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                           "own", "root", "row", "copies", "vector")

    def count(group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in group.groupby("root"):
            first = part[part["own"] == part["i"]]
            second = part[part["own"] == part["j"]]
            linked = _cosines(stack(first["vector"]), stack(second["vector"])) >= least if len(first) and len(second) else np.zeros((len(first), len(second)))
            linked = linked & (first["row"].to_numpy()[:, None] != second["row"].to_numpy())
            found.append(pd.DataFrame({"row": first["row"], "links": linked @ second["copies"].to_numpy()}))
            if part["i"].iloc[0] != part["j"].iloc[0]:
                found.append(pd.DataFrame({"row": second["row"], "links": first["copies"].to_numpy() @ linked}))
        return pd.concat(found).astype("int64")

    return keyed.groupBy("task", "i", "j").applyInPandas(count, "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))


def vector_duplicates(table: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row with an id.

    ``n_links`` counts the other vectors of the component at or above the
    cosine, copies included; ``component_id`` is the component's smallest id.
    Unusable vectors have no links. Vectors of different lengths never link.
    Different vectors under one id are vectors of their own, a row each. An
    empty table gives an empty result."""
    scratch = Scratch(table.sparkSession, "vector-duplicates")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [v and hashlib.blake2b(np.array(v, "<f8").tobytes(), digest_size=16).digest() for v in batch.column(1).to_pylist()]
            yield batch.append_column("content", pa.array(found, pa.binary()))

    stored = all_vectors(table, id_col, vector_col).mapInArrow(digest, "vec_id long, vector array<double>, content binary")
    stored = scratch.keep(stored, "vectors")
    # One row stands for all copies of a vector.
    copies = stored.where("content is not null").groupBy("content").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    copies = scratch.keep(copies.select(F.monotonically_increasing_id().alias("row"), "*"), "copies")
    rows = stored.join(copies, ["vec_id", "content"]).select("row", "copies", "vector").dropDuplicates(["row"])
    rows = scratch.keep(rows, "rows")
    passes = passes_needed(rows.count(), cosine)
    keys = rows.select("row", "vector").mapInArrow(lambda batches: sorted_keys(batches, passes), KEYED)
    ordered = keys.repartitionByRange("size", "pass", "key").sortWithinPartitions("size", "pass", "key", "row")
    pairs = scratch.keep(links_in_order(ordered, scratch, cosine).distinct(), "pairs")
    links = pairs.where("sure").select("a", "b").union(_verified(pairs.where("not sure").select("a", "b"), rows, cosine))
    roots = connected_components(links, scratch)
    counts = _link_counts(rows, roots, cosine)
    linked = roots.join(counts, roots["node"] == counts["row"]).select("row", "root", "links")
    members = scratch.keep(copies.withColumnRenamed("vec_id", "first").join(linked, "row", "left"), "members")
    component = members.where("root is not null").groupBy("root").agg(F.min("first").alias("component"))
    members = members.join(component, "root", "left").select("content", "copies", "links", F.coalesce("component", "first").alias("component"))
    component = F.coalesce("component", "vec_id")
    return stored.select("vec_id", "content").join(members, "content", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
