"""Near-duplicate texts by weighted MinHash, banding and exact verification.

A text is the multiset of its runs of five words. Every distinct run drives
Poisson processes over the weight axis, one for each of the intervals [0, 1),
[1, 2), [2, 4), [4, 8) and so on; a point counts if its position lies below
the run's number of occurrences. Each point falls into one of the signature's
slots, which keeps the earliest. Two texts then agree in a slot with
probability equal to their weighted Jaccard similarity.

Texts with equal multisets form one row first. Rows that agree in a band of
slots form a group. Its centre, the row whose signature is closest to what
most rows have in each slot, is compared with the others, never all with all.
Rows further from it can only resemble each other by runs that most of the
group lacks, so they form inner groups by the slots in which they agree with
each other but not with most, each with a centre of its own. Only pairs whose multisets really overlap enough
are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.llm.graph import connected_components
from ranklens.sources.scratch import Scratch
from ranklens.llm.tokens import slices

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair of similarity 0.8 shares a band with probability 1 - (1 - 0.8^6)^20 = 0.998.
BANDS, BAND_SLOTS = 20, 6
SLOTS = BANDS * BAND_SLOTS
#: Pairs that agree in fewer slots are not compared: at 0.8, fewer than 84 of 120 agree with a chance of 0.003.
LEAST_AGREEMENT = 0.7
#: Rows that agree with a centre in so many slots are left to it.
NEAR_CENTRE = 0.9
#: Larger groups are dealt out by chance; their parts' centres and further rows meet again in the next step.
GROUP_ROWS = 5_000
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»“”„‘’…·|"


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word runs of every text: text number, hash and number of occurrences.

    Words are lower-case and without outer punctuation. A text of fewer words
    than ``size`` is one run; a text without words has none."""
    lists = pc.split_pattern(pc.replace_substring(pc.utf8_lower(texts.fill_null("")), "\n", " "), " ")
    coded = lists.flatten().dictionary_encode()
    words = pc.utf8_trim(pc.utf8_trim_whitespace(coded.dictionary), PUNCTUATION).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(words.astype(object), categorize=False).astype(np.uint64)
    at = coded.indices.to_numpy()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = (words != "")[at]
    at, text = at[real], text[real]
    words_of = np.bincount(text, minlength=len(texts))
    word, run = hashes[at], np.zeros(len(at), np.uint64)
    stops = np.cumsum(words_of)[text]
    place = np.arange(len(at))
    for k in range(size):
        inside = place + k < stops
        moved = np.zeros(len(at), np.uint64)
        moved[: len(at) - k] = word[k:]
        run = run * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, moved, np.uint64(0)) + np.uint64(k)
    whole = (place + size <= stops) | (place == stops - words_of[text])
    run, text = mix(run[whole]), text[whole]
    order = np.lexsort((run, text))
    run, text = run[order], text[order]
    first = np.flatnonzero(np.concatenate([[True], (run[1:] != run[:-1]) | (text[1:] != text[:-1])])) if len(run) else np.zeros(0, int)
    return text[first], run[first], np.diff(np.append(first, len(run)))


def signatures(text: np.ndarray, run: np.ndarray, weight: np.ndarray, n: int, slots: int = SLOTS) -> np.ndarray:
    """The earliest point in every slot for texts 0 to n - 1; infinite for texts without runs."""
    least = np.full((n, slots), np.inf)
    total = np.bincount(text, weight, minlength=n)
    # By this time a slot is still empty with probability exp(-5) / slots.
    horizon = slots * (math.log(slots) + 5) / np.maximum(total, 1)
    todo = np.ones(n, bool)
    while True:
        _points(least, text[todo[text]], run[todo[text]], weight[todo[text]], horizon)
        todo = np.isinf(least).any(axis=1) & (total > 0)
        if not todo.any():
            return least
        horizon[todo] *= 2


def _points(least, text, run, weight, horizon) -> None:
    """Adds the points before each text's horizon."""
    n, slots = least.shape
    flat, level = least.reshape(-1), 0
    while len(run):
        low, rate = (0, 1) if level == 0 else (1 << level - 1, 1 << level - 1)
        seed = mix(run + np.uint64(level * 0x632BE59BD9B4E019 % 2**64))
        owner, above, time, end = text, weight - low, np.zeros(len(run)), horizon[text]
        while len(seed):
            seed = mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
            going = time <= end
            if not going.all():
                seed, owner, above, time, end = seed[going], owner[going], above[going], time[going], end[going]
            other = mix(seed ^ np.uint64(0xD1B54A32D192ED03))
            slot = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            at = owner * slots + slot
            if level:
                counts = (other >> np.uint64(32)) * (rate * 2.0**-32) < above
                np.minimum.at(flat, at[counts], time[counts])
            else:
                np.minimum.at(flat, at, time)
        level += 1
        more = weight > (1 << level - 1)
        text, run, weight = text[more], run[more], weight[more]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, content, bands, signature``: a 128-bit digest of the multiset of runs, null without words, a hash for each
    band, and 16 bits for each slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                text, runs, weight = shingles(texts)
                n = len(texts)
                least = signatures(text, runs, weight, n)
                slots = mix(least.view(np.uint64))
                marks = [row.tobytes() for row in slots.astype(np.uint16)]
                bands = slots.reshape(n * BANDS, BAND_SLOTS)
                keys = np.arange(n * BANDS, dtype=np.uint64) % np.uint64(BANDS)
                for k in range(BAND_SLOTS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, k])
                sums = np.zeros((n, 2), np.uint64)
                for k in (0, 1):
                    np.add.at(sums[:, k], text, mix(runs + np.uint64(k + 1)) * weight.astype(np.uint64))
                wordless = np.bincount(text, minlength=n) == 0
                content = pa.array([None if none else row.tobytes() for none, row in zip(wordless, sums)], pa.binary())
                offsets = pa.array(np.arange(0, n * BANDS + 1, BANDS), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, n), content, pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
                     pa.array(marks, pa.binary())],
                    ["doc_id", "content", "bands", "signature"])

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, content binary, bands array<long>, signature binary")


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts."""
    n = len(left)
    both = [shingles(side) for side in (left, right)]
    pair = np.concatenate([b[0] for b in both])
    run, weight = np.concatenate([b[1] for b in both]), np.concatenate([b[2] for b in both])
    order = np.lexsort((run, pair))
    pair, run, weight = pair[order], run[order], weight[order]
    same = np.flatnonzero((run[1:] == run[:-1]) & (pair[1:] == pair[:-1])) if n else np.zeros(0, int)
    shared = np.bincount(pair[same], np.minimum(weight[same], weight[same + 1]), minlength=n)
    total = np.bincount(pair, weight, minlength=n)
    return shared / np.maximum(total - shared, 1)


def most_frequent(marks: np.ndarray) -> np.ndarray:
    """The most frequent value of every column."""
    ordered, place = np.sort(marks, axis=0), np.arange(len(marks))[:, None]
    starts = np.where(np.vstack([np.ones((1, marks.shape[1]), bool), ordered[1:] != ordered[:-1]]), place, 0)
    longest = (place - np.maximum.accumulate(starts, axis=0)).argmax(axis=0)
    return ordered[longest, np.arange(marks.shape[1])]


def centre_pairs(marks: np.ndarray, inner: bool) -> tuple[list[np.ndarray], int, np.ndarray, np.ndarray]:
    """Pairs of rows of one group to compare, its centre, and where rows far from that differ from most: rows and slots.

    The rows come in the order of their ids, so that every task picks the same
    centre. An ``inner`` group, formed by such a difference, has no groups of
    its own: a row is in one inner group for each slot at most, so the pairs
    grow in proportion to the rows."""
    pairs, seen, todo, whole = [], set(), [np.arange(len(marks))], None
    while todo:
        rows = todo.pop()
        own = marks[rows]
        usual = most_frequent(own)
        centre = int((own == usual).sum(axis=1).argmax())
        agreement = (own == own[centre]).mean(axis=1)
        near = np.flatnonzero(agreement >= LEAST_AGREEMENT)
        near = near[near != centre]
        pairs.append(np.column_stack([np.full(len(near), rows[centre]), rows[near]]))
        if whole is not None:
            continue
        far = np.flatnonzero(agreement < NEAR_CENTRE) if not inner else np.zeros(0, np.int64)
        row, slot = np.nonzero(own[far] != usual)
        row = rows[far[row]]
        whole = int(rows[centre]), row, slot
        key = slot.astype(np.int64) << 16 | marks[row, slot]
        order = np.argsort(key, kind="stable")
        stops = np.flatnonzero(np.append(key[order][1:] != key[order][:-1], True)) + 1 if len(order) else []
        for start, stop in zip(np.append(0, stops[:-1]).astype(int) if len(order) else [], stops):
            # A group is smaller than the one it comes from, as most rows there have another value.
            if 1 < stop - start < len(rows) and (name := row[order[start:stop]].tobytes()) not in seen:
                seen.add(name)
                todo.append(row[order[start:stop]])
    return pairs, *whole


def _groups_compared(members: DataFrame) -> DataFrame:
    """``a, b`` for pairs to compare, and with ``again`` set ``a, band, inner`` for rows that meet again in the next step.

    Ids may be any numbers, so none of them can mark such rows. ``members`` has the columns band, part, parts, inner, row and signature."""

    def compare(group: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids = group.column("row").to_numpy()
        order = np.argsort(ids)
        ids, marks = ids[order], np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint16).reshape(len(ids), -1)[order]
        inner = group.column("inner")[0].as_py()
        pairs, centre, row, slot = centre_pairs(marks, inner)
        both = ids[np.concatenate(pairs)]
        yield both.min(axis=1), both.max(axis=1), np.zeros(len(both), np.int64), np.zeros(len(both), bool), np.zeros(len(both), bool)
        if group.column("parts")[0].as_py() > 1:
            band = np.uint64(group.column("band")[0].as_py() % 2**64)
            keys = mix(mix(slot.astype(np.uint64) << np.uint64(16) | marks[row, slot]) ^ band)
            bands = np.append(keys, mix(np.array([band + np.uint64(1)]))).view(np.int64)
            rows = np.append(ids[row], ids[centre])
            yield rows, rows, bands, np.append(np.ones(len(row), bool), inner), np.ones(len(rows), bool)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in chain(batches, [None]):
            rows = held if batch is None else pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            if rows is None or not len(rows):
                continue
            band, part = rows.column("band").to_numpy(), rows.column("part").to_numpy()
            starts = np.append(0, np.flatnonzero((band[1:] != band[:-1]) | (part[1:] != part[:-1])) + 1)
            # The last group may go on in the next batch.
            stops = np.append(starts[1:], len(rows))[: len(starts) - (batch is not None)]
            held = rows.slice(starts[-1]) if batch is not None else None
            found = [x for start, stop in zip(starts, stops) if stop - start > 1 for x in compare(rows.slice(start, stop - start))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "band", "inner", "again"])

    placed = members.repartition("band", "part").sortWithinPartitions("band", "part")
    return placed.mapInArrow(run, "a long, b long, band long, inner boolean, again boolean")


def candidate_pairs(members: DataFrame, signatures: DataFrame, scratch: Scratch, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Distinct pairs ``a, b`` of rows to compare, from their groups (``row, band``) and ``row, signature``."""
    found, members = None, members.withColumn("inner", F.lit(False))
    while True:
        sizes = members.groupBy("band").agg(F.count("*").alias("n"), F.min("row").alias("a"), F.max("row").alias("b")).where("n > 1")
        sizes = scratch.keep(sizes, "groups")
        pairs = sizes.where("n = 2").select("a", "b")
        larger = sizes.where("n > 2").select("band", F.ceil(F.col("n") / group_rows).cast("int").alias("parts"))
        grouped = (members.join(larger, "band").join(signatures, "row")
                   .withColumn("part", F.pmod(F.xxhash64("row", "band"), F.col("parts")).cast("int")))
        compared = scratch.keep(_groups_compared(grouped.select("band", "part", "parts", "inner", "row", "signature")), "compared")
        pairs = pairs.union(compared.where("not again").select("a", "b"))
        found = pairs if found is None else found.union(pairs)
        members = compared.where("again").select(F.col("a").alias("row"), "band", "inner").distinct()
        if members.isEmpty():
            return found.distinct()


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose texts are at least that similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, left in slices(batch.column(2)):
                n = len(left)
                enough = similarities(left, batch.column(3).slice(start, n)) >= least
                yield pa.RecordBatch.from_arrays([batch.column(k).slice(start, n) for k in (0, 1)], ["a", "b"]).filter(pa.array(enough))

    sides = (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
             .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b"))
    return sides.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``doc_id, class_id, kept`` for every row with an id.

    Documents linked by a chain of pairs of at least that similarity form a
    class, named by its smallest id; that document is kept. Documents without
    words (null, empty, only punctuation) are classes of their own. Rows
    without an id are left out; rows that repeat an id each get a row here, but
    count as one document."""
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).where("doc_id is not null")
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.keep(fingerprints(docs), "fingerprints")
    worded = prints.where("content is not null")
    # Stored first, so that the join can deal out a text with very many copies.
    firsts = scratch.keep(worded.groupBy("content").agg(F.min("doc_id").alias("row")), "contents")
    distinct = scratch.keep(worded.select("doc_id", "content").join(firsts, "content").select("doc_id", "row"), "rows")
    one_each = worded.join(firsts.select(F.col("row").alias("doc_id"), "content"), ["doc_id", "content"], "left_semi").dropDuplicates(["doc_id"])
    banded = one_each.select(F.col("doc_id").alias("row"), F.explode("bands").alias("band")).distinct()
    signatures = one_each.select(F.col("doc_id").alias("row"), "signature")
    pairs = scratch.keep(candidate_pairs(banded, signatures, scratch), "pairs")
    compared = pairs.select("a").union(pairs.select("b")).distinct()
    texts = scratch.keep(docs.join(compared.withColumnRenamed("a", "doc_id"), "doc_id", "left_semi"), "texts")
    links = scratch.keep(_verified(pairs, texts, similarity), "links")
    roots = connected_components(links, scratch)
    classes = distinct.join(roots, F.col("row") == F.col("node"), "left").select("doc_id", F.coalesce("root", "row").alias("row"))
    alone = prints.where("content is null").select("doc_id", F.col("doc_id").alias("row"))
    return classes.union(alone).select("doc_id", F.col("row").alias("class_id"), (F.col("doc_id") == F.col("row")).alias("kept"))
