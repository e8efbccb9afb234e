"""Sampled SentencePiece segmentations, without replacement.

A text has many segmentations into the model's pieces. Here a segmentation's
chance is the product of its pieces' weights, which fall with the pieces'
rank. Perturbing every log-chance with Gumbel noise and taking the k largest
samples k different segmentations without replacement. The search is an A*
over prefixes: a prefix carries the largest perturbed value below it, the best
one is completed, and the alternatives along its way join the queue.

Words don't influence each other, so each distinct word's lattice is built
once, and a prefix is completed for all words of many texts at once.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ranklens.llm.near_duplicates import mix
from ranklens.llm.tokens import slices, spans

#: A word of normalised text: its blanks and what follows them.
WORD = re.compile("▁*[^▁]+|▁+")
#: Prefixes less likely than exp(-FAINT) can't hold one of the next samples but with a chance below 1e-20.
FAINT = 60.0
#: States kept for later texts; words that were forgotten are built again.
REMEMBERED_STATES = 200_000
#: Letters of new words whose states are built together.
BUILT_LETTERS = 200_000
#: Multiplier of the hashes that pieces are looked up by, and the bits of a hash beyond those that number its bucket.
STEP, BUCKET_SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(46)


class Lattice:
    """All ways through words, as states with weighted edges.

    A state is a place in a word, and each edge emits one piece and leads to
    the next state, or to -1 at the word's end. The edges of a state stand
    together, the shortest piece first. A character outside the vocabulary is
    an edge with the number -2 - character, which stands for its bytes."""

    def __init__(self, model: str, sharpness: float):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model)
        m, pieces = self.model, [(i, self.model.id_to_piece(i)) for i in range(self.model.vocab_size())]
        plain = [(i, p) for i, p in pieces if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))]
        self.byte = {int(p[3:5], 16): i for i, p in pieces if m.is_byte(i)}
        self.unknown, self.longest = m.unk_id(), max(len(p) for _, p in plain)
        self.weight = -sharpness * np.log(np.arange(len(pieces)) + 2.0)
        # Pieces and their beginnings; the latter have no number of their own.
        number = {p[:size]: -1 for _, p in plain for size in range(1, len(p))} | {p: i for i, p in plain}
        hashes, starts = [], sorted(number, key=len)
        for size in range(1, self.longest + 1):
            letters = codes("".join(p for p in starts if len(p) == size)).reshape(-1, size)
            key = np.ones(len(letters), np.uint64)
            for k in range(size):
                key = key * STEP + letters[:, k]
            hashes.append(key * STEP)
        known, ids = np.concatenate(hashes), np.array([number[p] for p in starts], np.int32)
        order = np.argsort(known)
        self.known, self.known_ids = known[order], ids[order]
        self.bucket = np.searchsorted(self.known >> BUCKET_SHIFT, np.arange((1 << 64 - int(BUCKET_SHIFT)) + 1, dtype=np.uint64))
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        #: For every state, its first and last edge.
        self.first, self.last = np.zeros(0, np.int64), np.zeros(0, np.int64)
        #: For every edge: its log-chance, the chance of the edges before it in its state, its piece, its state and the next one.
        self.log_chance, self.before = np.zeros(0), np.zeros(0)
        self.piece, self.state, self.next = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)

    @property
    def states(self) -> int:
        return len(self.first)

    def add(self, words: list[str]) -> None:
        """Builds the states of new distinct words."""
        parts, at, states, edges = [], 0, self.states, len(self.piece)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
        while at < len(words):
            done = int(ends[at - 1]) if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + BUILT_LETTERS)))
            parts.append(self._build(words[at:stop], states, edges))
            at, states, edges = stop, states + len(parts[-1][0]), edges + len(parts[-1][2])
        if parts:
            known = self.first, self.last, self.log_chance, self.before, self.piece, self.state, self.next
            self.first, self.last, self.log_chance, self.before, self.piece, self.state, self.next = (
                np.concatenate([old, *new]) for old, new in zip(known, zip(*parts)))

    def _pieces(self, key: np.ndarray) -> np.ndarray:
        """The pieces with these keys, -1 where longer pieces begin so, and -2 where none does."""
        key = key * STEP
        bucket, piece = (key >> BUCKET_SHIFT).astype(np.int64), np.full(len(key), -2, np.int32)
        at, stop = self.bucket[bucket], self.bucket[bucket + 1]
        rest = np.flatnonzero(at < stop)
        while len(rest):
            place = at[rest]
            same = self.known[place] == key[rest]
            piece[rest[same]] = self.known_ids[place[same]]
            rest = rest[~same]
            at[rest] += 1
            rest = rest[at[rest] < stop[rest]]
        return piece

    def _build(self, words: list[str], states: int, edges: int):
        """The states of words and their edges, numbered from ``states`` and ``edges``."""
        lengths, letters = np.fromiter(map(len, words), np.int64, len(words)), codes("".join(words))
        n, ends = len(letters), np.cumsum(lengths)
        left = np.repeat(ends, lengths) - np.arange(n)
        # States are numbered from the last letters of all words to the first.
        by_left, number = np.argsort(left, kind="stable"), np.zeros(n, np.int64)
        number[by_left] = np.arange(n)
        self.index.update(zip(words, (states + number[ends - lengths]).tolist()))
        found, rows, key = [], np.arange(n), np.ones(n, np.uint64)
        for size in range(1, self.longest + 1):
            if size > 1:
                inside = left[rows] >= size
                rows, key = rows[inside], key[inside]
            key = key * STEP + letters[rows + (size - 1)]
            piece = self._pieces(key)
            known = np.flatnonzero(piece >= 0)
            found.append((size, rows[known], piece[known]))
            begun = piece > -2
            rows, key = rows[begun], key[begun]
        many = np.bincount(np.concatenate([r for _, r, _ in found]), minlength=n)
        strange = np.flatnonzero(many == 0)
        found.append((1, strange, -2 - letters[strange].astype(np.int32)))
        many = np.maximum(many, 1)[by_left]
        stop = np.cumsum(many)
        first = stop - many
        free, piece, following = first.copy(), np.zeros(stop[-1], np.int32), np.full(stop[-1], -1, np.int64)
        for size, rows, pieces in found:
            state = number[rows]
            place = free[state]
            free[state] += 1
            piece[place] = pieces
            going = left[rows] > size
            following[place[going]] = number[rows[going] + size]
        chance = np.where(piece >= 0, self.weight[np.maximum(piece, 0)], -20.0)
        # Total weight of all ways to the end; the last entry is that of a word's end.
        mass, bounds = np.zeros(n + 1), np.cumsum(np.bincount(left))
        for a, b in zip(bounds[:-1], bounds[1:]):
            if a < b:
                part, starts, repeats = slice(first[a], stop[b - 1]), first[a:b] - first[a], many[a:b]
                ways = chance[part] + mass[following[part]]
                top = np.maximum.reduceat(ways, starts)
                mass[a:b] = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, repeats)), starts))
                chance[part] = ways - np.repeat(mass[a:b], repeats)
        share = np.exp(chance)
        before = np.cumsum(share) - share
        before -= np.repeat(before[first], many)
        following[following >= 0] += states
        state = np.repeat(np.arange(states, states + n, dtype=np.int32), many)
        return edges + first, edges + stop - 1, chance, before, piece, state, following.astype(np.int32)

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """The pieces that edges emit; characters outside the vocabulary as bytes."""
        found = self.piece[edges]
        strange = np.flatnonzero(found < 0)
        if not len(strange):
            return found.astype(np.int32)
        letters = [[self.byte.get(b, self.unknown) for b in chr(-2 - p).encode()] for p in found[strange].tolist()]
        sizes = np.ones(len(found), np.int64)
        sizes[strange] = [len(x) for x in letters]
        out = np.repeat(found, sizes)
        out[np.repeat(found < 0, sizes)] = [i for x in letters for i in x]
        return out.astype(np.int32)


def codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def _uniform(seed: np.ndarray) -> np.ndarray:
    return ((mix(seed) >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53


def complete(lattice: Lattice, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A random way from every state to the end of its word: all edges in order, and their number for each."""
    at, who, steps, taken = states, np.arange(len(states)), 0, []
    counts = np.zeros(len(states), np.int64)
    while len(at):
        chance = _uniform(seeds[who] + np.uint64(steps * 0x9E3779B97F4A7C15 % 2**64))
        edge = lattice.last[at]
        beyond = np.flatnonzero(lattice.before[edge] >= chance)
        while len(beyond):
            edge[beyond] -= 1
            beyond = beyond[lattice.before[edge[beyond]] >= chance[beyond]]
        taken.append((who, edge))
        at, steps = lattice.next[edge], steps + 1
        going = at >= 0
        counts[who[~going]] = steps
        at, who = at[going], who[going]
    edges, first = np.zeros(int(counts.sum()), np.int64), np.cumsum(counts) - counts
    for step, (who, edge) in enumerate(taken):
        edges[first[who] + step] = edge
    return edges, counts


def sample_text(lattice: Lattice, draws: list[tuple[np.ndarray, np.ndarray]], seed: int):
    """Samples of one text, (edges, log-chance, perturbed value) each, and the perturbed value of the next one.

    ``draws`` holds an independent completion of all the text's words for each
    sample, as edges and where every word's edges begin. The next value is
    minus infinity if there are no more segmentations."""
    random = np.random.default_rng(seed)
    queue = [(random.gumbel() * -1, 0, np.zeros(0, np.int64), 0)]
    found, number = [], 1
    while queue:
        value, _, prefix, word = heapq.heappop(queue)
        value = -value
        if len(found) == len(draws):
            return found, value
        edges, begins = draws[len(found)]
        whole = edges
        if len(prefix):
            state, middle = lattice.next[prefix[-1]], np.zeros(0, np.int64)
            if state >= 0:
                middle = complete(lattice, np.array([state]), np.array([random.integers(2**63)], np.uint64))[0]
            whole = np.concatenate([prefix, middle, edges[begins[word + 1]:]])
        chances = np.append(0.0, np.cumsum(lattice.log_chance[whole]))
        found.append((whole, float(chances[-1]), value))
        # Alternatives to every choice made after the prefix, until they are too faint to matter.
        steps = np.arange(len(prefix), max(len(prefix), min(len(whole), int(np.searchsorted(-chances, FAINT)))))
        origin = lattice.state[whole[steps]]
        many = lattice.last[origin] - lattice.first[origin] + 1
        others, step = spans(lattice.first[origin], many), np.repeat(steps, many)
        differs = others != whole[step]
        others, step = others[differs], step[differs]
        if len(others):
            chance = chances[step] + lattice.log_chance[others]
            below = chance - np.log(np.exp(np.minimum(chance - value, 700)) - np.log(random.random(len(others))))
            for best in np.argsort(-below)[:len(draws) + 1 - len(found)]:
                at = int(step[best])
                ended = int((lattice.next[whole[:at]] < 0).sum())
                heapq.heappush(queue, (-float(below[best]), number, np.append(whole[:at], others[best]), ended))
                number += 1
    return found, -np.inf


def sample_segmentations(docs: DataFrame, model: str, k: int, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, sample, ids, log_chance, inclusion`` with up to k different segmentations of every whole text.

    ``inclusion`` is the chance that a segmentation is among the k, given the
    (k+1)-th perturbed value; dividing by it makes sums over the samples
    unbiased. Texts with fewer segmentations have fewer rows, each with an
    inclusion of 1. Null and empty texts have one empty segmentation. The same
    id and text always give the same samples. Other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model, sharpness)
        for batch in batches:
            for start, texts in slices(batch.column(1), 1 << 18):
                yield _sampled(lattice, batch.column(0).slice(start, len(texts)), texts, k)

    columns = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(run, "doc_id long, sample int, ids array<int>, log_chance double, inclusion double")


def _sampled(lattice: Lattice, doc_ids: pa.Array, texts: pa.Array, k: int) -> pa.RecordBatch:
    if lattice.states > REMEMBERED_STATES:
        lattice.clear()
    split = [WORD.findall(lattice.model.normalize(t or "")) for t in texts.to_pylist()]
    counts, words = np.fromiter(map(len, split), np.int64, len(split)), list(chain.from_iterable(split))
    states = np.fromiter(map(lattice.index.get, words, repeat(-1)), np.int64, len(words))
    new = np.flatnonzero(states < 0)
    lattice.add(list(dict.fromkeys(words[i] for i in new.tolist())))
    states[new] = [lattice.index[words[i]] for i in new.tolist()]
    keys = mix(np.array([0 if i is None else i for i in doc_ids.to_pylist()], np.int64).view(np.uint64))
    place = spans(np.zeros(len(counts), np.int64), counts).astype(np.uint64)
    draws = []
    for draw in range(k):
        edges, sizes = complete(lattice, states, mix(np.repeat(keys, counts) + place * np.uint64(k + 1) + np.uint64(draw)))
        draws.append((edges, np.append(0, np.cumsum(sizes))))
    stops, at, rows = np.cumsum(counts), [], []
    for i, (stop, n) in enumerate(zip(stops, counts)):
        own = [(edges[begins[stop - n]:begins[stop]], begins[stop - n:stop + 1] - begins[stop - n]) for edges, begins in draws]
        found, limit = sample_text(lattice, own, int(keys[i])) if n else ([(np.zeros(0, np.int64), 0.0, 0.0)], -np.inf)
        for number, (edges, chance, _) in enumerate(found):
            at.append(i)
            rows.append((number, lattice.ids(edges), chance, -np.expm1(-np.exp(min(chance - limit, 50.0)))))
    offsets = np.append(0, np.cumsum([len(r[1]) for r in rows])).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([r[1] for r in rows])))
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(at)), pa.array([r[0] for r in rows], pa.int32()), ids,
         pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.float64())],
        ["doc_id", "sample", "ids", "log_chance", "inclusion"])


def decode_segmentations(samples: DataFrame, model: str) -> DataFrame:
    """All columns of ``samples``, and as ``text`` what each row's ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_file=model)
        for batch in batches:
            # From NumPy, since turning Arrow values into whole numbers one by one takes several times as long.
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(pc.list_value_length(lists).to_numpy()).tolist()
            texts = [processor.decode(ids[start:end].tolist()) for start, end in zip([0, *ends], ends)]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return samples.mapInArrow(run, StructType([*samples.schema, StructField("text", StringType())]))
