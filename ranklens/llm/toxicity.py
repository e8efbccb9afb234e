"""Toxicity by a weighted lexicon.

The lexicon is learned from labelled texts: words and word beginnings that
toxic texts use far more often than others. Texts are folded first, so that
look-alike letters and digits written for letters count as the letters they
stand for. One Aho-Corasick pass finds all entries in a whole text; entries
inside an exception phrase don't count. The summed weight, divided by the
logarithm of the text's length, gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ranklens.llm.columns import free_name
from ranklens.sources.scratch import Scratch

#: Look-alike letters and digits, and the letters that they stand for.
FOLDED = str.maketrans({
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
})
WORD = re.compile(r"[^\W\d_]+")
#: Labelled texts that the lexicon is learned from at most.
TRAINING_TEXTS = 20_000
#: Least number of toxic texts for an entry, least log-odds, and most entries.
LEAST_TEXTS, LEAST_LOG_ODDS, MOST_ENTRIES = 8, 3.5, 5_000
SHORTEST, LONGEST = 4, 16


def fold(text: str) -> str:
    return text.lower().translate(FOLDED)


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases in which they don't count, and the scale of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: float = 4.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        if not len(found):
            found.add_word("\0", (1, 0.0))
        found.make_automaton()
        return found


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weight of the entries at word beginnings, over the logarithm of the length in words."""
    folded = fold(text)
    hits, excused = {}, []
    for end, (size, weight) in automaton.iter(folded):
        start = end - size + 1
        if start and folded[start - 1].isalpha():
            continue
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            excused.append((start, end))
    total = sum(w for at, w in hits.items() if not any(a <= at <= b for a, b in excused))
    return total / math.log2(4 + len(folded) / 6) if total else 0.0


def training_sample(docs: DataFrame, labels: DataFrame, max_texts: int = TRAINING_TEXTS, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``text, toxic``: the ``max_texts`` different labelled texts with the smallest hashes.

    Rows are matched with their labels by id and hash alone; only the chosen
    texts, whose ids fit every task, are read whole. Null texts and labels
    other than 0 and 1 teach nothing."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("text is not null")
    texts = texts.withColumn("key", F.xxhash64("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    scratch = Scratch(docs.sparkSession, "toxicity")
    chosen = (texts.select("id", "key").join(known, "id").groupBy("key", "toxic").agg(F.min("id").alias("id"))
              .orderBy("key", "toxic").limit(max_texts))
    chosen = scratch.keep(chosen, "chosen")
    return scratch.keep(texts.join(F.broadcast(chosen), ["id", "key"]).select("text", "toxic").distinct(), "sample")


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Learns entries, exception phrases and the scale of the score from ``text, toxic``; see ``training_sample``.

    Without texts the lexicon is empty and every score is low."""
    if sample.isEmpty():
        return Lexicon({})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts of either class that hold a word, and the number of texts under the empty word."""
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update({w[:LONGEST] for w in WORD.findall(fold(text)) if len(w) >= SHORTEST})
                seen[toxic][""] += 1
        words = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in seen)],
            ["word", "clean", "toxic"])

    words = sample.mapInArrow(count, "word string, clean long, toxic long").groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).cache()
    texts = words.where("word = ''").first()
    n_clean, n_toxic = texts["clean"], texts["toxic"]
    length = F.explode(F.sequence(F.lit(SHORTEST), F.length("word")))
    begins = (words.where("word <> ''").select("clean", "toxic", "word", length.alias("n"))
              .groupBy(F.substring("word", F.lit(1), F.col("n")).alias("entry"))
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    chosen = (begins.where(F.col("toxic") >= LEAST_TEXTS).select("entry", odds.alias("weight"))
              .where(F.col("weight") >= LEAST_LOG_ODDS).orderBy(F.desc("weight"), "entry").limit(MOST_ENTRIES).collect())
    words.unpersist()
    weights = {r["entry"]: r["weight"] for r in chosen}
    # A longer entry adds nothing where its own beginning is one.
    weights = {e: w for e, w in weights.items() if not any(e[:n] in weights for n in range(SHORTEST, len(e)))}
    lexicon = Lexicon(weights)
    lexicon.exceptions = _exceptions(sample, lexicon)
    return _scaled(sample, lexicon)


def _exceptions(sample: DataFrame, lexicon: Lexicon) -> list[str]:
    """Two-word phrases with an entry that several clean texts and no toxic text hold."""
    automaton = lexicon.automaton()

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                folded, found = fold(text), set()
                for end, (size, _) in automaton.iter(folded):
                    start = end - size + 1
                    if start == 0 or not folded[start - 1].isalpha():
                        found.update(re.findall(r"^\w+ \w+", folded[start:start + 60]))
                        found.update(re.findall(r"\w+ \w+$", folded[max(0, start - 40):start] + re.match(r"\w*", folded[start:])[0]))
                seen[toxic].update(found)
        both = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(both, pa.string()), *(pa.array([c[w] for w in both], pa.int64()) for c in seen)],
            ["phrase", "clean", "toxic"])

    counted = sample.mapInArrow(phrases, "phrase string, clean long, toxic long").groupBy("phrase").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    rows = counted.where("clean >= 3 and toxic = 0").orderBy(F.desc("clean"), "phrase").limit(MOST_ENTRIES).collect()
    return [r["phrase"] for r in rows]


def _densities(texts: DataFrame, lexicon: Lexicon, text_col: str, new_col: str) -> DataFrame:
    """Adds the density of a text column; all other columns pass through."""
    at = texts.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [density(t.as_py() or "", automaton) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())], [*batch.schema.names, new_col])

    return texts.mapInArrow(run, T.StructType([*texts.schema.fields, T.StructField(new_col, T.DoubleType())]))


def _scaled(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fits the logistic scale of the score on a histogram of densities."""
    rows = (_densities(sample, lexicon, "text", "density")
            .groupBy(F.round(F.least("density", F.lit(20.0)), 1).alias("x"), "toxic").count().collect())
    x, y, n = (np.array([r[k] for r in rows], float) for k in ("x", "toxic", "count"))
    design, beta = np.stack([np.ones_like(x), x], 1), np.zeros(2)
    for _ in range(50):  # Newton steps on the penalised likelihood
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (n * (y - p)) - 0.01 * beta
        beta += np.linalg.solve((design.T * (n * p * (1 - p))) @ design + 0.01 * np.eye(2), slope).clip(-3, 3)
    lexicon.offset, lexicon.slope = float(beta[0]), float(max(beta[1], 0.0))
    return lexicon


def _score(lexicon: Lexicon, density: str) -> Column:
    return 1 / (1 + F.exp(-(F.col(density) * lexicon.slope + lexicon.offset)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row, from 0 to 1; null texts score as empty ones. Other columns are left out."""
    columns = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return _densities(columns, lexicon, "text", "density").select("doc_id", _score(lexicon, "density").alias("score"))


def below_score(docs: DataFrame, lexicon: Lexicon, least: float, text_col: str = "text") -> DataFrame:
    """The rows that score less than ``least``, with all their columns."""
    density = free_name(docs, "_density")
    return _densities(docs, lexicon, text_col, density).where(_score(lexicon, density) < least).drop(density)
