"""Quality rules for texts, with lines that many documents of a host share.

A line that stands in many different texts of one host is a menu, a notice or
some other frame around the content. Such lines are taken out, and a document
that loses most of its words is rejected. Some figures of
each text alone are measured in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ranklens.llm.byte_words import Pieces, pieces, text_bytes
from ranklens.llm.near_duplicates import mix
from ranklens.sources.scratch import Scratch
from ranklens.llm.tokens import slices

#: Limits of the rules on single texts.
LEAST_WORDS, MOST_REPEATED_PERCENT = 50, 50
#: A line may stand in so many different texts of a host; a document must keep this share of its words.
MOST_TEXTS, LEAST_SHARE = 10, 0.5
#: Lines shared by the most texts go to all executors, at most this many; the rest are joined by key.
HOT_LINES = 200_000

_BYTES = np.arange(256)
WORD_BYTE = ~((_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D))
LINE_BYTE = _BYTES != 0x0A
CHARACTER_BYTE = (_BYTES & 0xC0) != 0x80
SYMBOL_BYTE = np.isin(_BYTES, np.frombuffer(b"#*$%&|<>", np.uint8))

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_windows(words: Pieces, n: int, size: int = 3) -> np.ndarray:
    """For each of ``n`` texts, the words that lie in a run of ``size`` words found twice or more in it."""
    code, text = words.code.astype(np.int64), words.text
    starts = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1]) if len(text) >= size else np.zeros(0, np.int64)
    keys = [code[starts + k] for k in reversed(range(size))] + [text[starts]]
    order = np.lexsort(keys)
    same = np.ones(max(len(order) - 1, 0), bool)
    for key in keys:
        same &= key[order][1:] == key[order][:-1]
    twice = np.zeros(len(order), bool)
    twice[1:] |= same
    twice[:-1] |= same
    inside = np.zeros(len(text), bool)
    for k in range(size):
        inside[starts[order[twice]] + k] = True
    return np.bincount(text[inside], minlength=n)


def line_keys(words: Pieces, line_of_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: their number, a hash of their words in lower case with all numbers alike, and their words."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words.distinct), "[0-9]+", "0").to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(plain.astype(object), categorize=False).astype(np.uint64)
    first = np.flatnonzero(np.append(True, line_of_word[1:] != line_of_word[:-1])) if len(line_of_word) else np.zeros(0, np.int64)
    counts = np.diff(np.append(first, len(line_of_word)))
    place = np.arange(len(line_of_word)) - np.repeat(first, counts)
    parts = mix(hashes[words.code] + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return line_of_word[first], mix(np.add.reduceat(parts, first)) if len(first) else np.zeros(0, np.uint64), counts


def text_measures(texts: pa.Array) -> tuple[dict[str, np.ndarray], pa.Array]:
    """The figures of every text, and for each its different lines with their hash and number of words."""
    n, (data, bounds) = len(texts), text_bytes(texts)
    words, lines = pieces(data, bounds, WORD_BYTE), pieces(data, bounds, LINE_BYTE)
    per_text = lambda flags: np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])
    number, key, size = line_keys(words, np.searchsorted(lines.start, words.start, "right") - 1)
    text = lines.text[number]
    copies = pd.DataFrame({"text": text, "line": lines.code[number]}).duplicated().to_numpy()
    figures = {
        "n_words": np.bincount(words.text, minlength=n),
        "word_chars": per_text((WORD_BYTE & CHARACTER_BYTE)[data]),
        "n_symbols": per_text(SYMBOL_BYTE[data]),
        "n_dup_lines": np.bincount(text[copies], minlength=n),
        "n_repeat_words": repeated_windows(words, n),
    }
    grouped = pd.DataFrame({"text": text, "key": key.view(np.int64), "size": size}).groupby(["text", "key"], sort=True)["size"].sum()
    ends = np.searchsorted(grouped.index.get_level_values(0).to_numpy(), np.arange(n + 1)).astype(np.int32)
    entries = pa.StructArray.from_arrays(
        [pa.array(grouped.index.get_level_values(1).to_numpy(np.int64)), pa.array(grouped.to_numpy(np.int64))], ["line", "words"])
    return figures, pa.ListArray.from_arrays(pa.array(ends), entries)


def measured(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """``number, doc_id, host, content``, the figures and ``lines`` of every row; ``number`` tells rows apart once stored."""
    columns = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(host_col).cast("string")).alias("host"),
                          F.xxhash64(F.col(text_col).cast("string")).alias("content"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for start, texts in slices(batch.column("text")):
                n = len(texts)
                figures, lines = text_measures(texts)
                given = [batch.column(name).slice(start, n) for name in ("doc_id", "host", "content")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + n)), *given, *(pa.array(f.astype(np.int64)) for f in figures.values()), lines],
                    ["number", "doc_id", "host", "content", *figures, "lines"])
                number += n

    id_type = columns.schema["doc_id"].dataType.simpleString()
    return columns.mapInArrow(run, f"number long, doc_id {id_type}, host long, content long, {MEASURES}, "
                                   "lines array<struct<line: long, words: long>>")


def shared_line_words(lines: DataFrame, most_texts: int, scratch: Scratch, hot_lines: int = HOT_LINES) -> DataFrame:
    """``number, shared_words``: the words of each row in lines that more than ``most_texts`` different texts of its host hold."""
    counts = lines.select("host", "line", "content").distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    frequent = scratch.keep(counts.where(F.col("texts") > most_texts), "frequent-lines")
    # The lines that most rows hold would crowd single tasks of a join by key.
    hot = scratch.keep(frequent.orderBy(F.desc("texts"), "host", "line").limit(hot_lines).select("host", "line", F.lit(True).alias("hot")), "hot-lines")
    marked = lines.join(F.broadcast(hot), ["host", "line"], "left")
    found = marked.where("hot").select("number", "words")
    rest = frequent.join(hot, ["host", "line"], "left_anti")
    if not rest.isEmpty():
        found = found.union(marked.where("hot is null").join(rest, ["host", "line"], "left_semi").select("number", "words"))
    return found.groupBy("number").agg(F.sum("words").alias("shared_words"))


def judge_documents(docs: DataFrame, most_texts: int = MOST_TEXTS, least_share: float = LEAST_SHARE, id_col: str = "doc_id",
                    text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``doc_id``, the figures of each text, ``base_failed``, ``shared_words`` and ``kept``, one row for every row of ``docs``.

    A line counts as shared if more than ``most_texts`` different texts of the
    host hold it, case, numbers and white space aside. Equal texts count once,
    so mere copies don't make each other's lines shared. A document is kept if
    its own figures pass and at least ``least_share`` of its words stand in
    other lines.

    A null text counts as empty and fails. Rows without a host form one host.
    Rows that repeat an id are judged each on its own, and other columns of
    ``docs`` play no part."""
    scratch = Scratch(docs.sparkSession, "line-quality")
    rows = scratch.keep(measured(docs, id_col, text_col, host_col), "measures")
    lines = rows.select("number", "host", "content", F.inline("lines"))
    shared = shared_line_words(lines, most_texts, scratch)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_words") - F.col("shared_words")
    return (rows.drop("lines", "host", "content").join(shared, "number", "left")
            .withColumn("shared_words", F.coalesce("shared_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (left >= least_share * F.col("n_words")))
            .drop("number"))
