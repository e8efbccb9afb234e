"""Secrets in texts: fixed patterns, and strings that look random.

Three patterns find assignments to password-like names, access keys and long
hexadecimal strings. Two character Markov models then judge every other long
string: one learned from random strings, one from ordinary words and
identifiers. A string is reported when the first explains it far better.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranklens.llm.columns import free_name

#: Kind, pattern, capture group whose length counts, least length.
PATTERNS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: Different texts that the models learn from.
TRAINING_TEXTS = 1250
#: Ordinary strings of a text: runs of letters and runs of digits, with signs between them or alone.
ORDINARY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{8})[+/_=-]*(?:(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+|(?![A-Za-z0-9])))*(?![A-Za-z0-9+/_=-])"
#: A string is a secret if it is e^LEAST_LOG_RATIO times likelier as a random string.
LEAST_LOG_RATIO = 12.0
MARK = "<secret>"
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end) in code points.

    The text between two matches comes from ``split``, so that start and end
    are running sums of lengths."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("hit"), judged.alias("judged"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPAN).alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"))
        found = F.when(F.length(part["judged"]) >= least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, step)["found"]).otherwise(F.array().cast(SPAN))


def _identifiers(text: Column, digest: Column) -> Column:
    """File names, slugs, paths, constants, dates, numbers, rules and alphabets, made of words of the text."""
    words = F.regexp_extract_all(text, F.lit("[A-Za-z]{3,}"), F.lit(0))
    number = lambda salt: F.pmod(F.xxhash64(digest, F.lit(salt)), F.lit(10**18))
    word = lambda salt: F.coalesce(F.get(words, F.pmod(number(salt), F.greatest(F.size(words), F.lit(1))).cast("int")), F.lit("file"))
    one_of = lambda signs, salt: F.substring(F.lit(signs), (F.pmod(number(salt), F.lit(len(signs))) + 1).cast("int"), F.lit(1))
    a, b, c = (F.lower(word(salt)) for salt in range(3))
    day = F.date_add(F.lit("1980-01-01").cast("date"), F.pmod(number(3), F.lit(20_000)).cast("int"))
    date, dashed, slashed = (F.date_format(day, form) for form in ("yyyyMMdd", "yyyy-MM-dd", "yyyy/MM/dd"))
    digits, few = number(4).cast("string"), F.pmod(number(5), F.lit(1000)).cast("string")
    return F.array(
        F.concat_ws("_", a, b, date), F.concat_ws("-", a, b, c, few), F.concat_ws("-", dashed, a, b), F.concat_ws("/", F.lit(""), a, slashed, b),
        F.concat_ws("_", F.upper(a), F.upper(b), few), F.concat(a, F.initcap(b), F.initcap(c), few), F.concat_ws("=", a, few), F.concat_ws("=", a, b), F.concat_ws("/", b, c, a),
        F.concat(date, F.lit("_"), few, a), F.concat(digits, few), F.concat(date, F.lit("T"), F.substring(digits, 1, 6), F.lit("Z")),
        *(F.repeat(F.lit(sign), 24) for sign in "=-_/+"), F.repeat(F.concat(one_of("=-_/+", 6), one_of("=-_/+", 7)), 12),
        *(F.repeat(one_of(letters, 8), 24) for letters in (LETTERS, LETTERS.upper())), F.lit(LETTERS), F.lit(LETTERS.upper()))


def labelled_strings(docs: DataFrame, text_col: str = "text", size: int = TRAINING_TEXTS) -> DataFrame:
    """``string, random``: salted digests of texts in four alphabets, and ordinary strings of the same texts.

    The sample are the ``size`` different texts with the smallest hashes, each
    read as a whole. Ordinary are its words and identifiers of 8 or more
    characters, and identifiers put together from its words, since few texts
    hold every kind of them."""
    texts = docs.select(F.col(text_col).cast("string").alias("text")).where("text is not null").withColumn("digest", F.sha2("text", 256))
    last = texts.select("digest").distinct().orderBy("digest").limit(size).agg(F.max("digest")).first()[0]
    chosen = texts.where(F.col("digest") <= F.lit(last)).groupBy("digest").agg(F.any_value("text").alias("text"))

    def alphabets(salt: int) -> list[Column]:
        digest = F.sha2(F.concat(F.lit(f"{salt} "), F.col("digest")), 256)
        base64 = F.base64(F.unhex(digest))
        letters = F.regexp_replace(base64, "[+/=]", "")
        return [digest, base64, letters, F.upper(letters)]

    random = F.array(*(x for salt in range(4) for x in alphabets(salt)))
    ordinary = F.concat(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)), _identifiers(F.col("text"), F.col("digest")))
    return (chosen.select(F.explode(random).alias("string"), F.lit(True).alias("random"))
            .union(chosen.select(F.explode(ordinary), F.lit(False))))


def log_ratios(labelled: DataFrame) -> list[float]:
    """log P(next | character, random) - log P(next | character, ordinary), at 128 * character + next.

    Four observations spread like the characters in general are added to each
    character's own, half an observation to each of 64 characters in general.
    The result has 16,384 entries whatever the input."""
    pairs = labelled.select("random", "string", F.explode(F.sequence(F.lit(1), F.length("string") - 1)).alias("i"))
    code = lambda at: F.ascii(F.substring("string", at, F.lit(1)))
    counts = (pairs.where("length(string) > 1").groupBy("random", code(F.col("i")).alias("a"), code(F.col("i") + 1).alias("b"))
              .count().where("a < 128 and b < 128").collect())
    n = {(r["random"], r["a"], r["b"]): r["count"] for r in counts}
    after, before, every = {}, {}, {}
    for (kind, a, b), k in n.items():
        after[kind, b] = after.get((kind, b), 0) + k
        before[kind, a] = before.get((kind, a), 0) + k
        every[kind] = every.get(kind, 0) + k
    common = lambda kind, b: (after.get((kind, b), 0) + 0.5) / (every.get(kind, 0) + 32)
    chance = lambda kind, a, b: (n.get((kind, a, b), 0) + 4 * common(kind, b)) / (before.get((kind, a), 0) + 4)
    return [math.log(chance(True, a, b) / chance(False, a, b)) for a in range(128) for b in range(128)]


def log_ratio(string: Column, ratios: list[float]) -> Column:
    """How much likelier an ASCII string is as a random one, as a natural logarithm."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    codes = F.transform(F.split(string, ""), F.ascii)
    start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum"))

    def step(state: Column, code: Column) -> Column:
        gain = F.when((state["last"] < 0) | (code <= 0), 0.0).otherwise(F.get(table, state["last"] * 128 + code))
        return F.struct(code.alias("last"), (state["sum"] + gain).alias("sum"))

    return F.aggregate(codes, start, step)["sum"]


def with_spans(docs: DataFrame, ratios: list[float], text_col: str = "text", to: str = "spans") -> DataFrame:
    """Adds the column ``to``: every secret as (kind, start, end), ordered by start.

    Pattern matches keep their kinds; strings found by the models alone have
    the kind ``random`` and overlap no pattern match. Null texts have no spans."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base, found = F.concat(*(pattern_spans(text, *p) for p in PATTERNS)), free_name(docs, "_base")
    likely = pattern_spans(text, "random", CANDIDATE, 0, 20)
    string = lambda s: F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))
    new = F.filter(likely, lambda s: ~F.exists(found, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                   & (log_ratio(string(s), ratios) >= LEAST_LOG_RATIO))
    order = {kind: i for i, kind in enumerate([*(p[0] for p in PATTERNS), "random"])}
    rank = lambda s: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), s["kind"])
    keyed = F.transform(F.concat(found, new), lambda s: F.struct(s["start"].alias("a"), rank(s).alias("b"), s.alias("span")))
    return docs.withColumn(found, base).withColumn(to, F.transform(F.array_sort(keyed), lambda k: k["span"])).drop(found)


def secret_spans(docs: DataFrame, ratios: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row; see ``with_spans``. Other columns are left out."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return with_spans(texts, ratios).select("doc_id", "spans")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by MARK."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(MARK))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    rest = lambda state: F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def without_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """All rows and columns, with secrets blotted out and the length column, if there is one, counted anew.

    Rows without secrets stay as they are; null texts stay null."""
    spans = free_name(docs, "_spans")
    found = with_spans(docs, ratios, text_col, spans)
    clean = found.withColumn(text_col, redacted(F.col(text_col), F.col(spans)))
    if length_col in docs.columns:
        length = F.when(F.size(spans) == 0, F.col(length_col)).otherwise(F.length(text_col))
        clean = clean.withColumn(length_col, length.cast(docs.schema[length_col].dataType))
    return clean.select(docs.columns)
