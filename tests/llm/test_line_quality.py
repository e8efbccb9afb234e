"""Quality figures and shared lines against plain Python over the same texts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from ranklens.llm.line_quality import judge_documents, shared_line_words, measured
from ranklens.sources.scratch import Scratch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def verdicts(rows, most_texts, least_share=0.5):
    """(doc_id, figures, base_failed, kept) of (doc_id, text, host) rows."""
    plain = lambda line: tuple(re.sub("[0-9]+", "0", w.lower()) for w in WORD.findall(line))
    texts = defaultdict(set)
    for _, text, host in rows:
        for line in (text or "").split("\n"):
            texts[host, plain(line)].add(text)
    out = []
    for doc, text, host in rows:
        n, *others = figures(text)
        left = sum(len(plain(line)) for line in (text or "").split("\n") if len(texts[host, plain(line)]) <= most_texts)
        failed = n < 50 or 100 * others[-1] > 50 * n
        out.append((doc, n, *others, failed, not failed and left >= least_share * n))
    return sorted(out, key=str)


def made_up_texts():
    """Made-up pages of two hosts, one of which frames every text with the same menu."""
    menu = "Home | News | Page 7 of 12\n" + " ".join(f"link{k}" for k in range(60))
    letters = str.maketrans("0123456789", "abcdefghij")
    body = lambda k, n: "\n".join(" ".join(f"w{k}x{i}y{j}" for j in range(10)) for i in range(n)).translate(letters)
    rows = [(k, f"{menu.replace('7', str(k))}\n{body(k, 3 + k % 9)}", "framed") for k in range(20)]
    rows += [(100 + k, body(k, 8), "plain") for k in range(5)]
    rows += [(200 + k, body(500, 9), "framed") for k in range(15)]
    odd = [None, "", " \t\n\x0b\x0c\r ", "a b c a b c a b c", "é ü ☃ # $", "same line\nsame line\n\nsame  line", "x " * 70,
           "x y " * 40 + "z", body(9, 3000), "\n\nword\n", "word"]
    return rows + [(300 + i, text, None) for i, text in enumerate(odd)] + [(None, body(7, 9), "plain"), (100, body(0, 8), "plain")]


def test_figures_and_verdicts(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, source string, host string, number int")
    for limit in (10, 3):
        found = judge_documents(docs.repartition(3), most_texts=limit)
        got = found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
        assert sorted(map(tuple, got.collect()), key=str) == verdicts(rows, limit)


def test_copies_stay_and_framed_pages_lose_their_frame(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in judge_documents(docs).collect()}
    assert all(kept[200 + k] for k in range(15))
    assert not kept[0] and kept[8]


def test_lines_beyond_the_broadcast_count_too(spark):
    docs = spark.createDataFrame(made_up_texts(), "doc_id long, text string, source string")
    scratch = Scratch(spark, "test-lines")
    lines = scratch.keep(measured(docs, "doc_id", "text", "source"), "rows").selectExpr("number", "host", "content", "inline(lines)")
    few, many = (sorted(map(tuple, shared_line_words(lines, 1, scratch, hot).collect())) for hot in (1, 1000))
    assert few == many and few


def test_empty_table(spark):
    assert judge_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
