"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each block is described by the tags,
classes and ids around it and by its words, both hashed, and a bidirectional
LSTM reads the whole sequence before it decides on any block. The model learns
here: pages whose markup names its parts give the labels, and altered copies
of them teach it other ways to mark the same parts.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that the model learns from at most, and passes over them.
TRAINING_PAGES, EPOCHS = 240, 14
PATH_BUCKETS, WORD_BUCKETS, HIDDEN = 96, 32, 24
#: Comments, tags and declarations. A quote counts only as the start of an attribute's value.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*)>?|<[!?][^>]*>", re.S)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is no text of the page.
HIDDEN_ELEMENTS = {"script", "style", "template", "noscript", "svg", "iframe", "textarea", "select", "object"}
#: Those that run to the end of the page if they are never closed; of the others, only the tag itself is left out.
RAW_ELEMENTS = {"script", "style", "noscript", "iframe", "textarea"}
#: Elements that stand inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
          "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements and names for the article and for what surrounds it, used to label and to alter training pages.
MAIN_ELEMENTS, MAIN_NAMES = {"article", "main"}, ["content", "post", "entry-content", "article-body", "story", "text"]
OTHER_ELEMENTS = {"nav", "aside", "footer", "form", "title", "head", "button", "dialog"}
OTHER_NAMES = ["ad", "ads", "advert", "banner", "sponsored", "promo", "menu", "navigation", "breadcrumbs", "sidebar", "widget", "related",
               "header", "masthead", "footer", "notice", "cookie-notice", "cookie-banner", "consent", "newsletter", "subscribe", "share",
               "login", "search", "comments", "comment", "reader-comments", "replies", "copyright", "legal", "popup"]


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: float


def page_blocks(page: str) -> list[Block]:
    """Text blocks in page order; white space is single, references are decoded, empty blocks are left out."""
    found, stack, parts, at, linked, size = [], [("html", ())], [], 0, 0, 0
    path: tuple[str, ...] | None = None

    def close() -> None:
        nonlocal linked, size, path
        if not parts:
            return
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            if path is None:
                path = tuple(x for name, names in stack for x in (name, *names) if name not in INLINE)
            found.append(Block(text, path, linked / max(size, 1)))
        parts.clear()
        linked = size = 0

    def add(text: str) -> None:
        nonlocal linked, size
        parts.append(text)
        size += len(text)
        linked += len(text) * (stack[-1][0] == "a")

    while at < len(page):
        mark = MARKUP.search(page, at)
        if mark is None:
            add(page[at:])
            break
        if mark.start() > at:
            add(page[at:mark.start()])
        at = mark.end()
        name = (mark[2] or "").lower()
        if not name:
            continue
        if name in HIDDEN_ELEMENTS:
            if not mark[1] and not mark[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if name in RAW_ELEMENTS else at
            continue
        if name not in INLINE:
            close()
            path = None
        elif name == "br":
            parts.append(" ")
        if mark[1]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in VOID and not mark[3].endswith("/"):
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option"):
                # These end where the next one begins.
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] not in INLINE), 0)
                if depth and stack[depth][0] == name:
                    del stack[depth:]
            names = NAMES.findall(mark[3]) if "=" in mark[3] else ()
            stack.append((name, tuple(f".{x}" for n in names for x in "".join(n).lower().split())))
    close()
    return found


@lru_cache(20_000)
def path_buckets(path: tuple[str, ...]) -> list[int]:
    """Buckets of a path's elements and names. Names count by their parts too: cookie-banner is also cookie and banner."""
    tokens = {t for x in path for t in (x, *("." + y for y in re.split(r"[-_]", x[1:]) if x[0] == "."))}
    return [zlib.crc32(t.encode()) % PATH_BUCKETS for t in tokens]


def features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: hashed path, hashed words, length, and the share of linked text."""
    n = len(blocks)
    path = np.zeros((n, PATH_BUCKETS))
    buckets = [path_buckets(b.path) for b in blocks]
    path[np.repeat(np.arange(n), [len(b) for b in buckets]), [x for b in buckets for x in b]] = 1
    counts = np.array([b.text.count(" ") + 1 for b in blocks], int)
    words = np.array(" ".join(b.text for b in blocks).split(" "), dtype=object)[: counts.sum()]
    hashed = pd.util.hash_array(words, categorize=False) % WORD_BUCKETS
    word = np.bincount(np.repeat(np.arange(n), counts) * WORD_BUCKETS + hashed.astype(int), minlength=n * WORD_BUCKETS).reshape(n, -1)
    ends = np.array([b.text[-1] in ".!?…" for b in blocks], float) if n else np.zeros(0)
    return np.column_stack([path, word / np.maximum(counts, 1)[:, None], np.log1p(counts) / 5, [b.linked for b in blocks], ends])


WIDTH = PATH_BUCKETS + WORD_BUCKETS + 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM over blocks with one output for each."""

    def __init__(self, seed: int = 4):
        random = np.random.default_rng(seed)
        scale = lambda *shape: random.standard_normal(shape) / np.sqrt(shape[0])
        self.weights = {f"{k}{d}": scale(size, 4 * HIDDEN) for d in "fb" for k, size in (("x", WIDTH), ("h", HIDDEN))}
        self.weights |= {f"c{d}": np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN) for d in "fb"}
        self.weights |= {"out": scale(2 * HIDDEN), "bias": np.zeros(1)}

    def _pass(self, x: np.ndarray, mask: np.ndarray, d: str, keep: bool):
        """Hidden states in reading order d, and what the way back needs."""
        steps, n = x.shape[:2]
        h, c, out, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.zeros((steps, n, HIDDEN)), []
        drive = x @ self.weights[f"x{d}"] + self.weights[f"c{d}"]
        for t in range(steps) if d == "f" else range(steps - 1, -1, -1):
            z = drive[t] + h @ self.weights[f"h{d}"]
            gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN: 2 * HIDDEN], gates[:, 2 * HIDDEN:]
            m = mask[t][:, None]
            c_new = (f * c + i * new) * m
            if keep:
                kept.append((t, h, c, i, f, o, new, np.tanh(c_new)))
            c, h = c_new, o * np.tanh(c_new) * m
            out[t] = h
        return out, kept

    def chances(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Chance of main text for padded pages, steps by pages."""
        both = np.concatenate([self._pass(x, mask, d, False)[0] for d in "fb"], axis=2)
        return _sigmoid(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        passes = {d: self._pass(x, mask, d, True) for d in "fb"}
        both = np.concatenate([passes[d][0] for d in "fb"], axis=2)
        error = (_sigmoid(both @ self.weights["out"] + self.weights["bias"]) - y) * mask / mask.sum()
        found = {"out": np.einsum("tn,tnh->h", error, both), "bias": np.array([error.sum()])}
        for k, d in enumerate("fb"):
            into = error[:, :, None] * self.weights["out"][k * HIDDEN:(k + 1) * HIDDEN]
            dz_all, dh, dc, wh = np.zeros((*x.shape[:2], 4 * HIDDEN)), 0.0, 0.0, np.zeros((HIDDEN, 4 * HIDDEN))
            for t, h, c, i, f, o, new, tc in reversed(passes[d][1]):
                m = mask[t][:, None]
                dh = (dh + into[t]) * m
                dc = (dc + dh * o * (1 - tc**2)) * m
                dz = np.concatenate([dc * new * i * (1 - i), dc * c * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - new**2)], axis=1)
                dz_all[t], wh = dz, wh + h.T @ dz
                dh, dc = dz @ self.weights[f"h{d}"].T, dc * f
            found |= {f"x{d}": np.einsum("tnw,tnz->wz", x, dz_all, optimize=True), f"h{d}": wh, f"c{d}": dz_all.sum((0, 1))}
        return found

    def learn(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = EPOCHS, rate: float = 0.01) -> None:
        """Adam steps over batches of pages of similar length."""
        random, mean, square, step = np.random.default_rng(5), {}, {}, 0
        order = sorted(range(len(pages)), key=lambda i: len(pages[i][1]))
        batches = [order[k:k + 16] for k in range(0, len(order), 16)]
        for _ in range(epochs):
            for b in random.permutation(len(batches)):
                x, mask = padded([pages[i][0] for i in batches[b]])
                y = padded([pages[i][1][:, None] for i in batches[b]])[0][:, :, 0]
                step += 1
                for name, g in self.gradients(x, mask, y).items():
                    mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                    square[name] = 0.99 * square.get(name, 0) + 0.01 * g**2
                    move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                    self.weights[name] = self.weights[name] - rate * move


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, steps first, and where they have blocks."""
    steps = max(map(len, pages))
    x, mask = np.zeros((steps, len(pages), pages[0].shape[1])), np.zeros((steps, len(pages)))
    for k, page in enumerate(pages):
        x[: len(page), k], mask[: len(page), k] = page, 1
    return x, mask


def _is_main(block: Block) -> bool:
    other = any(x in OTHER_ELEMENTS or x[1:] in OTHER_NAMES and x[0] == "." for x in block.path)
    main = any(x in MAIN_ELEMENTS or x[1:] in MAIN_NAMES and x[0] == "." for x in block.path)
    return main and not other


def training_pages(pages: list[str], seed: int = 6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of pages with a marked article and, for each, of altered copies.

    A copy has more sections around and inside the article, filled with blocks
    of other pages, and other elements or names for the same parts; its labels
    are known from how it was made."""
    random = np.random.default_rng(seed)
    known = [b for b in map(page_blocks, pages) if any(map(_is_main, b))]
    pool, found = [b.text for blocks in known for b in blocks], []
    pick = lambda names: names[random.integers(len(names))]
    swap = {"nav": "menu", "aside": "sidebar", "footer": "footer", "form": "search"}
    for blocks in known:
        labels = [_is_main(b) for b in blocks]
        found.append((features(blocks), np.array(labels, float)))
        for _ in range(3):
            renamed, main = random.random() < 0.6, pick(MAIN_NAMES)
            altered = []
            for block, label in zip(blocks, labels):
                path = block.path
                if renamed:
                    path = tuple(y for x in path for y in (("div", f".{main}") if x in MAIN_ELEMENTS else ("div", f".{swap[x]}") if x in swap else (x,)))
                altered.append((Block(block.text, path, block.linked), label))
            for _ in range(random.integers(1, 5)):
                at, name = int(random.integers(len(altered) + 1)), pick(OTHER_NAMES)
                around = altered[at - 1][0].path if at and random.random() < 0.5 else ("html", "body")
                tag = pick(["div", "div", "section", "aside", "form", "header", "ul", "p"])
                texts = [pick(pool) for _ in range(random.integers(1, 5))]
                linked = float(random.random() < 0.3)
                altered[at:at] = [(Block(t, (*around, tag, f".{name}", *pick([(), ("p",), ("li",), ("h3",)])), linked), False) for t in texts]
            found.append((features([b for b, _ in altered]), np.array([x for _, x in altered], float)))
    return found


def train_labeller(pages: DataFrame, html_col: str = "html", size: int = TRAINING_PAGES) -> Labeller | None:
    """Learns from the ``size`` pages with the smallest hashes; None where none of them marks its article."""
    texts = pages.select(F.col(html_col).cast("string").alias("html")).where("html is not null")
    least = texts.select(F.xxhash64("html").alias("key")).distinct().orderBy("key").limit(size).agg(F.max("key")).first()[0]
    chosen = [] if least is None else texts.where(F.xxhash64("html") <= least).distinct().limit(size).collect()
    examples = training_pages(sorted(r["html"] for r in chosen))
    if not examples:
        return None
    labeller = Labeller()
    labeller.learn(examples)
    return labeller


def main_texts(pages: list[str], labeller: Labeller | None) -> list[str]:
    """Main text of each page; without a model, the markup alone decides."""
    blocks = [page_blocks(p) for p in pages]
    chosen = [np.zeros(0, bool)] * len(pages)
    if labeller is None:
        chosen = [np.array([_is_main(b) for b in page], bool) for page in blocks]
    else:
        order = sorted((i for i in range(len(pages)) if blocks[i]), key=lambda i: len(blocks[i]))
        start = 0
        while start < len(order):
            stop = start + 1
            while stop < len(order) and stop - start < 256 and (stop + 1 - start) * len(blocks[order[stop]]) <= 16384:
                stop += 1
            rows = features([b for i in order[start:stop] for b in blocks[i]])
            ends = np.cumsum([len(blocks[i]) for i in order[start:stop]])
            x, mask = padded(np.split(rows, ends[:-1]))
            chances = labeller.chances(x, mask)
            for k, i in enumerate(order[start:stop]):
                chosen[i] = chances[: len(blocks[i]), k] >= 0.5
            start = stop
    return ["\n".join(b.text for b, main in zip(page, keep) if main) for page, keep in zip(blocks, chosen)]


def extract_text(pages: DataFrame, labeller: Labeller | None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` for every row; null and empty pages have an empty text. Other columns are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = main_texts([p or "" for p in part.column(2).to_pylist()], labeller)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                                                 ["page_id", "url", "text", "n_chars"])

    columns = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), F.col(html_col).cast("string").alias("html"))
    return columns.mapInArrow(run, "page_id long, url string, text string, n_chars long")
