"""Exact token ids of whole texts at the speed of distinct words.

A byte-level BPE tokenizer encodes every word of a text on its own, and most
words of a corpus repeat. A batch of texts is therefore split at blanks and
line ends, and only words not seen before go to the tokenizer. The ids are
those of ``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Printable ASCII and accented Latin-1 letters: unchanged by NFC, lower-cased
#: letter by letter, without white space.
PLAIN_WORD = r"^[!-~À-ÖØ-öø-ÿ]+$"
#: The tokenizer file's own split pattern for lower-case words of such characters, and the end of a word.
WORD_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+|\n")
#: Text that goes through one step at a time, in UTF-8 bytes.
STEP_BYTES = 6 << 20
#: Distinct words, and distinct parts of words, remembered between steps; their memory starts anew beyond.
REMEMBERED = 600_000
#: Stands for the end of a word among the ids of its parts; no vocabulary has so many entries.
WORD_END = 2**32 - 1


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start+1, ... of every span, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def slices(texts: pa.Array, step_bytes: int = STEP_BYTES):
    """Consecutive slices of a string array of about ``step_bytes`` each, at least one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + step_bytes, "right")))
        yield start, texts.slice(start, stop - start)
        start = stop


class WordEncoder:
    """Encodes arrays of texts with the tokenizer file at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        #: Control strings of the tokenizer file have ids of their own wherever they stand in a text.
        self.control = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.accented = str.maketrans({c: to_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xDF, 0x100))})
        self._forget_parts()
        self._forget_words()
        self.splits_like_this = self._same_split()

    def _same_split(self) -> bool:
        """Whether the file's own rules agree with WORD_PARTS on a probe text."""
        probe = "It's THEY'LL x1y22 a,b!? Ünï ßÿ (c) ''s 'da-d'd <|odd|> ~_~ É'M"
        try:
            ids = self._plain_ids(probe.split(" "))[0].tolist()
        except Exception:  # a model that doesn't take single words of mapped bytes
            return False
        return ids == self.tokenizer.encode(probe, add_special_tokens=False).ids

    def _forget_parts(self) -> None:
        self.parts: dict[str, bytes] = {"\n": array("I", [WORD_END]).tobytes()}

    def _forget_words(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _plain_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of words that match PLAIN_WORD, and the number of ids for each."""
        known, tokenize = self.parts, self.tokenizer.model.tokenize
        parts = WORD_PARTS.findall("".join(f"{w}\n" for w in words).lower())
        if len(known) > REMEMBERED:
            self._forget_parts()
            known = self.parts
        for part in set(parts).difference(known):
            letters = part if part.isascii() else part.translate(self.accented)
            known[part] = array("I", [t.id for t in tokenize(letters)]).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.uint32)
        inside = ids != WORD_END
        return ids[inside], np.diff(np.flatnonzero(~inside), prepend=-1) - 1

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Remembers the ids of distinct words; returns where each one stands."""
        plain = pc.match_substring_regex(words, PLAIN_WORD) if self.splits_like_this else pa.array(np.zeros(len(words), bool))
        if self.control:
            plain = pc.and_not(plain, pc.match_substring_regex(words, self.control))
        plain, words = plain.to_numpy(zero_copy_only=False), words.to_numpy(zero_copy_only=False)
        easy, hard = words[plain].tolist(), words[~plain].tolist()
        easy_ids, easy_lengths = self._plain_ids(easy)
        hard_ids = [e.ids for e in self.tokenizer.encode_batch_fast(hard, add_special_tokens=False)]
        lengths = np.append(easy_lengths, np.fromiter(map(len, hard_ids), np.int64, len(hard)))
        places = np.arange(len(self.starts), len(self.starts) + len(lengths))
        self.index.update(zip(chain(easy, hard), places.tolist()))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.ids = np.concatenate([self.ids, easy_ids, np.fromiter(chain.from_iterable(hard_ids), np.uint32)])
        at = np.zeros(len(words), np.int64)
        at[plain], at[~plain] = places[:len(easy)], places[len(easy):]
        return at

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Flat uint32 ids of all texts in order and the number of ids for each; null counts as empty."""
        lists = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.index) + len(words) > REMEMBERED:
            self._forget_words()
        at = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        new = np.flatnonzero(at < 0)
        if len(new):
            at[new] = self._learn(coded.dictionary.take(pa.array(new)))
        at = at[coded.indices.to_numpy()]
        per_word = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return self.ids[spans(self.starts[at], per_word)], np.diff(ends[bounds.astype(np.int64)])


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a Python worker: later tasks of the worker find the words of earlier ones."""
    return WordEncoder(path)
