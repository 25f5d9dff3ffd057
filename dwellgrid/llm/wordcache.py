"""Exact tokenisation of whole texts through a cache of their words.

The supported vocabularies split a text at white space before they merge
characters, so the ids of a text are the ids of its words, one after another.
A corpus repeats most of its words: each distinct word goes through the
tokenizer once per Python worker, and texts are put together from arrays.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: White space as Unicode defines it, which is how the vocabularies' own patterns read "\s".
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: White space whose split depends on its neighbours, or the sign that stands for a mark without a space before it.
_WHOLE = f"^[{_SPACE}]|[{_SPACE}][{_SPACE}]|\x01"
#: A word's end before a full stop or comma, where both vocabularies split.
_WORD_END = r"([^\PL\x{130}])([,.])"

#: Distinct words held before the cache starts afresh; bounds a worker's memory to about 250 MB.
MAX_WORDS = 1_000_000
#: Bytes of text encoded at once.
SLICE_BYTES = 4 << 20


class Slots(dict):
    """Numbers words in order of first sight and notes the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        slot = self[word] = len(self)
        self.new.append(word)
        return slot


class WordCache:
    """``encode`` equals the tokenizer's own result for whole texts, special tokens not added.

    The strings of special tokens inside a text are ordinary text; a null text is empty.
    """

    def __init__(self, path: str, max_words: int = MAX_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.max_words = max_words
        self.drops_space = not self._direct([" "])[0].size
        self.lowers = self._direct(["A"])[0].tolist() == self._direct(["a"])[0].tolist()
        self._clear()

    def _clear(self) -> None:
        self.slots = Slots()
        self.ids = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 18, np.int64)
        self.length = np.zeros(1 << 18, np.int64)
        self.used = 0

    def _direct(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self) -> None:
        """Encodes the words that are new since the last call."""
        new, self.slots.new = self.slots.new, []
        first = len(self.slots) - len(new)
        while len(self.slots) > len(self.start):
            self.start = np.concatenate([self.start, np.zeros_like(self.start)])
            self.length = np.concatenate([self.length, np.zeros_like(self.length)])
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            if not self.drops_space:  # a word stands behind a space, but for the first of a line
                some = [w.lstrip("\x01") if w[:1] in ("\n", "\x01") else f" {w}" for w in some]
            each = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            length = np.fromiter(map(len, each), np.int64, len(each))
            flat = np.fromiter(itertools.chain.from_iterable(each), np.uint32, int(length.sum()))
            while self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            here = slice(first + at, first + at + len(some))
            self.ids[self.used : self.used + len(flat)] = flat
            self.start[here] = self.used + np.cumsum(length) - length
            self.length[here] = length
            self.used += len(flat)

    def _encode(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.slots) > self.max_words:
            self._clear()
        if self.drops_space:
            # A word's end is its end with or without a space, and so more words are alike.
            lines = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), _WORD_END, r"\1 \2")
            lines = pc.ascii_lower(lines) if self.lowers else lines
        else:  # each text starts as a line does; the line feed's id goes again below
            lines = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " \n"), r"\A", "\n")
            lines = pc.replace_substring_regex(lines, _WORD_END, "\\1 \x01\\2")
        words = pc.split_pattern(lines, " ")
        ends = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        self._learn()
        slots = slots[coded.indices.to_numpy()]
        length = self.length[slots]
        after = np.r_[0, np.cumsum(length)]
        ids = self.ids[np.repeat(self.start[slots] - after[:-1], length) + np.arange(after[-1])]
        skip = 0 if self.drops_space else 1
        return [ids[a + skip : b] for a, b in zip(after[ends[:-1]], after[ends[1:]])]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            before = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
            part = texts.slice(at, to - at)
            at = to
            if self.drops_space:
                yield from self._encode(part)
                continue
            # How a run of white space splits depends on all of it, so such texts go through the tokenizer whole.
            runs = pc.match_substring_regex(part, _WHOLE).to_numpy(zero_copy_only=False)
            plain = iter(self._encode(part.filter(pa.array(~runs))) if not runs.all() else [])
            for text, run in zip(part, runs):
                yield self._direct([text.as_py()])[0] if run else next(plain)


@functools.lru_cache(maxsize=2)
def word_cache(path: str) -> WordCache:
    """One cache for each worker process and vocabulary file."""
    return WordCache(path)
