"""Encoding whole texts with a public tokenizer, each distinct word once per worker.

Byte-pair tokenizers split a text at spaces and line breaks before they merge
anything, so a text's ids are those of its words in order.  Words repeat far more
often than texts: a batch is cut into words, its distinct words are looked up in
a bounded cache, and only unknown ones reach the tokenizer.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gigloom.llm.hashing import slabs

CACHED_WORDS = 400_000
SLAB_BYTES = 8 << 20
# Words encoded in one text; the tokenizer takes longer per word in long texts.
GROUP_WORDS = 100
_CUT = "\x01"
_END = "\x02"
# Two white-space characters in a row, where a tokenizer that keeps spaces may join them.
_SPACE = r"[\t\n\v\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
# A comma or full stop that ends a word; behind a letter or digit, tokenizers always part it from the word.
_WORD_END = r"([\pL\pN])([.,][ \n])"
_DIRECT = f"{_SPACE}{_SPACE}|[{_CUT}{_END}]"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class TextEncoder:
    """Token ids of texts, equal to those of encoding each text whole; the name of a special token gives its id."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = self._ids(" a") != self._ids("a")
        self.folds_case = self._ids("A") == self._ids("a")
        # Texts that are not read word by word: a special token's name may stand anywhere, also across words.
        names = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.direct = "|".join([_DIRECT if self.keeps_spaces else f"[{_CUT}{_END}]", *(f"(?i:{name})" for name in names)])
        self.end_ids = self._ids(f"\n{_END}\n") if self.keeps_spaces else self._ids(_END)
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.codes: dict[str, int] = {}
        self.ids = np.zeros(0, self.dtype)
        self.starts = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _trim(self) -> None:
        """Keep the half of the cache that most slabs have used."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:CACHED_WORDS // 2])
        words = np.array(list(self.codes), object)[kept]
        self.codes = dict(zip(words.tolist(), range(len(kept))))
        self.ids = self.ids[ragged_take(self.starts[kept], self.lengths[kept])]
        self.lengths, self.uses = self.lengths[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.lengths) - self.lengths

    def _add(self, words: list[str], ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.codes.update(zip(words, range(len(self.starts), len(self.starts) + len(words))))
        self.starts = np.r_[self.starts, starts + len(self.ids)]
        self.lengths = np.r_[self.lengths, lengths]
        self.uses = np.r_[self.uses, np.zeros(len(words), np.int64)]
        self.ids = np.r_[self.ids, ids]

    def _learn(self, words: list[str]) -> None:
        """Encode unknown words, many in one text with a mark after each."""
        gap = f"\n{_END}\n" if self.keeps_spaces else f" {_END} "
        groups = (words[k:k + GROUP_WORDS] for k in range(0, len(words), GROUP_WORDS))
        flat = np.concatenate([np.asarray(
            self.tokenizer.encode_batch_fast([gap.join(g) + gap], add_special_tokens=False)[0].ids, self.dtype) for g in groups])
        # The mark's own id stands nowhere else, as words that hold the mark are encoded apart.
        middle = self.end_ids[len(self.end_ids) // 2]
        margin = len(self.end_ids) // 2
        marks = np.flatnonzero(flat == middle)
        if len(marks) != len(words):
            raise ValueError("the tokenizer joins words across spaces")
        starts = np.r_[0, marks[:-1] + 1 + margin]
        self._add(words, flat, starts, marks - margin - starts)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self.codes) > CACHED_WORDS:
            self._trim()
        texts = pc.replace_substring_regex(texts, _WORD_END, f"\\1{_CUT if self.keeps_spaces else ' '}\\2")
        if self.folds_case:
            # Only after a replacement: of a slice whose offsets don't begin at zero, this function spoils the offsets.
            texts = pc.ascii_lower(texts)
        if self.keeps_spaces:
            texts = pc.replace_substring(pc.replace_substring(texts, " ", f"{_CUT} "), "\n", f"{_CUT}\n{_CUT}")
            parts = pc.split_pattern(texts, _CUT)
        else:
            parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = pc.dictionary_encode(parts.flatten())
        known = words.dictionary.to_pylist()
        # A line break alone would be read together with the mark's own breaks.
        if "\n" not in self.codes and self.keeps_spaces:
            own = np.asarray(self._ids("\n"), self.dtype)
            self._add(["\n"], own, np.zeros(1, np.int64), np.array([len(own)]))
        new = [w for w in known if w not in self.codes]
        if new:
            self._learn(new)
        codes = np.fromiter(map(self.codes.__getitem__, known), np.int64, len(known))
        self.uses[codes] += 1
        at = codes[words.indices.to_numpy(zero_copy_only=False)]
        lengths = self.lengths[at]
        ids = self.ids[ragged_take(self.starts[at], lengths)]
        ends = np.r_[0, np.cumsum(lengths)]
        return ids, ends[np.asarray(parts.offsets) - parts.offsets[0].as_py()]

    def _slab(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of each."""
        direct = pc.match_substring_regex(texts, self.direct).to_numpy(False)
        if not direct.any():
            ids, offsets = self._by_words(texts)
            return ids, np.diff(offsets)
        ids, offsets = self._by_words(texts.filter(pa.array(~direct)))
        whole = self.tokenizer.encode_batch_fast(texts.filter(pa.array(direct)).to_pylist(), add_special_tokens=False)
        whole = [np.asarray(e.ids, self.dtype) for e in whole]
        counts = np.zeros(len(texts), np.int64)
        counts[~direct], counts[direct] = np.diff(offsets), [len(x) for x in whole]
        starts = np.zeros(len(texts), np.int64)
        starts[~direct] = offsets[:-1]
        starts[direct] = len(ids) + np.cumsum(counts[direct]) - counts[direct]
        return np.concatenate([ids, *whole])[ragged_take(starts, counts)], counts

    def encode(self, column, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a string column (null: empty) in a row, and n + 1 offsets; ``end_id`` follows each text."""
        texts = column.cast(pa.large_string()).fill_null("")
        sizes = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]
        parts = [self._slab(texts.slice(a, b - a)) for a, b in slabs(sizes, SLAB_BYTES)]
        ids = np.concatenate([np.zeros(0, self.dtype), *(x for x, _ in parts)])
        ends = np.cumsum(np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)]))
        if end_id is not None:
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
        return ids, np.r_[0, ends].astype(np.int64)


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a vocabulary file."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
