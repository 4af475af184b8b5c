"""Token ids of whole texts, exactly as the tokenizers library gives them, at the cost of one encoding per word."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from bidlens.llm.words import WordCodes, gather_runs

# Words whose ids a worker remembers; beyond that it starts anew.
CACHED_WORDS = 1_400_000
_MARKS = ".,;:!?"


def _byte_letters() -> dict[int, str]:
    """Byte-level models write a byte as its Latin-1 character if that is visible, else as the next letter from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + n) for n, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts with the tokenizer in ``path``, without adding special tokens.

    Where the tokenizer drops white space and never joins what stands on either side of it, each
    distinct word is encoded once.  A few probes at the start find out whether that holds, whether
    letter case matters, and whether a plain word can go straight to the tokenizer's model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        ids = self._ids
        self.by_word = all(ids(a + gap + b) == ids(a) + ids(b) for a, b in (("ab", "cd"), ("x.", "12"), ("é", "'s")) for gap in (" ", "\n", " \t "))
        self.folds = ids("QWERTY Az") == ids("qwerty az")
        self.letters = _byte_letters()
        self.mark_ids: dict[str, list[int]] = {}
        plain = ("qzx", "the", "internationalisation", "garçon", "ñandú", "straße", "œuvrežď")
        self.direct = self.by_word and all(self._model(w) == ids(w) and ids(w + m) == ids(w) + ids(m) for w in plain for m in (".", ",", "?!", "!!"))
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [t.content.lower().encode() for t in added]
        self._forget()

    def _forget(self) -> None:
        self.codes, self.flat = WordCodes(), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _model(self, word: str) -> list[int]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.tokenizer.model.tokenize(word)]

    def _words(self, words: list[bytes]) -> list[list[int]]:
        """The ids of each word."""
        if not self.direct:
            return [self._ids(w.decode()) for w in words]
        tokenize, letters, marks, out = self.tokenizer.model.tokenize, self.letters, self._marks, []
        for text in map(bytes.decode, words):
            stem = text if text.isalpha() else text.rstrip(_MARKS)
            if stem.isascii() and stem.isalpha() and stem.islower():
                ids = [t.id for t in tokenize(stem)]
            # Up to U+017F letters are single code points whose case and composition are settled.
            elif stem.isalpha() and stem.islower() and max(stem) < "\u0180":
                ids = [t.id for t in tokenize(stem.encode().decode("latin-1").translate(letters))]
            else:
                out.append(self._ids(text))
                continue
            out.append(ids if stem is text else ids + marks(text[len(stem) :]))
        return out

    def _marks(self, marks: str) -> list[int]:
        if marks not in self.mark_ids:
            if len(self.mark_ids) >= 10_000:
                self.mark_ids.clear()
            self.mark_ids[marks] = self._ids(marks)
        return self.mark_ids[marks]

    def _fold(self, text: bytes) -> bytes:
        low = text.lower()  # A-Z only, as these are bytes
        return text if any(s in low for s in self.special) else low

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if not self.by_word:
            ids = [self._ids(t.decode()) for t in texts]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes
        if len(self.codes) > CACHED_WORDS:
            self._forget()
        documents = [(self._fold(t) if self.folds else t).split() for t in texts]
        codes = self.codes.encode(documents)
        fresh = self._words(self.codes.take_fresh())
        if fresh:
            sizes = np.fromiter(map(len, fresh), np.int64, len(fresh))
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(fresh), np.uint32, int(sizes.sum()))])
        sizes = self.sizes[codes]
        so_far = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(list(map(len, documents)), dtype=np.int64))]
        return self.flat[gather_runs(self.starts[codes], sizes)], np.diff(so_far)

    def count(self, text: bytes) -> int:
        """The number of ids of a short text; new words are not remembered, so nothing grows."""
        words = (self._fold(text) if self.folds else text).split()
        codes = map(self.codes.get, words)
        return sum(len(self._words([w])[0]) if c is None else int(self.sizes[c]) for w, c in zip(words, codes))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    return TextEncoder(path)
