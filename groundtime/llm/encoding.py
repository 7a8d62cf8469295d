"""Encoding text with a published tokenizer, one distinct word at a time.

The tokenizer splits at white space before anything else, so the ids of a text are those of its
words in order. Most words of a corpus repeat: each is encoded once and looked up afterwards,
which is several times faster than encoding whole texts and gives the same ids.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain, islice

import numpy as np

#: Distinct words remembered by a worker before it starts afresh; this bounds memory, not results.
REMEMBERED = 1_200_000


class Numbers(dict):
    """Numbers each new word in order of first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Token ids of texts under a tokenizer file whose first rule is to split at white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # such a tokenizer gives words in either case the same ids, so each is encoded only once
        self.folds_case = "Lowercase()" in str(self.tokenizer.normalizer)
        self.forget()

    def forget(self) -> None:
        self.numbers = Numbers()
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def learn(self) -> None:
        """Encode the words numbered since the last call."""
        new = [w.decode("utf-8", "replace") for w in islice(self.numbers, len(self.ends) - 1, None)]
        if new:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.uint32, sizes.sum())
            self.ids = np.concatenate([self.ids, flat])
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])

    def words(self, texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words of ``texts``, each encoded, and where each text's words end."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        split = [(text or b"").lower().split() if self.folds_case else (text or b"").split() for text in texts]
        ends = np.cumsum(np.fromiter(map(len, split), np.int64, len(split)))
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64,
                              ends[-1] if len(ends) else 0)
        self.learn()
        return numbers, ends

    def lengths(self, texts: Sequence[bytes | None]) -> np.ndarray:
        """The number of ids of each text (UTF-8; null counts as empty)."""
        numbers, ends = self.words(texts)
        counted = np.concatenate([[0], np.cumsum(self.ends[numbers + 1] - self.ends[numbers])])
        return np.diff(counted[np.concatenate([[0], ends])])

    def encode(self, texts: Sequence[bytes | None]) -> list[np.ndarray]:
        """The ids of each text."""
        numbers, ends = self.words(texts)
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ids_before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ids_before[:-1], sizes) + np.arange(ids_before[-1])]
        return np.split(ids, ids_before[ends])[:-1]


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)
