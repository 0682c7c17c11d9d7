"""Token ids of many texts at once, for tokenizers that drop white space.

Such a tokenizer treats the words of a text one by one, and lower-cased words
repeat: each different one is given to it once per worker, and texts are put
together from the stored ids.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from fitcast.llm.words import LOWER, SPACES, hash_pieces, text_runs

#: Stored words of a worker; beyond it the store starts anew.
MOST_WORDS = 2_000_000

_BYTES = np.arange(256)
_LETTER = np.isin(_BYTES, np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8))
_MARK = (_BYTES < 128) & ~_LETTER & ~SPACES
#: An apostrophe may belong to the letters after it, as in 's.
_OWN_MARK = _MARK & (_BYTES != ord("'"))


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words, cut between ASCII letters or digits and marks, and where each row's begin."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside, letter = ~SPACES[data], _LETTER[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = (inside[1:] != inside[:-1]) | (letter[:-1] & _MARK[data[1:]]) | (_OWN_MARK[data[:-1]] & letter[1:])
    edge[offsets] = True
    edges = np.flatnonzero(edge)
    kept = inside[edges[:-1]]
    starts = edges[:-1][kept]
    return starts, edges[1:][kept], np.searchsorted(starts, offsets)


class WordTokenizer:
    """Ids of texts, equal to those that the tokenizer gives whole texts."""

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.model = Tokenizer.from_str(model)
        self.special = [t.content.encode() for t in self.model.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.limits = np.zeros(1 << 16, np.int64)  # where the ids of each stored word end
        self.used = 0

    def _store(self, hashes: list[int], words: list[str], letters: bool) -> None:
        """Encode new words; one of ``letters`` only is one word to the tokenizer too, which is quicker with a text."""
        found = self.model.encode(" ".join(words) if letters else words, is_pretokenized=not letters,
                                  add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words)) if found.ids else np.zeros(len(words))
        upto, count = self.used + len(found.ids), len(self.places) + len(words)
        if upto > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(upto, np.uint32)])
        if count + 1 > len(self.limits):
            self.limits = np.concatenate([self.limits, np.zeros(count + 1, np.int64)])
        self.ids[self.used:upto] = found.ids
        self.limits[len(self.places) + 1:count + 1] = self.used + np.cumsum(sizes)
        self.places.update(zip(hashes, range(len(self.places), count)))
        self.used = upto

    def _run(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a run of texts, and where each text's begin."""
        data = LOWER[data]
        starts, ends, bounds = word_pieces(data, offsets)
        distinct, first, inverse = np.unique(hash_pieces(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.places) > MOST_WORDS:
            self.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.places]
        words = [data[starts[j]:ends[j]].tobytes().decode() for j in first[new].tolist()]
        for letters in (True, False):
            part = [i for i, word in enumerate(words) if word.lower().isalpha() == letters]
            if part:
                self._store([keys[new[i]] for i in part], [words[i] for i in part], letters)
        places = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[inverse]
        begins = self.limits[places]
        sizes = self.limits[places + 1] - begins
        upto = np.append(0, np.cumsum(sizes))
        return self.ids[np.repeat(begins - upto[:-1], sizes) + np.arange(upto[-1])], upto[bounds]

    def encode(self, texts: pa.Array):
        """The ids of each text in turn; a null text has none."""
        for first, after, data, offsets in text_runs(texts):
            raw = data.tobytes()
            if any(s in raw for s in self.special):  # their own tokens may span marks and letters
                for text in texts[first:after].to_pylist():
                    yield np.array(self.model.encode(text or "", add_special_tokens=False).ids, np.uint32)
                continue
            ids, bounds = self._run(data, offsets)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordTokenizer:
    """One tokenizer, given by the content of its file, for all tasks of a worker."""
    return WordTokenizer(model)
