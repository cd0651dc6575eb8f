"""Token ids of many texts at once, from the ids of their distinct words."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words that a worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Punctuation whose ids don't depend on the letter or digit before it.
CLOSING = ".,;:!?"
#: A mark between words that are tokenized together.
BAR = "|"


class WordIds:
    """Ids of whole texts, for tokenizers that drop white space and never join words across it.

    A word with closing punctuation is two entries of one growing list of ids, any other
    word is one entry and the empty one; ``words`` holds both places in one number.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.bar = self._tokenized([BAR])[0]
        self._forget()

    def _forget(self) -> None:
        self.entries = {"": 0}
        self.words = {"": 0}
        self.ids = np.zeros(0, np.uint32)
        self.starts = self.ends = np.zeros(1, np.int64)

    def _tokenized(self, texts: list[str]) -> list[list[int]]:
        return [text.ids for text in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _add(self, entries: list[str], ids: list[int], ends: np.ndarray, gap: int) -> None:
        """Append entries whose ids stand one after another, with ``gap`` ids between them."""
        self.entries.update(zip(entries, range(len(self.starts), len(self.starts) + len(entries))))
        ends = ends + len(self.ids)
        self.starts = np.concatenate([self.starts, [len(self.ids)], ends[:-1] + gap])
        self.ends = np.concatenate([self.ends, ends])
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])

    def _learn(self, words: list[str]) -> None:
        """Find the ids of new words; a hundred share a text with bars between them, which is faster than a text each."""
        bare = [word.rstrip(CLOSING) for word in words]
        bare = [b if b and b[-1].isalnum() and b[-1] < "ɐ" else word for b, word in zip(bare, words)]
        closing = [word[len(b) :] for b, word in zip(bare, words)]
        new = [entry for entry in {*bare, *closing} if entry not in self.entries]
        barred = [entry for entry in new if BAR in entry or len(self.bar) != 1]
        if barred:
            ids = self._tokenized(barred)
            self._add(barred, list(chain.from_iterable(ids)), np.cumsum([len(i) for i in ids]), 0)
            new = [entry for entry in new if entry not in self.entries]
        if new:
            texts = [f" {BAR} ".join([*new[at : at + 100], ""]) for at in range(0, len(new), 100)]
            ids = list(chain.from_iterable(self._tokenized(texts)))
            self._add(new, ids, np.flatnonzero(np.array(ids, np.uint32) == self.bar[0]), 1)
        first, second = (np.fromiter(map(self.entries.__getitem__, part), np.int64, len(words)) for part in (bare, closing))
        self.words.update(zip(words, (first << 32 | second).tolist()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` one after another, and how many each text has; a null text has none."""
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()).fill_null(""))
        each = words.flatten().dictionary_encode()
        distinct = each.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        self._learn([word for word in distinct if word not in self.words])
        pairs = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))[each.indices.to_numpy()]
        entries = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1).ravel()
        starts, sizes = self.starts[entries], (self.ends - self.starts)[entries]
        before = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts - before[:-1], sizes) + np.arange(before[-1])
        return self.ids[places], np.diff(before[2 * (words.offsets.to_numpy() - words.offsets[0].as_py())])


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One tokenizer for all tasks of a worker process, with the words it has learned."""
    return WordIds(definition)
