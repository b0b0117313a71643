"""Token ids of whole texts, encoded inside tasks with a cache of words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_FILE = "byte_bpe_50k.json"
KNOWN_WORDS = 500_000
KNOWN_CHARS = 64
BATCH_CHARS = 2_000_000
_SPACE_FIRST = re.compile(r" \s")
_SPACE_LAST = [chr(code) + " " for code in range(0x3001) if chr(code).isspace() and chr(code) != " "]
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_ENDINGS = ".,;:!?"
_SPACE_SIGN = "\u0120"  # how a byte-level vocabulary writes a space


def ship_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Send a tokenizer file's content to the executors, which then need no copy of the file.

    ``path`` defaults to the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names.
    """
    return spark.sparkContext.broadcast(Path(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)).read_text())


class _Words(dict):
    """Token ids by word. A word met for the first time gets an empty place, and all places are filled later together."""

    def __init__(self) -> None:
        self.unfilled: dict[str, bytearray] = {}

    def __missing__(self, word: str) -> bytearray:
        place = self[word] = self.unfilled[word] = bytearray()
        return place

    def take_unfilled(self) -> dict[str, bytearray]:
        taken, self.unfilled = self.unfilled, {}
        return taken

    def keep(self, filled: dict[str, bytearray]) -> None:
        """Keep filled places for later texts, but for long words, which could fill the memory."""
        for word, place in filled.items():
            if len(word) <= KNOWN_CHARS:
                self[word] = bytes(place)
            else:
                del self[word]


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins characters across a single space between two other characters, and
    the space goes with the word after it. Texts can thus be cut there, and the ids of the parts put
    together, without changing the result. Likewise a run of punctuation after a letter or digit.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.starts_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts_with_space[[number for token, number in vocabulary.items() if token.startswith(_SPACE_SIGN)]] = True
        self.spaced, self.bare = _Words(), _Words()

    def _encode_each(self, places: dict[str, bytearray], lead: str) -> None:
        words = list(places)
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            found = self.tokenizer.encode_batch_fast([lead + w for w in part], add_special_tokens=False)
            for word, encoding in zip(part, found, strict=True):
                places[word] += array("I", encoding.ids).tobytes()

    def _encode_spaced(self, places: dict[str, bytearray]) -> None:
        """Encode words after a space, many as one text: there, a word's ids begin where an id begins with a space."""
        words = [w for w in places if w and " " not in w and not w[0].isspace() and not w[-1].isspace()]
        rest = places if len(words) < len(places) else {}
        for start in range(0, len(words), 10_000):
            part = words[start : start + 10_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            limits = [*(4 * np.flatnonzero(self.starts_with_space[ids])).tolist(), ids.nbytes]
            if len(limits) != len(part) + 1:
                rest = places
                continue
            data = ids.tobytes()
            for word, begin, end in zip(part, limits, limits[1:], strict=False):
                places[word] += data[begin:end]
        self._encode_each({word: place for word, place in rest.items() if not place}, " ")

    def _fill(self) -> None:
        """Encode all words met since the last call; those that end in punctuation are put together from two parts."""
        whole, ended = self.spaced.take_unfilled(), {}
        for word in list(whole):
            stem = word.rstrip(_ENDINGS)
            if len(stem) < len(word) and stem[-1:].isalnum():
                ended[word] = (whole.pop(word), self.spaced[stem], self.bare[word[len(stem) :]])
        whole |= self.spaced.take_unfilled()
        bare = self.bare.take_unfilled()
        self._encode_spaced(whole)
        self._encode_each(bare, "")
        for place, stem, end in ended.values():
            place += stem
            place += end
        self.spaced.keep(whole)
        self.spaced.keep({word: parts[0] for word, parts in ended.items()})
        self.bare.keep(bare)

    def forget(self) -> None:
        """Free the memory of all words met so far."""
        self.spaced, self.bare = _Words(), _Words()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.spaced) + len(self.bare) > KNOWN_WORDS:
            self.forget()
        spaced, found = self.spaced.__getitem__, []
        for text in texts:
            uneven = _SPACE_FIRST.search(text) or any(map(text.__contains__, _SPACE_LAST))  # a space beside other white space
            words = _SINGLE_SPACE.split(text) if uneven else text.split(" ")
            first = self.bare[words[0]]
            del words[0]
            found.append([first, *map(spaced, words)])
        self._fill()
        return list(map(b"".join, found))


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """This worker's encoder. Loading it takes longer than a short task, so it stays for later ones."""
    return WordEncoder(definition)


def encoded(batches: Iterator[pd.DataFrame], tokenizer: Broadcast, end_id: int) -> Iterator[tuple[object, bytes]]:
    """Each row's ``doc_id`` and its text's ids with ``end_id`` after them; null text counts as empty.

    The encoder's words are freed at the end: an executor may keep more idle workers than it runs tasks.
    """
    encoder = word_encoder(tokenizer.value)
    end = array("I", [end_id]).tobytes()
    try:
        for batch in batches:
            ids, texts = batch["doc_id"].tolist(), [t or "" for t in batch["text"]]
            start = chars = 0
            for stop, text in enumerate(texts, 1):
                chars += len(text)
                if chars >= BATCH_CHARS or stop == len(texts):
                    yield from zip(ids[start:stop], (x + end for x in encoder.encode(texts[start:stop])), strict=True)
                    start, chars = stop, 0
    finally:
        encoder.forget()
