"""Token ids of whole texts with the `tokenizers` library, each word encoded once per worker.

For word-level BPE files that lower-case the text, drop white space and never join characters
across it. A text is then the concatenation of its space-separated words, so the ids of a word
can be kept and reused: the result equals `encode(text, add_special_tokens=False)`.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ordgap.llm.kept import kept

KEPT_WORDS = 600_000
LONGEST_KEPT = 64


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class RecentWords(dict):
    """word -> what `new` makes of it, kept for up to twice KEPT_WORDS recent words."""

    def __init__(self) -> None:
        super().__init__()
        self.older: dict = {}

    def new(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.new(word)
            if len(word) > LONGEST_KEPT:
                return value
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


class WordIds(RecentWords):
    """word -> its ids as little-endian uint32 bytes."""

    def __init__(self, spec: bytes):
        super().__init__()
        self.tokenizer = Tokenizer.from_buffer(spec)
        self.merge = self.tokenizer.model.tokenize
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_letters = {c: to_bytes(chr(c))[0][0] for c in range(128, 256)}
        if self._encode("One two") != self._encode("One") + self._encode("two"):
            raise ValueError("the tokenizer does not drop white space between words")

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def new(self, word: str) -> bytes:
        """Ids of a word not seen lately. Latin-1 letters are one pre-token with only merges left to do."""
        if word.isascii():
            if word.isalpha() and word.islower():
                return array("I", [t.id for t in self.merge(word)]).tobytes()
        elif word.isalpha() and word.islower() and max(word) < "\u0100":
            return array("I", [t.id for t in self.merge(word.translate(self.byte_letters))]).tobytes()
        letters = word.rstrip(".,!?;:")
        if letters != word and letters.lower().isalpha():  # else lower case adds a mark, which joins the punctuation
            return self[letters] + self[word[len(letters):]]
        return self._encode(word)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if not text:
            return b""
        if "<|" not in text:  # a special token keeps its case
            try:
                text.encode("latin-1")
                text = text.lower()  # per character here, as the tokenizer does it
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def word_ids(spec: bytes) -> WordIds:
    """The worker's encoder, kept from task to task."""
    return kept(WordIds, spec)


def small_batches(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """A batch in slices, so that what is made from long texts stays small."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)

