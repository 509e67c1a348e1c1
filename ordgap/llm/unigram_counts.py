"""Token counts of whole texts under a unigram vocabulary, without making the tokens.

Pieces and scores come from a sentencepiece model file. The best segmentation has the highest sum
of scores; an Aho-Corasick automaton lists the pieces that end at each character, and dynamic
programming carries only the best score and its number of pieces. Ties go to the longest last
piece, as in the unigram tokenizers, which visit earlier starts first and replace a path only by a
better one. A character that no piece covers costs ten more than the worst piece and counts as
its UTF-8 bytes (byte fallback).

Spaces become the word mark, and one stands before the text. No piece holds a word mark after
another character, so words are segmented on their own and their counts kept.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from ordgap.llm.kept import kept
from ordgap.llm.tokens import RecentWords, small_batches

MARK = "▁"
WORD_START = re.compile("(?<=[^ ]) ")


def unigram_pieces(model: bytes) -> dict[str, float]:
    """Pieces and scores of a model file, without its control, unknown and byte pieces."""
    spm = SentencePieceProcessor(model_proto=model)
    return {spm.id_to_piece(i): spm.get_score(i) for i in range(spm.get_piece_size())
            if not (spm.is_control(i) or spm.is_unknown(i) or spm.is_byte(i) or spm.is_unused(i))}


class PieceCounts(RecentWords):
    """word -> number of pieces of its best segmentation."""

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.matches = ahocorasick.Automaton()
        for piece, score in pieces.items():
            if MARK in piece.lstrip(MARK):
                raise ValueError("a piece spans two words")
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(pieces.values()) - 10

    def new(self, word: str) -> int:
        text = MARK + word.replace(" ", MARK)
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for at, match in self.matches.iter(text):
            ending[at].append(match)  # longest first, that is by ascending start
        scores, counts = [0.0], [0]
        for end, found in enumerate(ending, 1):
            best, count = float("-inf"), 0
            for length, score in found:
                if scores[end - length] + score > best:
                    best, count = scores[end - length] + score, counts[end - length] + 1
            if not found or found[-1][0] > 1:
                if scores[-1] + self.unknown > best:
                    best, count = scores[-1] + self.unknown, counts[-1] + len(text[end - 1].encode())
            scores.append(best)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        """Pieces of a whole text; null and empty texts have none."""
        if not text:
            return 0
        return sum(map(self.__getitem__, WORD_START.split(text) if "  " in text or text[0] == " " else text.split(" ")))


def piece_counts(model: bytes) -> PieceCounts:
    return PieceCounts(unigram_pieces(model))


def count_tokens(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens) for every document row; null and empty texts count 0, other columns are left out."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = kept(piece_counts, model)
        for batch in batches:
            for part in small_batches(batch):
                n = [counts.count(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n, pa.int64())], names=[id_col, "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(count, f"`{id_col}` {id_type}, n_tokens long")
