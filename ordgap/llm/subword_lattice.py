"""Probability of whole texts under a language model of words and subwords.

A text is its words and one end. The corpus teaches how often each word and the end occur. Any word,
known or not, can also be spelled with the pieces of an existing subword vocabulary: its lattice
holds every way to cut it into pieces, each weighted by the product of the pieces' probabilities, and
a forward recursion in log space sums them all. These probabilities start from the vocabulary's scores
and are fitted once to the words of the corpus. A known word is one more piece of that lattice: counts
are lowered by a discount, and the mass this frees goes to the spellings (absolute discounting). The
probabilities of all texts sum to at most one.

The lattice of each different word is summed once, however often the word occurs. The scores then come
back to the texts by a join on the word. Words with at least 1/20,000 of all tokens number 20,000 at most
and are sent to every task; none of the others is frequent enough to burden the task that joins it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordgap.llm.kept import kept, release
from ordgap.llm.storage import written
from ordgap.llm.tokens import KEPT_WORDS, small_batches
from ordgap.llm.unigram_counts import MARK

END = " "  # stands for the end of a text among the words, none of which holds a space
BYTE = ""  # stands for a byte of a character that is no piece
FREQUENT = 20_000
PRIOR = 1_000


def piece_probabilities(scores: dict[str, float]) -> dict[str, float]:
    """Natural logarithms of the pieces' probabilities, and under BYTE that of any one byte.

    Scores of a unigram vocabulary are logarithms already. Those of a merge vocabulary are negative
    ranks, down to minus its size, and become probabilities by Zipf's law. Pieces that the vocabulary
    never uses by itself (scores beyond any rank) are left out.
    """
    used = {p: s for p, s in scores.items() if s > -1e8}
    if min(used.values()) < -1000:
        used = {p: -math.log(2 - s) for p, s in used.items()}
    used[BYTE] = min(used.values())
    total = math.log(math.fsum(map(math.exp, used.values())) + 255 * math.exp(used[BYTE]))
    return {p: s - total for p, s in used.items()}


class Lattice:
    """All segmentations of a word into pieces; characters that are no piece are spelled in bytes."""

    def __init__(self, pieces: dict[str, float]):
        self.byte = pieces[BYTE]
        self.matches = ahocorasick.Automaton()
        for piece, weight in pieces.items():
            if piece != BYTE:
                self.matches.add_word(piece, (len(piece), weight, piece))
        self.matches.make_automaton()

    def _forward(self, text: str) -> tuple[list[list[tuple[int, float, str]]], list[float]]:
        """The pieces that end at each character, and the log probability of all paths to it."""
        ending: list[list[tuple[int, float, str]]] = [[] for _ in text]
        for at, match in self.matches.iter(text):
            ending[at].append(match)
        sums = [0.0]
        for end, found in enumerate(ending, 1):
            if not found or found[-1][0] > 1:
                found.append((1, self.byte * len(text[end - 1].encode()), BYTE))
            if len(found) == 1:
                sums.append(sums[end - found[0][0]] + found[0][1])
                continue
            paths = [sums[end - length] + weight for length, weight, _ in found]
            best = max(paths)
            sums.append(best + math.log(sum([math.exp(p - best) for p in paths])))
        return ending, sums

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the word's probability over all segmentations."""
        return self._forward(MARK + word)[1][-1]

    def add_expected(self, word: str, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in the word, given the word."""
        text = MARK + word
        ending, sums = self._forward(text)
        reached = [0.0] * len(text) + [1.0]  # share of the paths that pass each place
        for end in range(len(text), 0, -1):
            if reached[end]:
                for length, weight, piece in ending[end - 1]:
                    share = reached[end] * math.exp(sums[end - length] + weight - sums[end])
                    reached[end - length] += share
                    counts[piece] += share if piece != BYTE else share * len(text[end - 1].encode())


def fitted_pieces(words: DataFrame, pieces: dict[str, float]) -> dict[str, float]:
    """The pieces' log probabilities after one round of expectation maximisation over different words.

    The given ones count as PRIOR pieces seen before.
    """
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, counts = kept(Lattice, pieces), defaultdict(float)
        for batch in batches:
            for word in batch.column(0).to_pylist():
                lattice.add_expected(word, counts)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.float64())],
                                         names=["piece", "expected"])

    found = words.select("word").mapInArrow(expect, "piece string, expected double").groupBy("piece").agg(F.sum("expected"))
    counts = dict(map(tuple, found.collect()))  # one row per piece of the vocabulary at most
    total = math.fsum(counts.values()) + PRIOR
    shares = {p: counts.get(p, 0.0) / (256 if p == BYTE else 1) for p in pieces}
    return {p: math.log((shares[p] + PRIOR * math.exp(w)) / total) for p, w in pieces.items()}


def _split(text: str | None) -> list[bytes]:
    """Words in lower case: bytes split at the six ASCII white-space characters only, and only A-Z have lower case."""
    return (text or "").encode().lower().split()


def _counted(docs: DataFrame) -> DataFrame:
    """(word, learned, seen): how often the training texts and all texts hold each word, and the end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        learned, others = Counter(), Counter()
        for batch in batches:
            for part in small_batches(batch, 200):
                for text, learn in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    counts = learned if learn else others
                    counts.update(_split(text))
                    counts[END.encode()] += 1
                if len(learned) + len(others) > KEPT_WORDS:
                    yield from told(learned, others)
        yield from told(learned, others)

    def told(learned: Counter, others: Counter) -> Iterator[pa.RecordBatch]:
        for counts in (learned, others):
            times = pa.array(counts.values(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              times if counts is learned else pa.array(np.zeros(len(times), "i8")), times],
                                             names=["word", "learned", "seen"])
            counts.clear()

    return (docs.select("text", "learn").mapInArrow(count, "word string, learned long, seen long")
            .groupBy("word").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")))


def _sums(docs: DataFrame, frequent: dict[bytes, tuple[bool, float, float]]) -> DataFrame:
    """(id, text_hash, word, copies, n_tokens, n_known, base, score) in two kinds of rows.

    One per text sums its frequent words and the end; its `word` matches none and differs from text to
    text. The others are the text's remaining words, without scores.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in batches:
            for part in small_batches(batch, 200):
                rows, words, times, sums = [], [], [], []
                for row, text in enumerate(part.column(2).to_pylist()):
                    counts = Counter(_split(text))
                    counts[END.encode()] = 1
                    tokens = known = 0
                    base = score = 0.0
                    for word, n in counts.items():
                        found = frequent.get(word)
                        if found is None:
                            rows.append(row)
                            words.append(word)
                            times.append(n)
                        else:
                            tokens += n
                            known += n * found[0]
                            base += n * found[1]
                            score += n * found[2]
                    sums.append((tokens, known, base, score))
                n = len(sums)
                keys = [f" {h}".encode() for h in part.column(1).to_pylist()]
                totals = [pa.array(c) for c in zip(*sums)] if sums else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(keys, pa.binary()).cast(pa.string()), pa.array(np.ones(n, "i8")), *totals], names=names)
                of = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(of), part.column(1).take(of), pa.array(words, pa.binary()).cast(pa.string()),
                     pa.array(np.zeros(len(rows), "i8")), pa.array(times, pa.int64()), *(pa.nulls(len(rows), t.type) for t in totals[1:])], names=names)

    names = ["id", "text_hash", "word", "copies", "n_tokens", "n_known", "base", "score"]
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", F.xxhash64("id", "text").alias("text_hash"), "text").mapInArrow(
        add, f"id {id_type}, text_hash long, word string, copies long, n_tokens long, n_known long, base double, score double")


def _spelled(words: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """Adds `spelling`, the natural logarithm of each word's probability over all segmentations."""
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = kept(Lattice, pieces)
        for batch in batches:
            found = [lattice.log_probability(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             names=["word", "learned", "seen", "spelling"])

    return words.select("word", "learned", "seen").mapInArrow(spell, "word string, learned long, seen long, spelling double")


def _scored(words: DataFrame, totals: dict[str, int]) -> DataFrame:
    """(word, seen, known, base, score): log10 probabilities of each word in the plain and the full model."""
    tokens, kinds, ends = totals["tokens"], totals["kinds"], totals["ends"]
    count, discount = tokens - ends, 0.5
    if totals["once"] and totals["twice"]:
        discount = totals["once"] / (totals["once"] + 2 * totals["twice"])
    end = (ends + 1) / (tokens + 2)
    base = F.log10((F.col("learned") + 1) / F.lit(float(tokens + kinds + 1)))
    spelled = F.col("spelling") / math.log(10)
    if count:
        freed = discount * (kinds - 1) / count
        known = F.log10((F.col("learned") - discount) / float(count) + freed * F.exp("spelling"))
        spelled = F.when(F.col("learned") > 0, known).otherwise(spelled + math.log10(freed))
    score = F.when(F.col("word") == END, F.lit(math.log10(end))).otherwise(spelled + math.log10(1 - end))
    return words.select("word", "seen", (F.col("learned") > 0).alias("known"), base.alias("base"), score.alias("score"))


def text_likelihoods(docs: DataFrame, learn: Column, scores: dict[str, float],
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) per document row.

    `learn` picks the documents that the model learns from; `scores` are the pieces and scores of the
    subword vocabulary. Tokens are the words between ASCII white space, with A-Z in lower case, and one
    end per text. `score` is the text's log10 probability; `base_score` is its log10 probability under
    word counts plus one, where every unknown word counts alike. `n_known` counts tokens that the
    training texts hold, `train_tokens` is the number of theirs. A null text is an empty one: it has only
    its end. Repeated rows are scored alike, and without training texts only spellings count. Other
    columns are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = written(_counted(rows), "word-counts")
    learned = F.col("learned")
    pieces = fitted_pieces(counted.where((learned > 0) & (F.col("word") != END)), piece_probabilities(scores))
    spelled = written(_spelled(counted, pieces), "spelled-words")
    totals = {k: v or 0 for k, v in counted.agg(
        F.sum("learned").alias("tokens"), F.sum("seen").alias("seen"), F.count_if(learned > 0).alias("kinds"),
        F.count_if(learned == 1).alias("once"), F.count_if(learned == 2).alias("twice"),
        F.sum(F.when(F.col("word") == END, learned)).alias("ends")).first().asDict().items()}
    words = _scored(spelled, totals)

    often = F.col("seen") * FREQUENT >= totals["seen"]
    frequent = {r["word"].encode(): (r["known"], r["base"], r["score"]) for r in words.where(often).collect()}
    others = words.where(~often).select("word", *[F.col(c).alias(f"word_{c}") for c in ("known", "base", "score")])
    met = _sums(rows, frequent).join(others, "word", "left")
    times = F.col("n_tokens")
    # Equal rows share a key; `copies` tells how many there are.
    sums = met.groupBy("id", "text_hash").agg(
        F.sum("copies").alias("copies"), F.sum(times).alias("n_tokens"),
        F.sum(F.coalesce("n_known", F.when(F.col("word_known"), times).otherwise(0))).alias("n_known"),
        F.sum(F.coalesce("base", times * F.col("word_base"))).alias("base_score"),
        F.sum(F.coalesce("score", times * F.col("word_score"))).alias("score"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies"))
    return sums.select("*", each.alias("copy")).select(
        F.col("id").alias(id_col), F.expr("n_tokens div copies").alias("n_tokens"), F.expr("n_known div copies").alias("n_known"),
        F.lit(totals["tokens"]).cast("long").alias("train_tokens"), (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))
