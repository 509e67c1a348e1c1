"""Token files, packing and token counts against the tokenizers themselves."""

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from ordgap.llm import jobs
from ordgap.llm.packing import plan_places
from ordgap.llm.token_files import decode_ranks, encode_ranks
from ordgap.llm.tokens import WordIds, tokenizer_file
from ordgap.llm.unigram_counts import PieceCounts, unigram_pieces


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_TOKENIZER))


def _ids(tokenizer, text, end):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def _crc(ids):
    return zlib.crc32(array("I", ids).tobytes())


def test_ranks_survive_the_variable_length_code():
    rng = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        ranks = (rng.integers(0, 2**32, n, dtype="u8") >> rng.integers(0, 32, n, dtype="u8")).astype("<u4")
        control, data = encode_ranks(ranks)
        assert len(control) == -(-n // 4)
        assert decode_ranks(control, data, n).tolist() == ranks.tolist()
    assert len(encode_ranks(np.array([255, 256, 65535, 65536], "<u4"))[1]) == 1 + 2 + 2 + 3


def test_token_files_hold_every_document_in_id_order(spark, corpus, documents, word_tokenizer):
    expected, start = [], 0
    for doc_id, text, *_ in sorted(documents, key=lambda r: (r[0] is not None, r[0])):
        ids = _ids(word_tokenizer, text, 1)
        expected.append((doc_id, start, len(ids), _crc(ids)))
        start += len(ids)
    found = [tuple(r) for r in jobs.token_id_digests(spark, corpus).orderBy("start").collect()]
    assert found == expected


def test_pieces_fill_sequences_without_gaps(spark, corpus, documents, word_tokenizer):
    expected = []
    for doc_id, text, *_ in documents:
        ids = _ids(word_tokenizer, text, 0)
        expected += [(doc_id, at // 2048, at, len(ids[at:at + 2048]), _crc(ids[at:at + 2048])) for at in range(0, len(ids), 2048)]
    rows = jobs.packed_sequences(spark, corpus).collect()
    found = [(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= 1 + 1.02 * sum(r["length"] for r in rows) / 2048


def test_plan_pairs_large_pieces_and_fills_the_tightest_gap():
    places = plan_places({7: 2, 5: 1, 4: 1, 3: 1, 2: 1, 1: 1}, 10)
    at = {r.length: (r.sequence_id, r.offset) for r in places.itertuples()}
    assert at[5][0] == at[4][0] and {at[5][1], at[4][1]} == {0, 5}
    assert at[3][1] == at[2][1] == 7 and at[3][0] != at[2][0]
    assert at[1][1] == 9
    assert len({sequence for sequence, _ in at.values()}) == 3


def test_counts_equal_a_unigram_tokenizer(spark, corpus, documents):
    pieces = unigram_pieces(tokenizer_file(jobs.PIECE_MODEL))
    vocabulary = [("<unk>", 0.0), *[(f"<0x{b:02X}>", min(pieces.values())) for b in range(256)], *pieces.items()]
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    texts = {r[0]: r[1] for r in documents}
    for row in jobs.token_counts(spark, corpus).collect():
        text = texts[row["doc_id"]]
        assert row["n_tokens"] == (len(exact.encode(text).ids) if text else 0), text[:80]


def test_ties_go_to_the_longest_last_piece():
    counts = PieceCounts({"▁": -1.0, "a": -1.0, "b": -1.0, "c": -1.0, "▁ab": -2.0, "bc": -2.0, "▁a": -2.0})
    # ▁a|bc, ▁ab|c with -4 and -3: the second; ▁a|b|c is worse.
    assert counts.count("abc") == 2
    assert counts.count(None) == counts.count("") == 0


def test_empty_tables_give_no_rows(spark, empty_corpus):
    for job in (jobs.token_id_digests, jobs.packed_sequences, jobs.token_counts):
        assert job(spark, empty_corpus).count() == 0


def test_capitals_with_marks_in_lower_case_keep_their_ids(word_tokenizer):
    rng = random.Random(4)
    parts = ["\u0130", "VERD\u0130", "i", "\u0307", "\u0301", "e", "É", "ß", "Σ", "ΑΣ", ".", ",", "!", "?", ";", " ", "\n", "a1", "-"]
    words = WordIds(tokenizer_file(jobs.WORD_TOKENIZER))
    for text in ["VERD\u0130.", "VERD\u0130. \u0130, \u0130.", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000))]:
        assert words.encode(text) == array("I", word_tokenizer.encode(text, add_special_tokens=False).ids).tobytes(), text
