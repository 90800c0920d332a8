"""Likelihoods by word pieces, on small made-up texts and against plain recursions."""

import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from changefold.llm import jobs
from changefold.llm import subword_lattice as SL

PIECES = [bytes([b]) for b in range(256)] + [b" a", b"ab", b"abc", b"bc", b" ab", "é".encode()]


def segmentations(text: bytes):
    """Every way to cut ``text`` into known pieces."""
    for cuts in product([False, True], repeat=len(text) - 1):
        ends = [i + 1 for i, cut in enumerate(cuts) if cut] + [len(text)]
        parts = [text[i:j] for i, j in zip([0, *ends], ends, strict=False)]
        if all(p in PIECES for p in parts):
            yield parts


def test_words_sum_over_all_segmentations():
    words = [b"", b"a", b"abc", "éab".encode(), b"abcabc", b"\x00\xff"]
    log_p = np.log(np.random.default_rng(1).dirichlet(np.ones(len(PIECES))))
    lattice, counts = SL.Lattice(PIECES), np.array([3, 1, 4, 1, 5, 9])
    expected = np.zeros(len(PIECES))
    for word, found, n in zip(words, lattice.log_probabilities(words, log_p), counts, strict=True):
        ways = [[PIECES.index(p) for p in parts] for parts in segmentations(b" " + word)]
        weights = [math.exp(sum(log_p[i] for i in way)) for way in ways]
        assert found == pytest.approx(math.log(sum(weights)))
        for way, weight in zip(ways, weights, strict=True):
            np.add.at(expected, way, n * weight / sum(weights))
    assert np.allclose(lattice.expected(words, counts, log_p), expected)


def test_a_very_long_word_has_a_finite_score():
    log_p = np.full(len(PIECES), -math.log(len(PIECES)))
    (found,) = SL.Lattice(PIECES).log_probabilities([b"abc" * 5000], log_p)
    assert -1e5 < found < -1e4


def made_up_texts():
    rng = random.Random(5)
    words = ["water", "stone", "River", "under", "lightly", "été", "x1"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(60)]
    return [*texts, texts[0], None, "", "  \t\n", "zqxj " * 40, "water " * 20_000]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


@pytest.mark.parametrize("frequent", [500_000, 1])
def test_base_scores_equal_plain_counts(spark, monkeypatch, frequent):
    """Also with no word looked up from memory, so that all are joined."""
    monkeypatch.setattr(SL, "FREQUENT", frequent)
    rows = [*enumerate(made_up_texts()), (None, "water water"), (3, "twice the same id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"word": F.lit("x"), "score": F.lit(1)})
    got = SL.score(docs, jobs.pieces_file()).collect()
    tokens = [(i, [*(w for w in (t or "").encode().lower().split()), None]) for i, t in rows]
    train = Counter(w for i, words in tokens for w in words if not held_out(i))
    total, different = sum(train.values()), len(train)
    expected = [
        (
            i,
            held_out(i),
            len(words),
            sum(train[w] > 0 for w in words),
            total,
            pytest.approx(sum(math.log10((train[w] + 0.5) / (total + 0.5 * (different + 1))) for w in words)),
        )
        for i, words in tokens
    ]

    def order(row):
        return str(row[0]), row[2]

    assert [tuple(r)[:6] for r in sorted(got, key=order)] == sorted(expected, key=order)
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    by_text = {rows[r.doc_id][1]: r.score / r.n_tokens for r in got if r.doc_id is not None and r.n_tokens > 30 and r.doc_id != 3}
    # Words that training texts hold are likelier than others.
    assert min(by_text, key=by_text.get).startswith("zqxj")


def test_no_rows(spark):
    assert SL.score(spark.createDataFrame([], "doc_id long, text string"), jobs.pieces_file()).count() == 0
