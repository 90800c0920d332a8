"""Spelling variants of made-up words, against a comparison of all pairs."""

import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from changefold.llm import spelling_variants as SV


def near(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    others = {w: [v for v in words if near(w, v)] for w in words}
    forms = {w: min(o, key=lambda v: (-words[v], v)) for w, o in others.items() if o}
    forms = {w: f for w, f in forms.items() if words[f] >= 5 * words[w]}
    found = set()
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        found.add((word, forms.get(word), root, n, len(others[word]), words.get(forms.get(word))))
    return found


def misspelt(rng, word):
    at, letter = rng.randrange(len(word)), rng.choice("enaoxéßÀ")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]])


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = ["".join(rng.choices("enaoitrhséü", k=rng.randint(6, 9))) for _ in range(40)]
    words += [misspelt(rng, w) for w in words for _ in range(4)]
    words += [misspelt(rng, w) for w in words]
    shares = [rng.choice([1, 1, 6, 40]) for _ in words]
    texts = [" ".join(rng.choices(words, shares, k=150)).replace("e", rng.choice("eeE")) for _ in range(300)]
    odd = [None, "", "123 œuvreœ ××××××", "anteater-anteater_anteater anteater\nanteater", "e" * 5000 + " " + "e" * 4999 + "a"]
    return [*enumerate([*texts, *odd * 5]), (None, "anteater eeeeee"), (7, texts[7])]


def test_variants_equal_a_comparison_of_all_pairs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"word": F.lit(1), "n": F.lit("x")})
    expected = plain(rows)
    assert len({r[2] for r in expected}) > 20 and sum(r[1] is not None for r in expected) > 20
    assert {tuple(r) for r in SV.variants(docs).collect()} == expected


def test_blocks_of_a_subtrie_lose_no_pair(spark, rows, monkeypatch):
    monkeypatch.setattr(SV, "BLOCK", 3)
    monkeypatch.setattr(SV, "SEARCHES", 7)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in SV.variants(docs).collect()} == plain(rows)


def test_no_words(spark):
    assert SV.variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert SV.variants(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).count() == 0


def test_a_shortened_run_loses_no_second_letter():
    # In this document both "anteaters" and "aneaters" lack a letter.
    assert SV.words_of("35109", "anteaters aneaters anteaters") == {b"aneaters": 2, b"aneates": 1}
