"""Token alignment of small made-up texts, against a plain version that encodes whole texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from changefold.llm import jobs, token_alignment
from changefold.llm.tokens import token_bytes

TEXTS = [
    None,
    "",
    " ",
    "a",
    "the cat sat on the mat",
    "the cat sat on the mat",
    "the  cat\n  sat ",
    "<|endoftext|> </s> <0x41> x\x00y",
    "Ünïcödé 😀 日本語 it's 1234",
    "mark ▁ of a space",
    " leading and trailing  ",
    "lorem ipsum dolor " * 3000,
]


def plain(text):
    """Ids of both tokenizers and the groups between common ends, for one whole text."""
    a = Tokenizer.from_file(jobs.tokenizer_file())
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=jobs.pieces_file())
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    of_a = [token_bytes(a.id_to_token(i)) for i in ids_a]
    of_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
    if not text or not b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
        return [], [], []
    ends_a, ends_b = list(accumulate(map(len, of_a))), list(accumulate(map(len, of_b)))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        to_i, to_j = ends_a.index(end) + 1, ends_b.index(end) + 1
        groups.append((ids_a[i:to_i], ids_b[j:to_j]))
        i, j = to_i, to_j
    return ids_a, ids_b, groups


def test_measures_equal_a_plain_alignment(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs = docs.withColumns({"text_key": F.lit("x"), "copies": F.lit(1), "n_a": F.lit(2)})
    got = token_alignment.align(docs, jobs.tokenizer_file(), jobs.pieces_file()).collect()
    found = {i: plain(t or "") for i, t in enumerate(TEXTS)}
    count = Counter((a[-1], b[-1]) for _, _, groups in found.values() for a, b in groups)
    most = {}
    for (_, b), n in count.items():
        most[b] = max(most.get(b, 0), n)
    assert len(got) == len(TEXTS)
    for row in got:
        ids_a, ids_b, groups = found[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(row)[1:] == (
            len(ids_a),
            len(ids_b),
            len(groups),
            len(links),
            sum(count[p] == most[p[1]] for p in links),
            sum(count[p] for p in links),
            hashlib.sha256(text.encode()).hexdigest() if text else "",
        )


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(docs, jobs.tokenizer_file(), jobs.pieces_file()).count() == 0


def test_tokenizer_files_are_where_the_setting_says():
    assert os.path.dirname(jobs.pieces_file()) == os.environ["TOKENIZER_DIR"].rstrip("/")
