"""Where the tokens of two tokenizers end together, and which of them do so most often.

1. The shuffle by full text leaves each different text once, with its number of rows.
2. Every different text is tokenized both ways and aligned by byte offsets.
3. Pairs of tokens that end together are counted, each text as often as it occurs.
4. Each text is measured by the counts of its pairs, and the rows get the measures of their text.

Of two tokens that end together, the bytes of one end with those of the other.
So there are no more pairs than the tokens of both vocabularies have bytes,
and the table of counts can be broadcast whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changefold import workspace
from changefold.llm.columns import stored
from changefold.llm.distinct_texts import distinct_texts, to_documents
from changefold.llm.tokens import Encoder, token_bytes

MEASURES = "text_key binary, copies long, n_a long, n_b long, n_groups long, groups string, links array<long>"

# Neither tokenizer joins a space to what stands before it, unless that is white space too.
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_NOT_AT_EVERY_SPACE = re.compile(r"\s |\0")

#: Parts of texts remembered before a worker starts afresh.
MOST_PARTS = 300_000


class Aligner:
    """Aligns the tokens of two tokenizers, each part of a text that starts with a space only once.

    An alignment is ``(n_a, n_b, groups, links)``: the numbers of tokens, the
    groups between common ends as text, and the pairs of ids at these ends as
    packed longs (the first id in the upper half).
    """

    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Encoder(byte_level)
        self.b = SentencePieceProcessor(model_proto=pieces)
        tokenizer = self.a.tokenizer
        self.bytes_a = [token_bytes(tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]
        self.bytes_b = [self._piece_bytes(i) for i in range(self.b.get_piece_size())]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, v))) for v in (self.bytes_a, self.bytes_b))
        self.ids = range(max(len(self.bytes_a), len(self.bytes_b)))
        self.written = [f"{i}{follows}" for follows in ",|;\n" for i in self.ids]
        self.known: dict[str, tuple | None] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def learn(self, parts: list[str]) -> None:
        """Add the alignments of ``parts``, null where the bytes of either tokenizer's tokens differ from the part."""
        # The second tokenizer adds the space itself, but not to an empty text.
        space = [self.b.piece_to_id("▁")]
        tokens_a = list(map(self.a.plain_ids, parts))
        tokens_b = [ids or space for ids in self.b.encode([p[1:] for p in parts], num_threads=1)]
        same = [
            b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == part.encode()
            for part, a, b in zip(parts, tokens_a, tokens_b, strict=True)
        ]
        self.known.update((part, None) for part, ok in zip(parts, same, strict=True) if not ok)
        if any(same):
            kept = list(compress(parts, same))
            found = self._aligned(list(compress(tokens_a, same)), list(compress(tokens_b, same)))
            self.known.update(zip(kept, found, strict=True))

    def _aligned(self, tokens_a: list[list[int]], tokens_b: list[list[int]]) -> Iterator[tuple]:
        """Alignments of several parts, whose tokens are laid end to end so that all are compared at once."""
        n_a, n_b = (np.fromiter(map(len, tokens), np.int64, len(tokens)) for tokens in (tokens_a, tokens_b))
        a, b = (np.fromiter(chain.from_iterable(t), np.int64, n.sum()) for t, n in ((tokens_a, n_a), (tokens_b, n_b)))
        ends_a, ends_b = self.lengths_a[a].cumsum(), self.lengths_b[b].cumsum()
        common_a, common_b = np.isin(ends_a, ends_b), np.isin(ends_b, ends_a)
        links = a[common_a] << 32 | b[common_b]
        # Every id is written with what follows it: the next id, the other tokenizer's ids, a group or a part.
        last = np.zeros(len(b), np.int64)
        last[n_b.cumsum() - 1] = 1
        follows = np.concatenate([common_a * 1, common_b * 2 + last])
        group = np.concatenate([2 * (common_a.cumsum() - common_a), 2 * (common_b.cumsum() - common_b) + 1])
        order = np.argsort(group, kind="stable")
        written = (follows * len(self.ids) + np.concatenate([a, b]))[order]
        groups = "".join(map(self.written.__getitem__, written.tolist())).split("\n")[:-1]
        to = 8 * common_a.cumsum()[n_a.cumsum() - 1]
        packed = links.tobytes()
        links_of = (packed[i:j] for i, j in zip([0, *to[:-1].tolist()], to.tolist(), strict=True))
        return zip(n_a.tolist(), n_b.tolist(), groups, links_of, strict=True)

    def align(self, texts: list[str]) -> list[tuple]:
        """The alignment of each whole text; all zero or empty where it has no tokens."""
        parts = [_parts(t) for t in texts]
        if len(self.known) > MOST_PARTS:
            self.known.clear()
        self.learn(list(set().union(*parts).difference(self.known)))
        return [self._joined(list(map(self.known.__getitem__, p))) for p in parts]

    @staticmethod
    def _joined(found: list[tuple | None]) -> tuple:
        if not found or None in found:
            return 0, 0, "", b""
        n_a, n_b, groups, links = zip(*found, strict=True)
        return sum(n_a), sum(n_b), ";".join(groups), b"".join(links)


def _parts(text: str) -> list[str]:
    if not text:
        return []
    text = " " + text
    if _NOT_AT_EVERY_SPACE.search(text):
        return _BEFORE_SPACE.split(text)
    return text.replace(" ", "\0 ").split("\0")[1:]


@lru_cache(1)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """The aligner of a worker, which keeps the parts it knows from task to task."""
    return Aligner(byte_level, pieces)


def _align_batches(byte_level: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, pieces)
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                n_a, n_b, groups, links = zip(*aligner.align(batch.column("text").to_pylist()), strict=True)
                ends = np.cumsum([0, *(len(packed) // 8 for packed in links)], dtype=np.int32)
                yield pa.record_batch(
                    {
                        "text_key": batch.column("text_key"),
                        "copies": batch.column("copies"),
                        "n_a": pa.array(n_a, pa.int64()),
                        "n_b": pa.array(n_b, pa.int64()),
                        "n_groups": pa.array(np.diff(ends), pa.int64()),
                        "groups": pa.array([hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups]),
                        "links": pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(links), np.int64)),
                    }
                )

    return run


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, is_best)``: rows of the corpus' links per pair, and whether no pair of its second id has more."""
    pairs = aligned.select(F.explode("links").alias("pair"), "copies").groupBy("pair").agg(F.sum("copies").alias("count"))
    pairs = stored(pairs.withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1))), "token-pairs")
    best = pairs.groupBy("b").agg(F.max("count").alias("most"))
    return pairs.join(F.broadcast(best), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("is_best"))


def align(docs: DataFrame, byte_level_file: str, pieces_file: str) -> DataFrame:
    """How the tokens of two tokenizers fit together in every row of ``docs`` (``doc_id``, ``text``).

    ``byte_level_file`` defines a byte-level BPE tokenizer, which encodes the
    text after a space; ``pieces_file`` is a sentence-piece model, which adds the
    space itself.  Special tokens in a text count as plain text.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups`` and
    ``n_links`` between and at common ends, ``n_best`` and ``count_sum`` of the
    links by their counts in all of ``docs``, and ``groups_sha256``.  Null and empty
    texts, and texts that a tokenizer does not give back byte for byte, have no
    tokens: zeros and an empty digest.
    """
    workspace.ship_package(docs.sparkSession)
    with open(byte_level_file, encoding="utf-8") as a, open(pieces_file, "rb") as b:
        run = _align_batches(a.read(), b.read())
    aligned = stored(distinct_texts(docs).mapInArrow(run, MEASURES), "aligned-texts")
    counts = F.broadcast(pair_counts(aligned))
    by_count = (
        aligned.select("text_key", F.explode("links").alias("pair"))
        .join(counts, "pair")
        .groupBy("text_key")
        .agg(F.count_if("is_best").alias("n_best"), F.sum("count").alias("count_sum"))
    )
    measured = aligned.join(by_count, "text_key", "left").select(
        "text_key",
        "copies",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")),
        F.col("groups").alias("groups_sha256"),
    )
    return to_documents(docs, stored(measured, "measured-texts"))
