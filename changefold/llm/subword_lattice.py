"""How likely a text is when each word may be cut into known pieces in every possible way.

The pieces come from a tokenizer's vocabulary, and each has a probability.  A
word's probability is the sum over all its segmentations, found by a forward
recursion over its bytes in log space.  No piece reaches over a space, so the
words of a text count on their own and each different word is scored once.

1. All words of the training texts are counted.
2. The vocabulary's own scores (merge ranks) give the pieces their first
   probabilities.  In each round, every counted word adds the number of times
   each piece is expected in it, and these sums are the next probabilities.
3. Every different word is scored, and the texts add up the scores of theirs.

A word that holds a fair share of all tokens is looked up from memory, as there
can't be many such words.  The others are joined by a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from changefold import workspace
from changefold.llm.columns import stored
from changefold.llm.distinct_texts import distinct_texts, to_documents

#: Rounds in which the probabilities of the pieces are fitted.
ROUNDS = 3
#: Words counted in memory before a task passes them on.
MOST_WORDS = 400_000
#: A word that makes up more than one in this many tokens is looked up from memory.
FREQUENT = 500_000
#: Bytes of words whose segmentations are held at once.
BYTES = 200_000


def piece_strings(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """The strings of a byte-fallback vocabulary, a space for each mark of one, and their first log probabilities.

    The scores of such a file are ranks, so the probabilities fall with the
    rank as word frequencies do.  Single bytes come last.
    """
    model = SentencePieceProcessor(model_file=model_file)
    ranks = {bytes([b]): model.get_piece_size() for b in range(256)}
    for i in range(model.get_piece_size()):
        if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)):
            ranks[model.id_to_piece(i).replace("▁", " ").encode()] = i
    weights = 1 / (1 + np.array(list(ranks.values()), float))
    return list(ranks), np.log(weights / weights.sum())


class Lattice:
    """All segmentations of words into ``pieces``, which must include every single byte."""

    def __init__(self, pieces: list[bytes]):
        self.n_pieces = len(pieces)
        inner = {b""} | {p[:n] for p in pieces for n in range(1, len(p))}
        nodes = {prefix: n for n, prefix in enumerate(sorted(inner, key=len))}
        for p in pieces:
            nodes.setdefault(p, len(nodes))
        self.n_inner = len(inner)
        self.child = np.full((self.n_inner, 256), -1, np.int32)
        self.piece = np.full(len(nodes), -1, np.int32)
        for prefix, node in nodes.items():
            if prefix:
                self.child[nodes[prefix[:-1]], prefix[-1]] = node
        for n, p in enumerate(pieces):
            self.piece[nodes[p]] = n

    def _edges(self, words: list[bytes]) -> tuple[np.ndarray, ...]:
        """Places of the pieces found in the words: begin, end, piece; and where each word begins and ends.

        The words stand one after the other with a space before each, and a byte between them that no piece crosses.
        """
        text = np.frombuffer(b"".join(b" %b\0" % w for w in words), np.uint8)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
        last = lengths.cumsum() - 1
        limit = np.repeat(last, lengths)
        begin = np.delete(np.arange(len(text)), last)
        at, node, found = begin, np.zeros(len(begin), np.int32), []
        while len(begin):
            node = self.child[node, text[at]]
            some = node >= 0
            begin, at, node = begin[some], at[some] + 1, node[some]
            piece = self.piece[node]
            whole = piece >= 0
            found.append((begin[whole], at[whole], piece[whole]))
            more = (node < self.n_inner) & (at < limit[begin])
            begin, at, node = begin[more], at[more], node[more]
        return *(np.concatenate(part) for part in zip(*found, strict=True)), last + 1 - lengths, last

    @staticmethod
    def _totals(source, target, distance, weight, size: int) -> np.ndarray:
        """Log of the summed weight of all paths to each place, nearer places first."""
        order = np.argsort(distance * size + target, kind="stable")
        source, target, distance, weight = source[order], target[order], distance[order], weight[order]
        firsts = np.flatnonzero(np.diff(target, prepend=-1))
        steps = np.flatnonzero(np.diff(distance[firsts], prepend=-1)).tolist()
        totals = np.zeros(size)
        for i, j in zip(steps, [*steps[1:], len(firsts)], strict=True):
            low, high = firsts[i], firsts[j] if j < len(firsts) else len(target)
            totals[target[firsts[i:j]]] = np.logaddexp.reduceat(totals[source[low:high]] + weight[low:high], firsts[i:j] - low)
        return totals

    def log_probabilities(self, words: list[bytes], log_p: np.ndarray) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations."""
        begin, end, piece, first, last = self._edges(words)
        distance = end - np.repeat(first, last - first + 1)[begin]
        return self._totals(begin, end, distance, log_p[piece], last[-1] + 1)[last]

    def expected(self, words: list[bytes], counts: np.ndarray, log_p: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``words``, each of which occurs ``counts`` times."""
        begin, end, piece, first, last = self._edges(words)
        size, weight = last[-1] + 1, log_p[piece]
        word = np.repeat(np.arange(len(words)), last - first + 1)[begin]
        before = self._totals(begin, end, end - first[word], weight, size)
        after = self._totals(end, begin, last[word] - begin, weight, size)
        share = np.exp(before[begin] + weight + after[end] - before[last][word])
        return np.bincount(piece, share * counts[word], self.n_pieces)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document takes no part in training; one without an id does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def _words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with only ASCII letters in lower case."""
    return (text or b"").lower().split()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on():
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for text, held_out in zip(batch.column("text").to_pylist(), batch.column("held_out").to_pylist(), strict=True):
            words = _words(text)
            counts.update(dict.fromkeys(words, 0) if held_out else words)
            if len(counts) > MOST_WORDS:
                yield from passed_on()
    yield from passed_on()


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for each word of ``docs`` (``text``, ``held_out``), counted in the texts that aren't held out."""
    rows = docs.select(F.col("text").cast("binary").alias("text"), "held_out")
    return rows.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _slices(words: list[bytes]) -> Iterator[slice]:
    start = size = 0
    for n, word in enumerate(words):
        size += len(word)
        if size > BYTES:
            yield slice(start, n + 1)
            start, size = n + 1, 0
    if start < len(words):
        yield slice(start, len(words))


def fit(words: DataFrame, ends: int, pieces: list[bytes], log_p: np.ndarray) -> np.ndarray:
    """Natural log probabilities of the pieces, then that of a text's end, after one more round.

    ``words`` holds ``word`` and ``n``, ``ends`` is the number of training texts.
    The probabilities so far count as much as one occurrence of every piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(pieces), np.zeros(len(pieces))
        for batch in batches:
            some, counts = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for part in _slices(some):
                total += lattice.expected(some[part], counts[part], log_p)
        used = np.flatnonzero(total)
        yield pa.record_batch({"piece": used, "times": total[used]})

    times = len(pieces) * np.exp(log_p)
    sums = words.where("n > 0").mapInArrow(run, "piece long, times double").groupBy("piece").agg(F.sum("times").alias("times"))
    # One row for each piece of the vocabulary at most.
    found = sums.toArrow()
    times[found["piece"].to_numpy()] += found["times"].to_numpy()
    times = np.append(times, ends + 1)
    return np.log(times / times.sum())


def score_words(words: DataFrame, pieces: list[bytes], log_p: np.ndarray) -> DataFrame:
    """``(word, n, log10_p)``: the probability of each word over all its segmentations."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(pieces)
        for batch in batches:
            some = batch.column("word").to_pylist()
            found = [lattice.log_probabilities(some[part], log_p) / math.log(10) for part in _slices(some)]
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "log10_p": np.concatenate([*found, []])})

    return words.mapInArrow(run, "word binary, n long, log10_p double")


SUMS = ("n_tokens", "n_known", "base_score", "score")


def _score_texts(frequent: dict[bytes, tuple[float, float]]):
    """Sums of each text over the words in ``frequent``, with the other words listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            sums, rare, times, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = _words(text)
                tokens, base, score = 0, 0.0, 0.0
                for word, n in Counter(words).items():
                    found = known.get(word)
                    if found is None:
                        rare.append(word)
                        times.append(n)
                    else:
                        tokens += n
                        base += n * found[0]
                        score += n * found[1]
                sums.append((len(words), tokens, base, score))
                ends.append(len(rare))
            listed = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            columns = zip(SUMS, zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)
            yield pa.record_batch(
                {
                    "text_key": batch.column("text_key"),
                    "copies": batch.column("copies"),
                    **{name: pa.array(values, kind) for name, values, kind in columns},
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed),
                }
            )

    return run


def score(docs: DataFrame, model_file: str) -> DataFrame:
    """How likely every row of ``docs`` (``doc_id``, ``text``) is, as log10 of its probability.

    ``model_file`` is a sentence-piece vocabulary with byte fallback.  A text is
    its words between ASCII white space, in lower case as far as ASCII letters go,
    and one end.  Null counts as the empty text, which is only an end.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (with the end), ``n_known`` (those that
    training texts hold), ``train_tokens``, ``base_score`` by the smoothed counts of
    whole words, and ``score`` by the pieces.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    rows = docs.select("doc_id", "text", is_held_out(F.col("doc_id")).alias("held_out"))
    words = stored(count_words(rows), "counted-words")
    ends = rows.where("not held_out").count()
    counted = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).head()
    train_tokens, different = counted[0] + ends, counted[1] + (ends > 0)

    pieces, log_p = piece_strings(model_file)
    for _ in range(ROUNDS):
        *log_p, log_end = fit(words, ends, pieces, np.array(log_p))
    by_count = F.log10((F.col("n") + 0.5) / (train_tokens + 0.5 * (different + 1)))
    scored = stored(score_words(words, pieces, np.array(log_p)).withColumn("base", by_count), "scored-words")

    often = F.col("n") * FREQUENT > train_tokens
    # Fewer than FREQUENT rows, by the condition.
    known = scored.where(often).select("word", "base", "log10_p").toArrow()
    frequent = spark.sparkContext.broadcast({w.as_py(): (b.as_py(), p.as_py()) for w, b, p in zip(*known.columns, strict=True)})
    texts = distinct_texts(docs).withColumn("text", F.col("text").cast("binary"))
    kinds = "n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, times: long>>"
    summed = stored(texts.mapInArrow(_score_texts(frequent), f"text_key binary, copies long, {kinds}"), "summed-texts")
    rest = (
        summed.select("text_key", F.inline("rare"))
        .join(scored.where(~often), "word")
        .groupBy("text_key")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known"),
            F.sum(F.col("times") * F.col("base")).alias("base"),
            F.sum(F.col("times") * F.col("log10_p")).alias("by_pieces"),
        )
    )
    end_base = math.log10((ends + 0.5) / (train_tokens + 0.5 * (different + 1)))
    zero = F.lit(0)
    complete = summed.join(rest, "text_key", "left").select(
        "text_key",
        "copies",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("known", zero) + int(ends > 0)).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", zero) + end_base).alias("base_score"),
        (F.col("score") + F.coalesce("by_pieces", zero) + float(log_end) / math.log(10)).alias("score"),
    )
    return to_documents(docs, stored(complete, "scored-texts")).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
