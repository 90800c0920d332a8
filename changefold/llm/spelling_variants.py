"""Words of a corpus that differ from a more common word by one letter.

1. Runs of letters are counted.  Words that are long and frequent enough stay.
2. The words are arranged in a trie by how often they hold the letters of each
   group, one group after the other.  A depth-first search takes all words
   down at once.  Each may spend one surplus and one deficit, in this order: an inserted
   letter is a surplus, a replaced one is both or neither.  So each pair of near
   words meets in one leaf, and there the letters themselves are compared.
3. The near word that is most common gives the word its form, if it is common enough.

The first levels of the trie deal the words to tasks.  Each word is searched for in
the subtries that its budget can reach.  Large subtries are cut into blocks of
words and of searches, and each pair of blocks is one task's work.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold import workspace
from changefold.llm.columns import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as common as a word its form must be.
TIMES = 5
#: One in this many different words of a document, by checksum, counts with a letter left out.
DAMAGED = 199

# Letter groups by level, each of which holds a fair share of the letters of western European words.  All other letters
# form a last group.
LEVELS = ("e", "n", "a", "o", "i", "t", "r", "h", "s", "ué", "lóí", "cè", "dñ", "fgêáà", "bmçú")
#: Levels that decide which task has a word.
SHARED_LEVELS = 4
#: Words of a subtrie in one block, and searches in one block.
BLOCK = 20_000
SEARCHES = 200_000
#: Words counted in memory before a task passes them on.
MOST_WORDS = 400_000
#: Pairs of words compared at once.
PAIRS = 1_000_000

N_GROUPS = len(LEVELS) + 1
_GROUP = np.full(256, len(LEVELS), np.int64)
for _n, _letters in enumerate(LEVELS):
    _GROUP[np.frombuffer((_letters + _letters.upper()).encode("latin-1"), np.uint8)] = _n

# All letters have one byte in Latin-1, in code-point order; other characters become question marks.
_RUN = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % LEAST_LETTERS)


def words_of(doc_id: str, text: str) -> Counter:
    """How often each word of a document occurs, in Latin-1 with A to Z in lower case.

    A run whose checksum with the ``doc_id`` is a multiple of ``DAMAGED`` lacks a letter.
    """
    runs = Counter(_RUN.findall(text.encode("latin-1", "replace").lower()))
    start = zlib.crc32(f"{doc_id}:".encode())
    damaged = []
    for run in runs:
        check = zlib.crc32(run if run.isascii() else run.decode("latin-1").encode(), start)
        if check % DAMAGED == 0:
            damaged.append((run, check % len(run)))
    # All letters go at once: a shortened run may equal another run that lacks a letter too, and must not lose a second one.
    for run, at, n in [(run, at, runs.pop(run)) for run, at in damaged]:
        runs[run[:at] + run[at + 1 :]] += n
    return runs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def passed_on():
        yield pa.record_batch({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})
        counts.clear()

    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            counts.update(words_of(doc_id, text))
            if len(counts) > MOST_WORDS:
                yield from passed_on()
    yield from passed_on()


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)`` for the words of ``docs`` that have enough letters and occurrences."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    counted = rows.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where((F.octet_length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT))


def group_counts(words: list[bytes]) -> np.ndarray:
    """One row for each word: how many letters it has of each group."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    cells = np.repeat(np.arange(len(words)), lengths) * N_GROUPS + _GROUP[np.frombuffer(b"".join(words), np.uint8)]
    return np.bincount(cells, minlength=len(words) * N_GROUPS).reshape(-1, N_GROUPS)


def _reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The subtries that each word can reach, with what it has spent: 0 nothing, 1 the surplus, 2 the deficit too."""
    steps = [(np.zeros(SHARED_LEVELS, np.int64), 0)]
    for i, surplus in enumerate(np.eye(SHARED_LEVELS, dtype=np.int64)):
        steps += [(surplus, 1), *((surplus - deficit, 2) for deficit in np.eye(SHARED_LEVELS, dtype=np.int64)[i + 1 :])]
    for batch in batches:
        counts = group_counts(batch.column("word").to_pylist())[:, :SHARED_LEVELS]
        for step, spent in steps:
            found = counts + step
            some = (found >= 0).all(1)
            subtrie = pa.FixedSizeListArray.from_arrays(found[some].ravel(), SHARED_LEVELS).cast(pa.list_(pa.int64()))
            kept = batch.filter(pa.array(some))
            spent_by_all = pa.array(np.full(kept.num_rows, spent, np.int32))
            yield pa.RecordBatch.from_arrays([subtrie, spent_by_all, *kept.columns], ["subtrie", "spent", "word", "n"])


def leaves(words: np.ndarray, searched: np.ndarray, spent: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search a trie depth first: each leaf's words and the searches that reach it.

    ``words`` (sorted) and ``searched`` hold letter counts by level, and ``spent`` what each search has spent before.
    """
    waiting = [(0, 0, len(words), np.arange(len(searched)), spent)] if len(words) else []
    while waiting:
        level, low, high, alive, spent = waiting.pop()
        if level == words.shape[1]:
            yield np.arange(low, high), alive
            continue
        column = words[low:high, level]
        cuts = [low, *(np.flatnonzero(np.diff(column)) + low + 1).tolist(), high]
        wanted = searched[alive, level]
        for i, j in zip(cuts, cuts[1:], strict=False):
            more = words[i, level] - wanted
            within = (more == 0) | ((more == 1) & (spent == 0)) | ((more == -1) & (spent == 1))
            if within.any():
                waiting.append((level + 1, i, j, alive[within], spent[within] + (more[within] != 0)))


class _Letters:
    """The letters of many words, kept by length."""

    def __init__(self, words: list[bytes]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.row = np.zeros(len(words), np.int64)
        self.table = {}
        for length in np.unique(self.lengths).tolist():
            same = np.flatnonzero(self.lengths == length)
            self.row[same] = np.arange(len(same))
            self.table[length] = np.frombuffer(b"".join([words[i] for i in same]), np.uint8).reshape(-1, length)

    def near(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether ``a`` becomes ``b`` by one replaced or left-out letter, for each pair of words as long or one longer."""
        found = np.zeros(len(a), bool)
        for length in np.unique(self.lengths[a]).tolist():
            for shorter in (0, 1):
                pairs = np.flatnonzero((self.lengths[a] == length) & (self.lengths[b] == length - shorter))
                step = max(1, 32 * PAIRS // length)
                for some in (pairs[i : i + step] for i in range(0, len(pairs), step)):
                    x, y = self.table[length][self.row[a[some]]], self.table[length - shorter][self.row[b[some]]]
                    if shorter:
                        # What agrees from the start and what agrees from the end must cover the shorter word.
                        start = np.logical_and.accumulate(x[:, :-1] == y, 1).sum(1)
                        end = np.logical_and.accumulate((x[:, 1:] == y)[:, ::-1], 1).sum(1)
                        found[some] = start + end >= length - 1
                    else:
                        found[some] = (x != y).sum(1) == 1
        return found


def _search(group: pa.Table) -> pa.Table:
    """``(word, near, near_n)``: each word found near to another in one subtrie, with its occurrences."""
    words, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
    spent = group.column("spent").to_numpy()
    letters, counts = _Letters(words.to_pylist()), group_counts(words.to_pylist())[:, SHARED_LEVELS:]
    home, searches = np.flatnonzero(spent < 0), np.flatnonzero(spent >= 0)
    home = home[np.lexsort(counts[home].T[::-1])]
    pairs: list[np.ndarray] = []
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def compare():
        a, b = (np.concatenate(side) for side in zip(*waiting, strict=True))
        waiting.clear()
        near = letters.near(a, b)
        a, b = a[near], b[near]
        # Where all groups have equal counts, the search for the other word finds the pair too.
        one_way = (spent[b] > 0) | (counts[a] != counts[b]).any(1)
        pairs.extend([np.stack([a, b]), np.stack([b[one_way], a[one_way]])])

    for leaf, alive in leaves(counts[home], counts[searches], spent[searches]):
        step = max(1, PAIRS // len(leaf))
        for some in (searches[alive[i : i + step]] for i in range(0, len(alive), step)):
            waiting.append((np.repeat(home[leaf], len(some)), np.tile(some, len(leaf))))
            size += len(leaf) * len(some)
            if size >= PAIRS:
                compare()
                size = 0
    if waiting:
        compare()
    word, near = np.concatenate([np.zeros((2, 0), np.int64), *pairs], 1)
    return pa.table({"word": words.take(pa.array(word)), "near": words.take(pa.array(near)), "near_n": n[near]})


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)`` for every two words that are one letter apart, both ways round.

    ``words`` is a stored table of different words (``word``, ``n``).
    """
    reach = words.mapInArrow(_reachable, "subtrie array<long>, spent int, word binary, n long")
    homes = reach.where("spent = 0").withColumn("spent", F.lit(-1))
    sizes = homes.groupBy("subtrie").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cuts = reach.groupBy("subtrie").agg(F.ceil(F.count("*") / SEARCHES).cast("int").alias("cuts"))
    sizes = stored(sizes.join(cuts, "subtrie"), "subtries")

    def dealt(rows: DataFrame, own: str, others: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        rows = rows.join(sizes, "subtrie").withColumn(own[:-1], F.pmod(F.xxhash64("word"), F.col(own)).cast("int"))
        rows = rows.withColumn(others[:-1], F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        return rows.select("subtrie", "block", "cut", "spent", "word", "n")

    rows = dealt(homes, "blocks", "cuts").unionByName(dealt(reach, "cuts", "blocks"))
    return rows.groupBy("subtrie", "block", "cut").applyInArrow(_search, "word binary, near binary, near_n long")


def with_roots(forms: DataFrame, most: int) -> DataFrame:
    """``(word, root)``: the last form reached from each word of ``forms`` (``word``, ``form``).

    A form is ``TIMES`` as common as its word, which bounds the steps to the most
    common word, one with ``most`` occurrences.  Each round doubles the steps taken.
    """
    roots, steps = forms.select("word", F.col("form").alias("root")), 1
    while LEAST_COUNT * TIMES**steps < most:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots, steps = stored(roots, "word-roots"), 2 * steps
    return roots


def variants(docs: DataFrame) -> DataFrame:
    """Every word of ``docs`` (``doc_id``, ``text``) with the more common word it is a spelling of, if any.

    A word is a run of letters from A to Z or U+00C0 to U+00FF, with only A to Z
    put in lower case, that has ``LEAST_LETTERS`` and ``LEAST_COUNT`` occurrences.
    Null texts have no words.

    Returns ``word``, ``form`` (the most common near word, if ``TIMES`` as common; the
    first in code-point order of several), ``root`` (the last word when forms are
    followed), ``n``, ``n_near`` and ``form_n``.
    """
    workspace.ship_package(docs.sparkSession)
    words = stored(count_words(docs), "counted-runs")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near_n")).alias("form_n"),
    )
    found = stored(found, "word-forms")
    roots = with_roots(found.where("form is not null"), words.agg(F.max("n")).head()[0] or 0)

    texts = [F.decode(c, "ISO-8859-1").alias(name) for c, name in (("word", "word"), ("form", "form"), (F.coalesce("root", "word"), "root"))]
    return found.join(roots, "word", "left").select(*texts, "n", "n_near", "form_n")
