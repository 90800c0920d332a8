"""Texts that share most of their word sequences, found by MinHash banding.

1. Every text becomes a set of hashed five-word sequences and a MinHash
   signature, cut into bands.  The numbers of bands and rows follow from the
   recall wanted at the similarity threshold.
2. Texts that agree in a band are candidates.  The shuffle on band hashes ties
   each to one of them, and connected candidates form a family.
3. The families' texts are compared on their full sets.  A large family is cut
   into blocks, and each pair of blocks is one task's work.
4. Verified links give the classes: the connected components.

Copies of a text share one signature and count once in every comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold import workspace
from changefold.llm.columns import free_name, stored
from changefold.llm.components import components

WORDS = 5
SIMILARITY = 0.8
#: Share of the pairs exactly at the threshold that banding must bring together.
RECALL = 0.9999
MOST_HASHES = 80
#: Texts of one family compared in one task are two blocks of this size at most.
BLOCK = 1500
#: Texts of small families handled in one call.
TOGETHER = 2000
#: Cells of the text-by-sequence matrix held at once.
CELLS = 8_000_000

_ODD = np.random.default_rng(20).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_and_rows(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """The most rows a band, and the fewest bands, that reach ``recall`` at ``similarity``."""
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most_hashes:
            best = bands, rows
    if best is None:
        raise ValueError(f"{most_hashes} hashes cannot reach recall {recall} at similarity {similarity}")
    return best


def text_key(text: Column) -> Column:
    """16 bytes that stand for a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def word_hashes(text: Column) -> Column:
    """A hash for each word between white space, filled up to one sequence with zeros."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.concat(hashes, F.array_repeat(F.lit(0).cast("long"), F.greatest(F.lit(0), WORDS - F.size(words))))


def sequence_hashes(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word sequences of all rows, one row after the other, and where each row starts."""
    ends = words.offsets.to_numpy().astype(np.int64)
    values = words.values.to_numpy()[ends[0] : ends[-1]].view(np.uint64)
    ends = ends - ends[0]
    total = np.zeros(max(0, len(values) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        total += values[k : len(values) - WORDS + 1 + k] * _ODD[k]
    total ^= total >> np.uint64(29)
    total *= _ODD[WORDS]
    total ^= total >> np.uint64(32)
    inside = np.ones(len(total), bool)
    inside[(ends[1:-1, None] - np.arange(1, WORDS)).ravel()] = False
    return total[inside], ends[:-1] - (WORDS - 1) * np.arange(len(ends) - 1)


def _with_bands(bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                hashes, starts = sequence_hashes(batch.column("words"))
                found = np.zeros((batch.num_rows, bands), np.uint64)
                for k in range(bands * rows):
                    band, row = divmod(k, rows)
                    least = np.minimum.reduceat(hashes * _ODD[100 + k], starts)
                    found[:, band] = (found[:, band] + (least ^ (least >> np.uint64(31)))) * _ODD[row] + np.uint64(band)
                found ^= found >> np.uint64(32)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.arange(0, found.size + 1, bands, dtype=np.int32)), pa.array(found.ravel().view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), lists], ["text_key", "bands"])

    return run


def signatures(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``(text_key, bands)`` once for each different text."""
    workspace.ship_package(docs.sparkSession)
    bands, rows = bands_and_rows(similarity, recall)
    return (
        docs.select(text_key(F.col("text")).alias("text_key"), word_hashes(F.col("text")).alias("words"))
        .mapInArrow(_with_bands(bands, rows), "text_key binary, bands array<long>")
        .groupBy("text_key")
        .agg(F.first("bands").alias("bands"))
    )


def families(signed: DataFrame) -> DataFrame:
    """``(text_key, family)`` for the texts that agree with another in some band, directly or through others."""
    banded = signed.select("text_key", F.posexplode("bands").alias("band", "value"))
    leaders = (
        banded.groupBy("band", "value")
        .agg(F.min("text_key").alias("leader"), F.count("*").alias("texts"))
        .where("texts > 1")
        .drop("texts")
    )
    edges = banded.join(leaders, ["band", "value"]).select(F.col("text_key").alias("a"), F.col("leader").alias("b"))
    return components(edges).select(F.col("node").alias("text_key"), F.col("root").alias("family"))


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many members each set of ``left`` has in common with each of ``right``."""
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    columns, owners = columns[counts[columns] > 1], owners[counts[columns] > 1]
    used, columns = np.unique(columns, return_inverse=True)
    order = np.argsort(columns, kind="stable")
    columns, owners = columns[order], owners[order]
    common = np.zeros((len(left), len(right)), np.float32)
    step = max(1, CELLS // len(sets))
    for start in range(0, len(used), step):
        low, high = np.searchsorted(columns, [start, start + step])
        matrix = np.zeros((len(sets), min(step, len(used) - start)), np.float32)
        matrix[owners[low:high], columns[low:high] - start] = 1
        common += matrix[left] @ matrix[right].T
    return common


def _links(sets: list[np.ndarray], side: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each set's number of links and the first set of its connected part.

    ``side`` is 0 throughout where all sets are compared; with 0 and 1, only those of different sides are.
    """
    n, crossing = len(sets), bool(side.any())
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if crossing else left
    links, root = np.zeros(n, np.int64), np.arange(n)
    if not len(left) or not len(right):
        return links, root
    sizes = np.array([len(s) for s in sets], np.float32)
    common = _shared(sets, left, right)
    linked = common >= similarity * (sizes[left][:, None] + sizes[right][None, :] - common) - 1e-4
    if not crossing:
        np.fill_diagonal(linked, False)
        links[left] = linked.sum(1)
    else:
        links[left], links[right] = linked.sum(1), linked.sum(0)
    while True:
        least_right = np.where(linked, root[right][None, :], n).min(1)
        new = root.copy()
        new[left] = np.minimum(new[left], least_right)
        least_left = np.where(linked, new[left][:, None], n).min(0)
        new[right] = np.minimum(new[right], least_left)
        if (new == root).all():
            return links, root
        root = new


def _compare(similarity: float):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("family", "ascending"), ("text_key", "ascending")]).combine_chunks()
        keys = group.column("text_key").combine_chunks()
        side = group.column("side").to_numpy()
        hashes, starts = sequence_hashes(group.column("words").combine_chunks())
        sets = [np.unique(s) for s in np.split(hashes, starts[1:])]
        family = group.column("family").combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = np.flatnonzero(np.diff(family)) + 1
        links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for low, high in zip([0, *cuts], [*cuts, len(sets)], strict=True):
            links[low:high], own = _links(sets[low:high], side[low:high], similarity)
            root[low:high] = own + low
        some = np.flatnonzero(links)
        return pa.table({"text_key": keys.take(pa.array(some)), "root": keys.take(pa.array(root[some])), "links": links[some]})

    return run


def verified(docs: DataFrame, members: DataFrame, similarity: float) -> DataFrame:
    """``(text_key, root, links)``: links found in each comparison, and a linked text that ties its part together."""
    sizes = members.groupBy("family").agg(F.count("*").alias("texts"))
    together = members.count() // TOGETHER + 1
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    # In a family of one block nothing is paired, and many such families share a task's call.
    pairs = F.when(F.col("blocks") == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.col("blocks") - 1),
            lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")),
        )
    )
    placed = (
        members.join(sizes, "family")
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .select("text_key", "family", "blocks", "own", F.explode(pairs).alias("pair"))
        .select(
            "text_key",
            "family",
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("family"), F.lit(together)))
            .otherwise(F.xxhash64("family", "pair"))
            .alias("task"),
            ((F.col("pair.i") != F.col("pair.j")) & (F.col("own") == F.col("pair.j"))).cast("int").alias("side"),
        )
    )
    texts = docs.select(text_key(F.col("text")).alias("text_key"), "text").groupBy("text_key").agg(F.first("text").alias("text"))
    return (
        texts.join(placed, "text_key")
        .select("task", "family", "side", "text_key", word_hashes(F.col("text")).alias("words"))
        .groupBy("task")
        .applyInArrow(_compare(similarity), "text_key binary, root binary, links long")
    )


def link_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``(text_key, class_key, n_links)`` for every text of ``docs`` that is linked to a different one.

    A link joins two texts whose sets of five-word sequences have a Jaccard
    similarity of ``similarity`` or more.  Texts of fewer words count as one sequence.
    """
    members = stored(families(stored(signatures(docs, similarity, recall), "signatures")), "families")
    found = stored(verified(docs, members, similarity), "links")
    classes = components(found.select(F.col("text_key").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("text_key").agg(F.sum("links").alias("n_links"))
    return counts.join(classes.select(F.col("node").alias("text_key"), F.col("root").alias("class_key")), "text_key")


def classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``class_id``, ``n_links`` and ``n_copies``.

    ``class_id`` is the smallest ``doc_id`` of the class (null if it has none),
    ``n_links`` counts the different texts linked to this one, and ``n_copies``
    the other rows with the same text.  Null texts count as empty, and all empty
    texts are copies of each other.
    """
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    texts = rows.groupBy("text_key").agg(F.min("doc_id").alias("least_id"), (F.count("*") - 1).alias("n_copies"))
    texts = texts.join(link_texts(docs, similarity, recall), "text_key", "left")
    texts = stored(texts.withColumn("class_key", F.coalesce("class_key", "text_key")), "text-classes")
    ids = texts.groupBy("class_key").agg(F.min("least_id").alias("class_id"))
    texts = texts.join(ids, "class_key").select("text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies")
    return rows.join(texts, "text_key").drop("text_key")


def keep_one(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row of each class of near copies, with all columns: that of the smallest ``doc_id``.

    Among rows with the same ``doc_id`` and text, any one stays.
    """
    key, row = free_name(docs, "text_key"), free_name(docs, "row")
    linked = link_texts(docs, similarity, recall)
    ids = docs.select("doc_id", text_key(F.col("text")).alias("text_key")).join(linked, "text_key")
    keepers = ids.groupBy("class_key").agg(F.min_by("text_key", F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
    gone = stored(linked.join(keepers, "class_key").where("text_key != kept").select(F.col("text_key").alias(key)), "near-copies")
    return (
        docs.withColumn(key, text_key(F.col("text")))
        .join(gone, key, "left_anti")
        .groupBy(key)
        .agg(F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id")).alias(row))
        .select(f"{row}.*")
    )
