"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence takes the longest piece left and then the
combination of other pieces that fills it best, found by dynamic programming
over the sums that the available lengths can reach (one bit for each sum).

What is available is a count for each length, at most as many as a sequence has
tokens, so the plan is made from a small table however many documents there
are.  A combination is used as often as the counts allow before the next one is
sought.  Pieces then find their places by their number among those of their
length: each task numbers its own as it writes them, and the tasks' counts say
where its numbers start.  Token ids are therefore never shuffled for the plan.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changefold import workspace
from changefold.llm.columns import stored
from changefold.llm.tokens import Encoder

SEQUENCE = 1024
END_OF_DOCUMENT = 2

Combination = list[tuple[int, int]]  # (length, how many)


def fullest(counts: dict[int, int], room: int) -> Combination:
    """The available lengths that add up closest to ``room`` without exceeding it.

    Longer pieces are tried first, so the short ones stay for later gaps.
    """
    reached = 1  # bit s: the sum s can be reached
    within = (1 << (room + 1)) - 1
    steps = []
    for length in sorted((x for x, n in counts.items() if n and x <= room), reverse=True):
        before, left, many = reached, min(counts[length], room // length), 1
        while left:
            many = min(many, left)
            reached |= (reached << (length * many)) & within
            left, many = left - many, many * 2
        if reached != before:
            steps.append((length, before))
        if reached >> room:
            break
    total = reached.bit_length() - 1
    chosen = []
    for length, before in reversed(steps):
        n = 0
        while not before >> total & 1:
            total, n = total - length, n + 1
        if n:
            chosen.append((length, n))
    return chosen


def plan(counts: dict[int, int], size: int = SEQUENCE) -> tuple[list[tuple[int, ...]], int]:
    """Places for all pieces, given how many there are of each length, and the number of sequences.

    A place ``(length, first, last, each, sequence, offset)`` says: the pieces
    numbered ``first`` to ``last`` of this length go, ``each`` in turn, to the
    sequences from ``sequence`` on, one behind the other from ``offset``.
    """
    left = dict(counts)
    used = dict.fromkeys(counts, 0)
    places, sequences = [], 0
    for longest in sorted(counts, reverse=True):
        while left[longest]:
            left[longest] -= 1
            chosen = dict(fullest(left, size - longest))
            left[longest] += 1
            chosen[longest] = chosen.get(longest, 0) + 1
            times = min(left[length] // n for length, n in chosen.items())
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                places.append((length, used[length], used[length] + n * times - 1, n, sequences, offset))
                used[length] += n * times
                left[length] -= n * times
                offset += n * length
            sequences += times
    return places, sequences


def _pieces(definition, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(definition.value), END_OF_DOCUMENT.to_bytes(4, "little")
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, columns = [], [[] for _ in range(6)]
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encoder.encode(text or "") + end
                length = len(ids) // 4
                first = length % size or size
                cuts = [0, *range(first, length + 1, size)] if length > size else [0, length]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    own = ids[4 * a : 4 * b]
                    rows.append(row)
                    for column, value in zip(columns, (piece, a, b - a, zlib.crc32(own), seen[b - a], own), strict=True):
                        column.append(value)
                    seen[b - a] += 1
            made = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32())]
            made += [pa.array(c, pa.int64()) for c in columns[1:5]]
            made.append(pa.array([task] * len(rows), pa.int32()))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "nth_in_task", "task"]
            if with_ids:
                flat = np.frombuffer(b"".join(columns[5]), "<i4")
                made.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(columns[2])]).astype(np.int32), flat))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(made, names)

    return run


def pack(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A document is its token ids and an end mark; only one longer than ``size`` is
    cut, the first piece taking what full pieces leave.  Null texts count as
    empty and are an end mark alone; repeated rows are packed each.  ``with_ids``
    adds the pieces' token ids.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, nth_in_task long, task int"
    pieces = stored(
        docs.select("doc_id", "text").mapInArrow(
            _pieces(definition, size, with_ids), schema + ", ids array<int>" * with_ids
        ),
        "token-pieces",
    )
    per_task = stored(pieces.groupBy("length", "task").count(), "piece-counts")
    totals = per_task.groupBy("length").agg(F.sum("count").alias("count")).collect()  # at most ``size`` rows
    places, _ = plan({r["length"]: r["count"] for r in totals}, size)
    table = spark.createDataFrame(places, "of_length long, first long, last long, each long, sequence long, from_offset long")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("from_nth"))
    nth = pieces.join(starts, ["length", "task"]).withColumn("nth", F.col("from_nth") + F.col("nth_in_task"))
    turn = F.col("nth") - F.col("first")
    return nth.join(
        F.broadcast(table),  # a few places for each length
        (F.col("length") == F.col("of_length")) & F.col("nth").between(F.col("first"), F.col("last")),
    ).select(
        *(c for c in pieces.columns if c not in ("nth_in_task", "task")),
        (F.col("sequence") + F.floor(turn / F.col("each"))).alias("sequence_id"),
        (F.col("from_offset") + turn % F.col("each") * F.col("length")).alias("offset"),
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids, doc_ids, lengths)`` from pieces packed with their ids: the rows a training run reads."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("p"))  # together as long as one sequence
        .select(
            "sequence_id",
            F.flatten("p.ids").alias("ids"),
            F.col("p.doc_id").alias("doc_ids"),
            F.col("p.length").alias("lengths"),
        )
    )
