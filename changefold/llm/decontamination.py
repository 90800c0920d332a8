"""Find benchmark passages in training texts even where words were substituted.

1. A *mask* is a fixed pattern over consecutive words that looks at some and
   ignores the others.  Benchmark items are hashed under every mask at every
   position, so a passage with changed words still shares hashes with its item
   wherever the changes fall on ignored words.
2. The items' hashes set bits in a filter of fixed size that every task gets.
   Texts are hashed the same way; where the filter hits, the surrounding words
   are kept as a *region*.
3. Regions join the items on the hashes, and each hit is verified word by word
   along its alignment.

The texts are read once and never shuffled; only regions are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold import workspace
from changefold.llm.byte_words import word_hashes
from changefold.llm.columns import free_name, stored
from changefold.llm.near_duplicates import text_key

# Six words looked at in each; the dots are ignored.
MASKS = ("######", "###.###", "##.##.##", "#.##.#.##")
SPAN = max(map(len, MASKS))

#: Words that must agree in one stretch of an alignment (all words of shorter items), and their least share in it, in percent.
LEAST_WORDS = 10
LEAST_PERCENT = 70

#: The filter has some 512 bits for each hash, within these bounds (as powers of two).
BITS_PER_HASH = 512
FILTER_BITS = (20, 29)

_FACTORS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _masked(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, the hash at every position where it fits."""
    found = []
    for number, mask in enumerate(MASKS):
        length = max(0, len(words) - len(mask) + 1)
        total = np.full(length, _FACTORS[number], np.uint64)
        for k, sign in enumerate(mask):
            if sign == "#":
                total += words[k : k + length] * _FACTORS[8 + k]
        total ^= total >> np.uint64(31)
        total *= _FACTORS[number]
        found.append(total ^ (total >> np.uint64(32)))
    return found


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, starts = word_hashes(batch.column("text"))
        own = np.split(words, starts[1:-1])
        hits = [[(at, h) for of_mask in _masked(w) for at, h in enumerate(of_mask.view(np.int64).tolist())] for w in own]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("item_id"),
                pa.array([w.view(np.int64) for w in own], pa.list_(pa.int64())),
                pa.array([[{"at": at, "hash": h} for at, h in x] for x in hits], _HITS),
            ],
            ["item_id", "words", "hits"],
        )


_HITS = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))


def _filter(items: DataFrame) -> tuple[np.ndarray, int]:
    """Two bits set for each of the items' hashes, by its first and its last bits, and the size as a power of two."""
    count = items.agg(F.sum(F.size("hits"))).head()[0] or 0
    bits = min(max(int(count * BITS_PER_HASH).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    places = F.transform("hits.hash", lambda h: F.array(F.shiftrightunsigned(h, 64 - bits), h.bitwiseAND((1 << bits) - 1)))
    words = (
        items.select(F.explode(F.flatten(places)).alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("set"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("set").to_numpy()
    return table.view(np.uint64), bits


def _is_set(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _regions_with(shared, bits: int, reach: int):
    """Around every hit, the words within ``reach``; overlapping surroundings become one region."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for whole in batches:
            for low in range(0, whole.num_rows, 256):
                batch = whole.slice(low, 256)
                words, starts = word_hashes(batch.column("text"))
                at, hashes = [], []
                for number, found in enumerate(_masked(words)):
                    hit = np.flatnonzero(_is_set(table, found >> np.uint64(64 - bits)))
                    hit = hit[_is_set(table, found[hit] & np.uint64((1 << bits) - 1))]
                    row = np.searchsorted(starts, hit, "right")
                    hit = hit[hit + len(MASKS[number]) <= starts[row]]  # not across two texts
                    at.append(hit)
                    hashes.append(found[hit])
                at, hashes = np.concatenate(at), np.concatenate(hashes).view(np.int64)
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, hashes = at[order], hashes[order]
                row = np.searchsorted(starts, at, "right") - 1
                new = np.flatnonzero((np.diff(at, prepend=-4 * reach) > 2 * reach) | (np.diff(row, prepend=-1) != 0))
                rows: dict[str, list] = {"text_key": [], "start": [], "words": [], "hits": []}
                keys = batch.column("text_key")
                for a, b in zip(new, [*new[1:], len(at)], strict=True):
                    first = max(starts[row[a]], at[a] - reach)
                    last = min(starts[row[a] + 1], at[b - 1] + reach)
                    rows["text_key"].append(keys[int(row[a])].as_py())
                    rows["start"].append(int(first - starts[row[a]]))
                    rows["words"].append(words[first:last].view(np.int64))
                    rows["hits"].append([{"at": p, "hash": h} for p, h in zip((at[a:b] - first).tolist(), hashes[a:b].tolist(), strict=True)])
                yield pa.RecordBatch.from_pydict(rows, _REGION)

    return run


_REGION = pa.schema(
    [("text_key", pa.binary()), ("start", pa.int64()), ("words", pa.list_(pa.int64())), ("hits", _HITS)]
)


def most_agreeing(text: np.ndarray, item: np.ndarray, shift: int) -> int:
    """The most words that agree in a stretch with ``text[shift + i]`` against ``item[i]`` and the least share.

    Agreements and differences are weighed so that a stretch has the share if
    its sum is not negative.  For each end, the earliest start with such a sum
    has the most agreements.
    """
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    if high <= low:
        return 0
    same = text[low + shift : high + shift] == item[low:high]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 100 - LEAST_PERCENT, -LEAST_PERCENT))])
    agreed = np.concatenate([[0], np.cumsum(same)])
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    return int((agreed - agreed[starts]).max())


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(c) for c in ("words", "item_words", "shifts")]
        agreed = []
        for i in range(batch.num_rows):
            text, item, shifts = (c[i].values.to_numpy() for c in columns)
            found = [most_agreeing(text, item, int(s)) for s in shifts]
            agreed.append(sum(same for same in found if same >= min(LEAST_WORDS, len(item))))
        yield pa.RecordBatch.from_arrays(
            [batch.column("text_key"), batch.column("item_id"), pa.array(agreed, pa.int64())], ["text_key", "item_id", "n_words"]
        )


def leaked_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(text_key, item_id, n_words)`` for each text that repeats a stretch of a benchmark item.

    ``n_words`` is the number of words that agree, over all alignments found.
    Items of fewer than ``LEAST_WORDS`` words are reported where they occur whole.
    Items or texts shorter than a mask have no hashes and are never reported.
    Null texts count as empty; repeated items are reported once each ``item_id``.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    lower = F.lower(F.coalesce("text", F.lit("")))
    items = stored(
        benchmark.select("item_id", lower.alias("text"))
        .distinct()
        .mapInArrow(_item_words, "item_id long, words array<long>, hits array<struct<at:int,hash:long>>"),
        "benchmark-hashes",
    )
    table, bits = _filter(items)
    reach = max(SPAN, items.agg(F.max(F.size("words"))).head()[0] or 0)
    regions = stored(
        docs.select(text_key(F.col("text")).alias("text_key"), lower.alias("text"))
        .mapInArrow(
            _regions_with(spark.sparkContext.broadcast(table), bits, reach),
            "text_key binary, start long, words array<long>, hits array<struct<at:int,hash:long>>",
        )
        .dropDuplicates(["text_key", "start"]),
        "benchmark-regions",
    )
    sought = items.select(F.xxhash64("item_id", "words").alias("item"), F.explode("hits").alias("of_item"))
    aligned = (
        regions.select("text_key", "start", F.explode("hits").alias("hit"))
        .join(sought, F.col("hit.hash") == F.col("of_item.hash"))
        .groupBy("text_key", "start", "item")
        .agg(F.collect_set(F.col("hit.at") - F.col("of_item.at")).alias("shifts"))
    )
    return (
        aligned.join(regions.drop("hits"), ["text_key", "start"])
        .join(items.select("item_id", F.xxhash64("item_id", "words").alias("item"), F.col("words").alias("item_words")), "item")
        .select("text_key", "item_id", "words", "item_words", "shifts")
        .mapInArrow(_verify, "text_key binary, item_id long, n_words long")
        .where("n_words > 0")
        .groupBy("text_key", "item_id")
        .agg(F.sum("n_words").alias("n_words"))
    )


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text repeats a benchmark passage; the columns stay as they are."""
    key = free_name(docs, "text_key")
    leaked = stored(leaked_texts(docs, benchmark).select(F.col("text_key").alias(key)).distinct(), "leaked-texts")
    return docs.withColumn(key, text_key(F.col("text"))).join(leaked, key, "left_anti").drop(key)
