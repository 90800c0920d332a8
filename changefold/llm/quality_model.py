"""A small convolutional network over bytes that scores the quality of whole texts.

Every text is read in chunks of ``WIDTH`` bytes, one every ``STRIDE`` bytes, from
its first to its last.  Learned filters respond to each chunk; the strongest
response of each filter anywhere in the text is kept, and these are combined
into one probability.

The bytes carry a mark where the last four repeat four from shortly before, so
that filters can tell stuttering text from prose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold import workspace

WIDTH, STRIDE = 8, 4
DIMENSIONS, FILTERS = 8, 24
#: How far back a repetition is looked for, in bytes.
LAGS = range(3, 25)
#: Zeros around each piece, so that nothing is read across two texts.
MARGIN = 28
#: Longer texts are read in overlapping pieces; the pieces' strongest responses are those of the text.
PIECE = 65_536

#: Labelled texts that the network is fitted on, at most.
TRAINING_ROWS = 4_000
EPOCHS, BATCH, RATE = 10, 32, 0.01


@dataclass
class Network:
    symbols: np.ndarray  # (512, DIMENSIONS): bytes, then bytes with the repetition mark
    filters: np.ndarray  # (WIDTH * DIMENSIONS, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.symbols, self.filters, self.bias, self.weights, self.offset]


def _pieces(text: bytes) -> list[bytes]:
    return [text[max(0, at - MARGIN) : at + PIECE + WIDTH] for at in range(0, max(1, len(text)), PIECE)]


def _coded(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all pieces in one row, and the first and last-plus-one chunk of each, in turn."""
    bounds, at = [], MARGIN
    for piece in pieces:
        chunks = max(1, -(-len(piece) // STRIDE))
        bounds += [at // STRIDE, at // STRIDE + chunks]
        at += chunks * STRIDE + MARGIN
    data = np.zeros(at + WIDTH, np.uint8)
    for piece, first in zip(pieces, bounds[::2], strict=True):
        data[first * STRIDE : first * STRIDE + len(piece)] = np.frombuffer(piece, np.uint8)
    wide = data.astype(np.uint32)
    fours = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    repeats = np.zeros(len(fours), bool)
    for lag in LAGS:
        repeats[lag:] |= fours[lag:] == fours[:-lag]
    codes = data.astype(np.int16)
    codes[:-3] += repeats * np.int16(256)
    return codes, np.array(bounds)


def _chunks(network: Network, codes: np.ndarray) -> np.ndarray:
    """One row per chunk: its symbols' vectors, one behind the other."""
    vectors = network.symbols[codes]
    count = (len(codes) - WIDTH) // STRIDE + 1
    step = vectors.strides[0] * STRIDE
    return np.lib.stride_tricks.as_strided(vectors, (count, WIDTH * DIMENSIONS), (step, vectors.itemsize))


def _responses(network: Network, codes: np.ndarray) -> np.ndarray:
    return _chunks(network, codes) @ network.filters


def probabilities(network: Network, texts: list[bytes]) -> np.ndarray:
    """The probability of good quality for each text."""
    pieces = [_pieces(t) for t in texts]
    codes, bounds = _coded([p for own in pieces for p in own])
    strongest = np.maximum.reduceat(_responses(network, codes), bounds, axis=0)[::2]
    strongest = np.maximum.reduceat(strongest, np.cumsum([0, *map(len, pieces[:-1])]), axis=0)
    score = np.maximum(strongest + network.bias, 0).astype(np.float64) @ network.weights + network.offset
    return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def fit(texts: list[bytes], good: np.ndarray, seed: int = 0) -> Network:
    """Fit a network by gradient descent (Adam).  Only each filter's strongest chunk of a text gets a gradient."""
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(0, 0.5, (512, DIMENSIONS)).astype(np.float32),
        rng.normal(0, 0.2, (WIDTH * DIMENSIONS, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, FILTERS).astype(np.float32),
        np.zeros(1, np.float32),
    )
    means = [np.zeros_like(p) for p in network.parameters()]
    squares = [np.zeros_like(p) for p in network.parameters()]
    turn = 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), BATCH):
            chosen = order[at : at + BATCH]
            pieces = [_pieces(texts[i]) for i in chosen]
            codes, bounds = _coded([p for own in pieces for p in own])
            responses = _responses(network, codes)
            firsts = np.cumsum([0, *map(len, pieces)])
            peaks = np.empty((len(chosen), FILTERS), np.int64)
            for row, (a, b) in enumerate(zip(firsts, firsts[1:], strict=False)):
                places = np.concatenate([np.arange(bounds[2 * k], bounds[2 * k + 1]) for k in range(a, b)])
                peaks[row] = places[responses[places].argmax(0)]
            sums = responses[peaks, np.arange(FILTERS)] + network.bias
            active = np.maximum(sums, 0)
            p = 1 / (1 + np.exp(-np.clip(active @ network.weights + network.offset, -50, 50)))
            error = ((p - good[chosen]) / len(chosen)).astype(np.float32)
            back = error[:, None] * network.weights * (sums > 0)
            windows = _chunks(network, codes)[peaks]  # text, filter, values of the chunk
            to_symbols = np.zeros_like(network.symbols)
            places = peaks[..., None] * STRIDE + np.arange(WIDTH)
            spread = (back[..., None] * network.filters.T).reshape(*peaks.shape, WIDTH, DIMENSIONS)
            np.add.at(to_symbols, codes[places], spread)
            gradients = [
                to_symbols,
                np.einsum("tf,tfv->vf", back, windows),
                back.sum(0),
                error @ active,
                error.sum(keepdims=True),
            ]
            turn += 1
            for value, gradient, mean, square in zip(network.parameters(), gradients, means, squares, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                value -= RATE * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.999**turn)) + 1e-8)
    return network


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Network:
    """Fit a network on at most ``rows`` labelled documents that are not held out, chosen by a hash of the id.

    Rows without an id, text or label teach nothing.  With no labelled row left
    the network stays as it starts and its scores mean nothing.
    """
    chosen = (
        labels.where(~is_held_out(F.col("doc_id")) & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    sample = (
        docs.where("text is not null")
        .select("doc_id", F.col("text").cast("binary").alias("text"))
        .join(F.broadcast(chosen), "doc_id")  # ``rows`` rows at most
        .select("doc_id", "text", "quality")
        .limit(rows)
        .toArrow()
        .sort_by([("doc_id", "ascending")])
    )
    return fit(sample.column("text").to_pylist(), sample.column("quality").to_numpy().astype(np.float32))


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs``, read whole; null texts count as empty."""
    workspace.ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores = [probabilities(network, texts[at : at + 32]) for at in range(0, len(texts), 32)]
            found = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], ["doc_id", "score"])

    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    return docs.select("doc_id", text).mapInArrow(run, "doc_id long, score double")
