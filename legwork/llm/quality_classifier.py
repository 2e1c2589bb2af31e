"""Document quality by a small byte-level convolutional network in numpy.

A filter is four rows of weights, one for each byte of a window of four. Each document is cut into
chunks that overlap by three bytes, so that every window of the whole text lies in one chunk. A filter's
value for a chunk is its largest response there; the values, averaged over the chunks, are combined into one
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 4
CHUNK = 256
# Bytes scored at once; bounds a worker's memory, whatever a document's length.
BLOCK_BYTES = 1 << 20


class ByteNet:
    """Filters ``taps`` (4, 256, filters), chunk offsets, and the weights that combine the pooled values."""

    def __init__(self, filters: int = 8, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.taps = rng.normal(0, 0.3, (WIDTH, 256, filters)).astype(np.float32)
        self.offsets = np.zeros(filters, np.float32)
        self.mix = rng.normal(0, 0.3, filters).astype(np.float32)
        self.bias = np.float32(0)
        self._pairs: np.ndarray | None = None

    def responses(self, data: np.ndarray) -> np.ndarray:
        """Each filter's largest response in each chunk of ``data``, bytes padded to whole chunks plus 3."""
        if self._pairs is None:
            first = self.taps[0][:, None] + self.taps[1][None]
            last = self.taps[2][:, None] + self.taps[3][None]
            self._pairs = np.ascontiguousarray(np.stack([first, last]).reshape(2, 65536, -1).transpose(2, 0, 1))
        two = data[:-1].astype(np.uint16) << 8 | data[1:]
        head, tail = two[:-2], two[2:]
        return np.stack([(t[0].take(head) + t[1].take(tail)).reshape(-1, CHUNK).max(axis=1) for t in self._pairs], axis=1)

    def combine(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.mix + self.bias, -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of each text; memory is bounded by BLOCK_BYTES and the longest text."""
        out, block, size = [], [], 0
        for text in texts:
            block.append(text)
            size += len(text) + CHUNK
            if size >= BLOCK_BYTES:
                out.append(self._score_block(block))
                block, size = [], 0
        return np.concatenate([*out, self._score_block(block)]) if block or not out else np.concatenate(out)

    def _score_block(self, texts: list[bytes]) -> np.ndarray:
        if not texts:
            return np.zeros(0, np.float32)
        chunks = np.array([max(1, -(-len(t) // CHUNK)) for t in texts])
        data = np.frombuffer(b"".join(t.ljust(n * CHUNK, b"\0") for t, n in zip(texts, chunks)) + bytes(WIDTH - 1), np.uint8)
        top = np.maximum(self.responses(data) + self.offsets, 0)
        starts = np.concatenate([[0], np.cumsum(chunks)[:-1]])
        return self.combine(np.add.reduceat(top, starts, axis=0) / chunks[:, None])

    def train(self, texts: list[bytes], labels: np.ndarray, steps: int = 560, rate: float = 0.01, seed: int = 5) -> None:
        """Fit all weights to the log loss with Adam, both labels counting alike.

        Only the strongest window of a chunk gets a gradient. The number of steps doesn't depend on the sample.
        """
        rng = np.random.default_rng(seed)
        share = np.where(labels == 1, labels.mean(), 1 - labels.mean())
        weight = (0.5 / share).astype(np.float32)
        per_epoch = max(1, len(texts) // 64)
        params = [self.taps, self.offsets, self.mix]
        first, second, bias = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], np.zeros(2)
        step = 0
        for _ in range(-(-steps // per_epoch)):
            order = rng.permutation(len(texts))
            for batch in np.array_split(order, per_epoch):
                chunks = np.array([max(1, -(-len(texts[i]) // CHUNK)) for i in batch])
                data = np.frombuffer(
                    b"".join(texts[i].ljust(n * CHUNK, b"\0") for i, n in zip(batch, chunks)) + bytes(WIDTH - 1), np.uint8
                )
                windows = np.lib.stride_tricks.sliding_window_view(data, WIDTH)
                value = sum(self.taps[j][windows[:, j]] for j in range(WIDTH)).reshape(len(windows) // CHUNK, CHUNK, -1)
                best = value.argmax(axis=1)
                top = np.take_along_axis(value, best[:, None], axis=1)[:, 0] + self.offsets
                starts = np.concatenate([[0], np.cumsum(chunks)[:-1]])
                pooled = np.add.reduceat(np.maximum(top, 0), starts, axis=0) / chunks[:, None]
                error = ((self.combine(pooled) - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
                back = np.repeat(error[:, None] * self.mix / chunks[:, None], chunks, axis=0) * (top > 0)
                grads = [np.zeros_like(self.taps), back.sum(axis=0), error @ pooled]
                at = best + np.arange(len(best))[:, None] * CHUNK
                for j in range(WIDTH):
                    np.add.at(grads[0][j], (data[at + j], np.arange(at.shape[1])[None]), back)
                grads[0] += 1e-5 * self.taps
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
                g = float(error.sum())
                bias += (0.1 * (g - bias[0]), 0.001 * (g * g - bias[1]))
                self.bias -= np.float32(rate * (bias[0] / (1 - 0.9**step)) / (np.sqrt(bias[1] / (1 - 0.999**step)) + 1e-8))
        self._pairs = None


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fixed fifth of the ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _excerpt(text: Column, characters: int, pieces: int = 16) -> Column:
    """The whole text, or ``pieces`` evenly spaced parts of a longer one, ``characters`` in all; only training uses this."""
    length = max(1, characters // pieces)
    gap = (F.length(text) - length) / (pieces - 1)
    parts = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substr(text, (i * gap).cast("int") + 1, F.lit(length)))
    return F.when(F.length(text) <= pieces * length, text).otherwise(F.array_join(parts, ""))


def train(docs: DataFrame, labels: DataFrame, most: int = 3000, excerpt: int = 8192) -> ByteNet | None:
    """A network fitted to ``labels`` (``doc_id``, ``quality`` 0 or 1) on at most ``most`` documents.

    Held-out documents and labels that are null are left out. The sample is spread evenly over the
    ids by a hash, of rows that share an id and a label one counts, and a long text gives ``excerpt`` characters from all over it, so the driver holds a bounded amount.
    Without two kinds of labels there is nothing to learn, and the result is None.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # An id may be repeated in any number of rows.
    text = F.coalesce("text", F.lit(""))
    first = F.min(F.struct(F.xxhash64(text).alias("hash"), _excerpt(text, excerpt).alias("text"))).alias("first")
    rows = rows.groupBy("doc_id", "quality").agg(first).select("doc_id", "quality", "first.text").toPandas()
    rows = rows.sort_values(["doc_id", "quality", "text"])
    if rows["quality"].nunique() < 2:
        return None
    net = ByteNet()
    net.train([t.encode("utf-8") for t in rows["text"]], rows["quality"].to_numpy(np.float32))
    return net


def score(text: Column, net: ByteNet | None) -> Column:
    """The probability that a text is of good quality, over all of its bytes.

    A null text scores as an empty one. Without a network every score is 1, so that nothing is rejected.
    """
    if net is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(net.score([(t or "").encode("utf-8") for t in texts]), dtype="float64")

    return probability(text)
