"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Test items are cut into windows of consecutive words. The automaton holds anchors: three words of an item, so spaced that
every window has one. Each word is written as two characters taken from its hash, which keeps the automaton small. It passes
over each normalised text once; the windows around a hit are then looked up among those of the items, and mapped
back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))
ANCHOR = 3
# Test items are sent to the workers in blocks of about so many bytes of text; a worker needs some 17 bytes of memory for each.
BLOCK_BYTES = 50 << 20
RESULT = "n_words long, n_hit long, items array<string>, spans array<struct<start: int, end: int>>"

Hits = tuple[set[int], set[str]]


def normalised(text: str | None) -> list[str]:
    """The words of a text, ASCII capitals lower-cased; none for a null text."""
    folded = (text or "").encode("utf-8").translate(_FOLD)
    return [w for w in folded.decode("utf-8").split(" ") if w]


def _hashes(words: list[str]) -> np.ndarray:
    """A number for each word; the same word has the same one within a process, and none leaves it."""
    return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)


def _written(hashes: np.ndarray) -> str:
    """Two characters for each word; first and second ones differ, so that a match can't begin inside a word."""
    low = (hashes & np.uint64(0xFFFF)).astype("<u4")
    return np.stack([1 + (low & 255), 257 + (low >> 8)], axis=1).tobytes().decode("utf-32-le")


def _keys(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """One number for each window of ``size`` words, by the words and their order."""
    keys = np.zeros(len(starts), np.uint64)
    for i in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + i]
    return keys


class Windows:
    """An automaton over the word windows of test items, ``(item_id, text)`` each."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int) -> None:
        self.width, self.anchor = width, min(ANCHOR, width)
        self.step = width + 1 - self.anchor
        self.items = [item for item, _ in items]
        self.automaton = ahocorasick.Automaton()
        # The sizes of the windows that an anchor may belong to; equal sets are held once.
        shared: dict[frozenset[int], frozenset[int]] = {}
        hashes, keys, starts, owners, total = [], [], [], [], 0
        for owner, (_, text) in enumerate(items):
            own = _hashes(normalised(text))
            if not len(own):
                continue
            size = min(width, len(own))
            length = min(self.anchor, size)
            written = _written(own)
            for at in range(0, len(own) - length + 1, self.step) if size == width else (0,):
                code = written[2 * at : 2 * (at + length)]
                sizes = self.automaton.get(code, frozenset()) | {size}
                self.automaton.add_word(code, shared.setdefault(sizes, sizes))
            first = np.arange(len(own) - size + 1)
            hashes.append(own)
            keys.append(_keys(own, first, size))
            starts.append((first + total).astype(np.uint32))
            owners.append(np.full(len(first), owner, np.uint32))
            total += len(own)
        self.empty = not hashes
        if self.empty:
            return
        self.automaton.make_automaton()
        self.hashes = np.concatenate(hashes)
        every = np.concatenate(keys)
        order = np.argsort(every)
        # Different windows in order of their keys; those of number i have the owners from first[i] to first[i + 1].
        self.keys, first = np.unique(every[order], return_index=True)
        self.first = np.append(first, len(order)).astype(np.uint32)
        self.starts = np.concatenate(starts)[order[first]]
        self.owners = np.concatenate(owners)[order]

    def _candidates(self, hashes: np.ndarray) -> dict[int, set[int]]:
        """Where windows may start that hold an anchor, by their size."""
        found: dict[int, set[int]] = defaultdict(set)
        for end, sizes in self.automaton.iter(_written(hashes)):
            for size in sizes:
                at = (end + 1) // 2 - min(self.anchor, size)
                first = max(0, at - self.step + 1) if size == self.width else at
                found[size].update(range(first, min(at, len(hashes) - size) + 1))
        return found

    def hits(self, words: list[str]) -> Hits:
        """The positions of the words inside any window, and the items that those windows come from."""
        inside: set[int] = set()
        items: set[str] = set()
        if self.empty or not words:
            return inside, items
        hashes = _hashes(words)
        for size, found in self._candidates(hashes).items():
            starts = np.fromiter(found, np.int64, len(found))
            keys = _keys(hashes, starts, size)
            number = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            same = self.keys[number] == keys
            for start, i in zip(starts[same].tolist(), number[same].tolist()):
                if np.array_equal(self.hashes[self.starts[i] :][:size], hashes[start : start + size]):
                    inside.update(range(start, start + size))
                    items.update(self.items[o] for o in self.owners[self.first[i] : self.first[i + 1]].tolist())
        return inside, items


def _spans(text: str, inside: set[int]) -> list[dict[str, int]]:
    """Offsets in the original text of the runs of words at the positions ``inside``, ends exclusive."""
    runs: list[dict[str, int]] = []
    before = -2
    for i, word in enumerate(WORD.finditer(text) if inside else ()):
        if i in inside:
            if before == i - 1:
                runs[-1]["end"] = word.end()
            else:
                runs.append({"start": word.start(), "end": word.end()})
            before = i
    return runs


class _Scan:
    """The test items as broadcast blocks, and the search of texts against them."""

    def __init__(self, benchmark: DataFrame, width: int) -> None:
        items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
        total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        n = total // BLOCK_BYTES + 1
        part = F.pmod(F.xxhash64("text"), F.lit(n))
        send = benchmark.sparkSession.sparkContext.broadcast
        self.blocks = [send([tuple(r) for r in items.filter(part == i).collect()]) for i in range(n)]
        self.width = width

    def __call__(self, batches: Iterator[pd.Series]) -> Iterator[tuple[pd.Series, list[list[str]], list[Hits]]]:
        """Each batch of texts with their words and what ``Windows.hits`` finds in them."""
        only = Windows(self.blocks[0].value, self.width) if len(self.blocks) == 1 else None
        for batch in batches:
            texts = [normalised(t) for t in batch]
            found: list[Hits] = [(set(), set()) for _ in texts]
            for block in self.blocks:
                windows = only or Windows(block.value, self.width)
                for words, (inside, owners) in zip(texts, found):
                    more = windows.hits(words)
                    inside |= more[0]
                    owners |= more[1]
            yield batch, texts, found


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``) what it shares with ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id, n_words, n_hit, items, spans``: the words in all, those inside an occurrence of ``width``
    consecutive words of an item (or of a whole shorter item), the ids of such items as sorted strings, and
    the passages as character offsets. Null and empty texts have no words, items without words match nothing, and
    items without an id mark words but aren't listed. Other columns are ignored.

    Test items are sent to the workers whole, in blocks of a bounded size; a worker holds the automaton of one block
    at a time.
    """
    scan = _Scan(benchmark, width)

    @F.pandas_udf(RESULT)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch, texts, found in scan(batches):
            yield pd.DataFrame(
                {
                    "n_words": [len(w) for w in texts],
                    "n_hit": [len(inside) for inside, _ in found],
                    "items": [sorted(x for x in owners if x is not None) for _, owners in found],
                    "spans": [_spans(t, inside) for t, (inside, _) in zip(batch, found)],
                }
            )

    return docs.select("doc_id", search("text").alias("_r")).select("doc_id", "_r.*")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The rows of ``docs`` whose text shares no window of words with ``benchmark``, in the columns of ``docs``."""
    scan = _Scan(benchmark, width)

    @F.pandas_udf("boolean")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for _, _, found in scan(batches):
            yield pd.Series([not inside for inside, _ in found], dtype=bool)

    return docs.filter(clean("text"))
