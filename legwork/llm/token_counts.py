"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

Two neighbouring chunks are spliced where both have a token boundary that the whole text must have as well: between two
characters that stand side by side in no piece of the vocabulary, as no merge can reach across them. That holds in front of
most blanks, and between many characters of scripts that are written without blanks. Chunks whose overlap has no such
boundary get a wider one.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

BLANK = "▁"
# Put in front of a chunk that begins at a splice, as the encoder joins a blank of its own to the first character.
GUARD = "\n"
AT_ONCE = 64


class TokenCounter:
    """Counts the tokens that a sentencepiece model gives for a text, without begin and end tokens.

    Texts over ``chunk`` UTF-8 bytes are encoded in chunks that overlap by ``overlap`` bytes at first.
    """

    def __init__(self, model: bytes, chunk: int = 65_536, overlap: int = 512) -> None:
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk, overlap
        ids = range(self.encoder.get_piece_size())
        pieces = [self.encoder.id_to_piece(i) for i in ids if not self.encoder.is_byte(i) and not self.encoder.is_control(i)]
        self.joined = {pair for p in pieces for pair in zip(p, p[1:])}
        # Bytes of the text that a token stands for.
        self.widths = np.array([1 if self.encoder.is_byte(i) else len(self.encoder.id_to_piece(i).replace(BLANK, " ").encode()) for i in ids])
        # Only if each character stays as it is, and unknown ones are never joined, do the pieces tell where a text can be cut.
        spec = sentencepiece_model_pb2.ModelProto.FromString(model).normalizer_spec
        plain = not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.can_splice = plain and any(map(self.encoder.is_byte, ids)) and not any(GUARD in p for p in pieces)

    def counts(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text, given in UTF-8."""
        short = [t if len(t) <= self.chunk or not self.can_splice else b"" for t in texts]
        counts = []
        # Few texts at a time, as all of their token ids are held at once.
        for i in range(0, len(texts), AT_ONCE):
            encoded = self.encoder.encode(short[i : i + AT_ONCE], num_threads=1)
            part = zip(texts[i : i + AT_ONCE], short[i : i + AT_ONCE], encoded)
            counts += [len(ids) if s or not t else self._spliced(t) for t, s, ids in part]
        return counts

    @staticmethod
    def _character(text: bytes, at: int) -> int:
        """The start of the character that the byte ``at`` belongs to."""
        while at < len(text) and text[at] & 0xC0 == 0x80:
            at -= 1
        return at

    def _boundaries(self, text: bytes, start: int, end: int) -> np.ndarray:
        """Where the tokens of ``text[start:end]`` begin, as offsets in ``text``; the encoder's own blank comes before ``start``."""
        widths = self.widths[self.encoder.encode(text[start:end])]
        return start - 1 + np.cumsum(widths) - widths

    def _from_splice(self, text: bytes, start: int, end: int) -> np.ndarray:
        """The same where the whole text has a token boundary at ``start``."""
        if start == 0:
            return self._boundaries(text, 0, end)
        widths = self.widths[self.encoder.encode(GUARD.encode() + text[start:end])[2:]]
        return start + np.cumsum(widths) - widths

    def _spliced(self, text: bytes) -> int:
        """The number of tokens of a long text, chunk by chunk."""
        # The encoder reads both characters alike.
        text = text.replace(BLANK.encode(), b" ")
        total, start, end = 0, 0, self._character(text, self.chunk)
        tokens = self._from_splice(text, start, end)
        while end < len(text):
            splice = self._splice(text, tokens, start, end)
            if splice is None:
                # Nothing in the whole chunk is stable: take one of twice the length.
                end = self._character(text, min(len(text), 2 * end - start))
            else:
                total += int(np.searchsorted(tokens, splice))
                start, end = splice, self._character(text, min(len(text), splice + self.chunk))
            tokens = self._from_splice(text, start, end)
        return total + len(tokens)

    def _splice(self, text: bytes, tokens: np.ndarray, start: int, end: int) -> int | None:
        """The last boundary of the chunk with these ``tokens`` that the chunk after it shares and every encoding has."""
        overlap, last = self.overlap, end
        while last > start:
            again = self._character(text, max(start, end - overlap))
            following = self._boundaries(text, again, self._character(text, min(len(text), end + overlap)))
            both = np.intersect1d(tokens, following)
            both = both[(both > again) & (both < last)]
            splice = next((int(p) for p in both[::-1] if self._stable(text, p)), None)
            if splice is not None:
                return splice
            overlap, last = 4 * overlap, again + 1 if again > start else start
        return None

    def _stable(self, text: bytes, at: int) -> bool:
        """Whether no piece of the vocabulary can hold the characters on both sides of the byte ``at``."""
        if text[at] & 0xC0 == 0x80:
            return False
        before = self._character(text, at - 1)
        pair = text[before : at + 4].decode("utf-8", "ignore").replace(" ", BLANK)
        return (pair[0], pair[1]) not in self.joined


def token_count(text: Column, model_path: str) -> Column:
    """The number of tokens of a text under the sentencepiece model at ``model_path``; 0 for null and empty texts.

    The driver reads the model file, and Spark sends it to the workers. Strings that look like
    special tokens are treated as the library treats them by default.
    """
    model = Path(model_path).read_bytes()

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(model)
        for texts in batches:
            yield pd.Series(counter.counts([(t or "").encode("utf-8") for t in texts]), dtype="int64")

    return count(text)
