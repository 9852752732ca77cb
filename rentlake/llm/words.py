"""Words of whole Arrow text columns as NumPy arrays, hashed without a Python loop.

A word is a run of bytes other than ASCII white space (space, and tab to carriage
return). Hashes are 64 bits wide and depend on the bytes alone, so equal words and
equal word sequences get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Texts are taken in groups of about this many bytes; a longer text is a group of its own.
CHUNK_BYTES = 2_000_000

_RNG = np.random.default_rng(20_240_601)
BYTE_CODE = _RNG.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = _RNG.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_BASE = int(_RNG.integers(1, 2**62)) | 1
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that close inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 2**64))


class Spans:
    """Hashes of any spans ``values[start:stop]``; equal content gives equal hashes anywhere."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers(1 << max(21, int(len(values)).bit_length()))
        self._total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[: len(values)], out=self._total[1:])

    def hashes(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix((self._total[stops] - self._total[starts]) * self._inverse[starts] + (stops - starts).astype(np.uint64))


def span_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """One hash per span of ``values``."""
    return Spans(values).hashes(starts, stops)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` neighbouring words; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out += words[i : i + n] * _PLACE[i]
    return mix(out)


@dataclass
class Words:
    """The words of some texts: byte spans in ``raw``, hashes, and where each text's words begin."""

    raw: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # per text the index of its first word, then the number of words

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and each value's offset in them."""
    texts = texts.cast(pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string())
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts into words; with ``lower``, the letters A-Z count as a-z in the hashes."""
    raw, at = byte_spans(texts.fill_null(""))
    inside = _IS_WORD[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    before = np.concatenate([[False], inside])[:-1]
    after = np.concatenate([inside, [False]])[1:]
    starts = np.flatnonzero(inside & (edge[:-1] | ~before))
    stops = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    codes = (BYTE_CODE[_LOWER] if lower else BYTE_CODE)[raw]
    return Words(raw, starts, stops, span_hashes(codes, starts, stops), np.searchsorted(starts, at))


def lowered(texts: pa.Array) -> pa.Array:
    """Lower-case texts with digits and ASCII signs as spaces, so that words are letters."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[!-@\[-`{-~]+", " ")


def chunks(batch: pa.RecordBatch, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that each part holds about ``size`` bytes of text."""
    if not batch.num_rows:
        return
    at = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(), dtype=np.int64)])
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + size, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def list_column(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """Neighbouring values as one list per count."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))
