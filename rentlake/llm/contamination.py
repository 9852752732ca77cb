"""Benchmark passages in documents: the q-gram lemma, then banded alignment.

A passage of L characters with at most k edits still shares L - q + 1 - k * q character
q-grams with its original, all on diagonals at most k apart. Shared q-grams are counted in
overlapping diagonal bands; only regions that reach the bound are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rentlake.llm.words import BYTE_CODE, Spans, byte_spans, chunks

Q = 10
#: A passage is this many bytes of an item, or the whole item if that is shorter, and may have this share of edits.
PASSAGE, EDITS = 100, 0.06
#: Items shorter than this count only where they stand word for word, as edits could make them anything.
SHORTEST = 40
BAND = 16
#: Beyond so many shared q-grams, places in monotonous stretches are left out.
MANY_HITS = 200_000
#: Benchmark text that one search holds; a larger benchmark is searched in several parts.
PART_BYTES = 4_000_000

_FOUND = ArrayType(StructType().add("item_id", "long").add("edits", "integer"))


def _plain(texts: pa.Array) -> pa.Array:
    """Lower-case letters and digits, all else as single spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pN]+", " ")


def fewest_edits(passages: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """For each row, the fewest edits between the passage and any part of the region along the band's diagonals.

    The regions are as long as the passages and the band together.
    """
    size = passages.shape[1]
    width = regions.shape[1] - size + 1
    steps = np.arange(width)
    row, far = np.zeros((len(passages), width), np.int64), np.full((len(passages), 1), size + 1)
    for i in range(size):
        # On a diagonal, a letter is kept or replaced; from the next one, it is left out.
        best = np.minimum(row + (regions[:, i : i + width] != passages[:, i : i + 1]), np.concatenate([row[:, 1:], far], axis=1) + 1)
        row = np.minimum.accumulate(best - steps, axis=1) + steps
    return row.min(axis=1)


def _periodic(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places deep inside long stretches that repeat a few letters over and over.

    A passage around such a place stands at the stretch's beginning or end as well, so the
    place can be left out of a search.
    """
    deep, reach = np.zeros(len(raw), bool), PASSAGE + 2 * BAND
    last = len(raw) - 2 * reach
    if last <= 0:
        return deep
    for period in range(1, Q + 1):
        same = np.zeros(len(raw) + 1, np.int64)
        same[period + 1 :] = raw[period:] == raw[:-period]
        for first in range(period):  # a text doesn't go on from the one before
            same[np.minimum(at[:-1] + first, len(raw) - 1) + 1] = 0
        total = np.cumsum(same)
        deep[reach : reach + last] |= total[2 * reach : 2 * reach + last] - total[:last] == 2 * reach
    return deep


class _Index:
    """The q-grams of some benchmark items, by their place in the items' joined text."""

    def __init__(self, ids: list[int], texts: list[str]):
        plain = pa.array([t.strip() for t in _plain(pa.array(texts, pa.string())).to_pylist()], pa.string())
        self.raw, at = byte_spans(plain)
        size = np.diff(at)
        self.ids, self.begin, self.stop = np.array(ids, np.int64), at[:-1], at[1:]
        self.length = np.minimum(size, PASSAGE)
        self.budget = (self.length * EDITS).astype(np.int64)
        self.bound = np.maximum(self.length - Q + 1 - self.budget * Q, 1)
        item = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(item))
        place = place[(place + Q <= self.stop[item]) & (size[item] >= SHORTEST)]
        place = place[~_periodic(self.raw, at)[place]]
        grams = Spans(BYTE_CODE[self.raw]).hashes(place, place + Q)
        order = np.argsort(grams, kind="stable")
        self.grams, self.place, self.item = grams[order], place[order], item[place[order]]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.grams >> np.uint64(42)] = True
        short = np.flatnonzero((size > 0) & (size < SHORTEST))
        names = Spans(BYTE_CODE[self.raw]).hashes(self.begin[short], self.stop[short])
        order = np.argsort(names, kind="stable")
        self.short, self.names, self.sizes = short[order], names[order], np.unique(size[short])

    def _whole(self, raw: np.ndarray, at: np.ndarray, found: list[dict[int, int]]) -> None:
        """Add the short items that stand in the texts as whole words."""
        if not len(self.short) or not len(raw):
            return
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        space = raw == 0x20
        starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate([[True], space[:-1]])))
        ends = edge | np.append(space, True)
        limit = at[np.searchsorted(at, starts, "right")]
        spans = Spans(BYTE_CODE[raw])
        for size in self.sizes.tolist():
            begin = starts[starts + size <= limit]
            begin = begin[ends[begin + size]]
            names = spans.hashes(begin, begin + size)
            low, high = (np.searchsorted(self.names, names, side) for side in ("left", "right"))
            for i in np.flatnonzero(high > low).tolist():
                text = int(np.searchsorted(at, begin[i], "right")) - 1
                found[text].update((int(self.ids[k]), 0) for k in self.short[low[i] : high[i]])

    def _align(self, starts: np.ndarray, size: int, text: np.ndarray, diagonal: int) -> int:
        """Fewest edits of the passages from ``starts`` on in a text, near the band that begins at ``diagonal``."""
        length, left = size + 2 * BAND, int(starts[0]) + diagonal - BAND // 2
        around = np.full(length + len(starts), -1)  # blank where it reaches beyond the text
        inside = text[max(left, 0) : max(left + len(around), 0)]
        around[max(-left, 0) : max(-left, 0) + len(inside)] = inside
        window = np.lib.stride_tricks.sliding_window_view
        passages = window(self.raw[starts[0] : starts[-1] + size], size)
        return int(fewest_edits(passages, window(around, length)[: len(starts)]).min())

    def search(self, texts: pa.Array) -> list[dict[int, int]]:
        """Per text the items with a passage in it and its edits."""
        found: list[dict[int, int]] = [{} for _ in range(len(texts))]
        raw, at = byte_spans(_plain(texts))
        self._whole(raw, at, found)
        if len(raw) < Q or not len(self.grams):
            return found
        starts = np.arange(len(raw) - Q + 1)
        grams = Spans(BYTE_CODE[raw]).hashes(starts, starts + Q)
        here = np.flatnonzero(self.maybe[grams >> np.uint64(42)])
        low, high = (np.searchsorted(self.grams, grams[here], side) for side in ("left", "right"))
        count = high - low
        if count.sum() > MANY_HITS:
            telling = ~_periodic(raw, at)[here]
            here, low, count = here[telling], low[telling], count[telling]
        spot = np.repeat(here, count)
        which = np.arange(len(spot)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        place, item = self.place[which], self.item[which]
        text = np.searchsorted(at, spot, "right") - 1
        inside = spot + Q <= at[text + 1]
        spot, place, item, text = spot[inside], place[inside], item[inside], text[inside]
        for shift in (0, BAND // 2):  # bands overlap by half
            band = (spot - place + len(self.raw) + shift) // BAND
            order = np.lexsort((place, band, item, text))
            t, m, d, p = text[order], item[order], band[order], place[order]
            once = np.ones(len(t), bool)
            once[1:] = (p[1:] != p[:-1]) | (d[1:] != d[:-1]) | (m[1:] != m[:-1]) | (t[1:] != t[:-1])
            t, m, d, p = t[once], m[once], d[once], p[once]
            ahead = np.minimum(np.arange(len(t)) + self.bound[m] - 1, max(len(t) - 1, 0))
            full = (np.arange(len(t)) + self.bound[m] - 1 < len(t)) & (t[ahead] == t) & (m[ahead] == m) & (d[ahead] == d) & (p[ahead] - p <= self.length[m] - Q)
            region, tried = None, 0
            for i in np.flatnonzero(full).tolist():
                if self.ids[m[i]] in found[t[i]]:
                    continue
                if region != (t[i], m[i], d[i]):
                    region, tried = (t[i], m[i], d[i]), 0
                # All passages of the item that hold these q-grams, but those already tried in this band.
                size = int(self.length[m[i]])
                first = max(int(p[ahead[i]]) + Q - size, int(self.begin[m[i]]), tried)
                tried = max(min(int(p[i]), int(self.stop[m[i]]) - size) + 1, tried)
                if first < tried:
                    diagonal = int(d[i]) * BAND - len(self.raw) - shift - int(at[t[i]])
                    edits = self._align(np.arange(first, tried), size, raw[at[t[i]] : at[t[i] + 1]], diagonal)
                    if edits <= self.budget[m[i]]:
                        found[t[i]][int(self.ids[m[i]])] = edits
        return found


def benchmark_passages(benchmark: DataFrame, item_id: str = "item_id", text: str = "text"):
    """A column function from text to the benchmark items with a passage in it: ``item_id`` and ``edits``.

    The benchmark is the query set of the search: its parts of at most ``PART_BYTES`` go to
    the tasks one by one. Items under ``SHORTEST`` bytes match as whole words without edits.
    Null and empty items match nothing, as do null texts.
    """
    items = benchmark.where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).select(F.col(item_id).cast("long"), text)
    parts: list[tuple[list[int], list[str]]] = [([], [])]
    room = PART_BYTES
    for key, value in items.toLocalIterator():
        room -= len(value.encode())
        if room < 0 and parts[-1][0]:
            parts.append(([], []))
            room = PART_BYTES - len(value.encode())
        parts[-1][0].append(key)
        parts[-1][1].append(value)

    def search(part: tuple[list[int], list[str]]):
        def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = _Index(*part)
            for batch in texts:
                out = []
                for piece in chunks(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                    out += [[{"item_id": k, "edits": e} for k, e in sorted(f.items())] for f in index.search(piece.column("text"))]
                yield pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])))

        return F.arrow_udf(run, _FOUND)

    searches = [search(part) for part in parts]

    def found(column: Column | str) -> Column:
        return reduce(F.concat, [s(column) for s in searches])

    return found
