"""Periodic runs of words: stretches that repeat a passage several times in a row.

1. *How far do two places agree?* Places whose number modulo ``CYCLE`` is in a difference cover are
   sampled: any two places reach sampled ones after the same few words. Only the suffixes at sampled
   places are sorted, by blocks of ``CYCLE`` words, and a sparse table over the agreement of neighbours
   answers how many blocks any two of them share. A few words at both ends are compared directly.
2. *Which places to ask about?* A run of period ``p`` covers several multiples of ``p``, and the words
   there agree with those ``p`` later. So every period asks on its own grid, and all grids together hold
   n log n places.

A task works on blocks of whole texts, the longest first, so that a grid ends where texts get too
short for its period. Texts are told apart by their number, and by a word of their own at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.shared import blocks

#: Words that a run has at least, and how often it repeats its period at least.
MIN_WORDS = 6
MIN_PERIODS = 4
#: Every number is a difference of two of ``COVER``, modulo ``CYCLE``.
CYCLE = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
BLOCK_BYTES = 4_000_000
#: Places on the grids that are extended to runs together.
ASK_AT_ONCE = 500_000

#: Words until two places, given modulo ``CYCLE``, are both sampled.
_AHEAD = np.array([[min(k for k in range(CYCLE) if {(i + k) % CYCLE, (j + k) % CYCLE} <= {*COVER.tolist()}) for j in range(CYCLE)] for i in range(CYCLE)])
_SAMPLE = np.searchsorted(COVER, np.arange(CYCLE))


def _classes(values: np.ndarray) -> np.ndarray:
    """Small numbers that are equal where ``values`` are."""
    return np.unique(values, return_inverse=True)[1]


class Agreement:
    """How many words two places of a sequence have in common from there on."""

    def __init__(self, words: np.ndarray, text: np.ndarray):
        """``words`` are numbers from 0, ``text`` the number of each word's text; each text ends with a word of its own."""
        self.words = np.r_[words, np.full(2 * CYCLE - len(words) % CYCLE, words.max() + 1)]
        at = (np.arange(0, len(self.words) - CYCLE, CYCLE)[:, None] + COVER).ravel()
        n_words, bound = int(self.words.max()) + 1, int(text.max()) + 1
        same = text[np.minimum(at, len(text) - 1)].astype(np.int64)
        for k in range(CYCLE):  # classes of equal blocks
            if bound * n_words >= 2**62:
                same = _classes(same)
                bound = int(same.max()) + 1
            same = same * n_words + self.words[at + k]
            bound *= n_words
        levels, reach = [_classes(same)], len(COVER)  # classes of 1, 2, 4, ... equal blocks
        while levels[-1].max() + 1 < len(at) and reach < len(at):
            last = levels[-1]
            later = np.r_[last[reach:], np.full(min(reach, len(last)), -1)]
            levels.append(_classes(last * (len(at) + 1) + later + 1))
            reach *= 2
        order = np.argsort(levels[-1], kind="stable")
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        shared, first, second = np.zeros(len(order) - 1, dtype=np.int32), order[:-1].copy(), order[1:].copy()
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(first, second) < len(order))
            inside = inside[levels[level][first[inside]] == levels[level][second[inside]]]
            shared[inside] += 1 << level
            first[inside] += len(COVER) << level
            second[inside] += len(COVER) << level
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _first_words(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the first ``most`` words after ``i`` and ``j`` agree."""
        found, open_ = np.zeros(len(i), dtype=np.int64), np.arange(len(i))
        for k in range(CYCLE):
            open_ = open_[most[open_] > k]
            open_ = open_[self.words[i[open_] + k] == self.words[j[open_] + k]]
            if not len(open_):
                break
            found[open_] = k + 1
        return found

    def _blocks(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many blocks the suffixes at the sampled places ``i`` and ``j`` share."""
        a, b = (self.rank[p // CYCLE * len(COVER) + _SAMPLE[p % CYCLE]] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        found = np.zeros(len(i), dtype=np.int64)
        for k in np.unique(level).tolist():
            of = np.flatnonzero(level == k)
            found[of] = np.minimum(self.least[k][low[of]], self.least[k][high[of] - (1 << k)])
        return found

    def words_from(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words agree from the different places ``i`` and ``j`` on."""
        ahead = _AHEAD[i % CYCLE, j % CYCLE]
        found = self._first_words(i, j, ahead)
        on = np.flatnonzero(found == ahead)
        i, j = i[on] + ahead[on], j[on] + ahead[on]
        further = CYCLE * self._blocks(i, j)
        found[on] += further + self._first_words(i + further, j + further, np.full(len(on), CYCLE))
        return found


def _extended(agreement: Agreement, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The runs (start, end, period) that have the first of their grid's places at ``place``."""
    end = place + period + agreement.words_from(place, place + period)
    earlier = np.flatnonzero(place >= period)
    known = np.zeros(len(place), dtype=bool)
    known[earlier] = agreement.words_from(place[earlier] - period[earlier], place[earlier]) >= period[earlier]
    place, period, end = place[~known], period[~known], end[~known]
    low, high = np.maximum(place - period + 1, 0), place.copy()  # the start is the least place that agrees up to ``place``
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        agrees = agreement.words_from(middle, middle + period[open_]) >= place[open_] - middle
        high[open_] = np.where(agrees, middle, high[open_])
        low[open_] = np.where(agrees, low[open_], middle + 1)
    long_ = end - low >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    return np.stack([low, end, period], axis=1)[long_]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs (start, end, period) in texts of ``sizes`` words, longest text first, ordered by start and period.

    ``words`` holds the texts one after the other, each followed by a word of its own.
    """
    ends = np.cumsum(sizes + 1)
    agreement = Agreement(words, np.repeat(np.arange(len(sizes)), sizes + 1))
    found, asked, waiting = [np.zeros((0, 3), dtype=np.int64)], [], 0
    longest = int(sizes[0])
    for period in range(1, longest // MIN_PERIODS + 1):
        texts = int(np.searchsorted(-sizes, -max(MIN_WORDS, MIN_PERIODS * period), side="right"))
        on_grid = words[: ends[texts - 1] if texts else 0 : period]
        same = on_grid[1:] == on_grid[:-1]
        # The first place of a run on the grid has at least 2 * period + 1 agreeing words after it.
        place = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        if len(place):
            asked.append((place, np.full(len(place), period)))
            waiting += len(place)
        if asked and (waiting > ASK_AT_ONCE or period == longest // MIN_PERIODS):
            found.append(_extended(agreement, *map(np.concatenate, zip(*asked))))
            asked, waiting = [], 0
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    least = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[least]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its words without their repeats: doc_id, runs, collapsed.

    Words are parted by ASCII white space. A run is a stretch of consecutive words with a smallest
    period, at least ``MIN_WORDS`` words and ``MIN_PERIODS`` periods long, that no neighbouring word
    extends. ``runs`` holds each one's start (the first word is 0), length and period, ordered by start
    and period. ``collapsed`` keeps of every run the words of its first period, and all words outside of
    runs, joined by one space. NULL and empty texts have no runs and an empty ``collapsed``. Every row is
    a document of its own, and an empty table gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            texts = [(t or "").encode().split() for t in block["text"].to_pylist()]
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            numbers: dict[bytes, int] = {}
            coded = [[numbers.setdefault(w, len(numbers)) for w in texts[i]] for i in order]
            words = np.concatenate([np.array([*c, len(numbers) + i], dtype=np.int64) for i, c in enumerate(coded)])
            sizes = np.array([len(c) for c in coded])
            runs = find_runs(words, sizes)
            first = np.cumsum(sizes + 1) - sizes - 1
            of = np.searchsorted(first, runs[:, 0], side="right") - 1
            repeated = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeated, runs[:, 1], -1)
            kept = np.cumsum(repeated) == 0
            cuts = np.searchsorted(of, np.arange(len(texts) + 1))
            collapsed = [b" ".join(texts[i] if cuts[k] == cuts[k + 1] else [w for w, k_ in zip(texts[i], kept[first[k] :].tolist()) if k_]) for k, i in enumerate(order)]
            fields = [pa.array(runs[:, 0] - first[of]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [
                    block["doc_id"].take(pa.array(order)),
                    pa.ListArray.from_arrays(cuts.astype(np.int32), pa.StructArray.from_arrays(fields, fields=list(run))),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "runs", "collapsed"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
