"""Packing documents into as few token sequences as possible.

Pieces of equal length are interchangeable, so the plan is made over the number of pieces of every
length: its size depends on a sequence's length, not on the number of documents.

1. *Dominance reduction* (Martello and Toth). For the longest pieces first, a set of at most three
   pieces that no other way to fill their sequence can beat is fixed for good, as often as its pieces
   last. That settles pieces which fit with nothing, pairs that fill a sequence and the like.
2. *Best fit.* What is left goes, from long to short, into the fullest sequence with enough room.

Each task numbers its own pieces of every length. With the numbers of the tasks before it, that
gives every piece its place in the plan, without sorting or gathering pieces of a common length.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crosstally.llm.shared import blocks, through_shared_folder

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
BLOCK_BYTES = 4_000_000
#: Words whose IDs a worker remembers; beyond that it starts anew.
KNOWN_WORDS = 400_000
#: How the vocabulary cuts lower-cased ASCII words, and how its special tokens begin.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_SPECIAL = "<|"

#: Pieces of one length in a sequence, and how many.
Contents = list[tuple[int, int]]


# --- token IDs ---------------------------------------------------------------


class WordIds:
    """The token IDs of words, as the vocabulary encodes them; known words are looked up.

    Printable ASCII words are lower-cased and cut here, since only the vocabulary's merges are then left
    to do for the library. A vocabulary that cuts them otherwise gets all words whole.
    """

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        probes = ["We'll", "they're", "I'M", "o'clock:", "x2y34''s", "('tis)", *(chr(c) for c in range(33, 127))]
        self.cuts_words = all(self._cut(w) == self._whole([w])[0] for w in probes)

    def _whole(self, words: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _cut(self, word: str) -> bytes:
        ids = b""
        for part in _PARTS.findall(word.lower()):
            known = self.parts.get(part)
            if known is None:
                known = self.parts[part] = array("I", [token.id for token in self.tokenizer.model.tokenize(part)]).tobytes()
            ids += known
        return ids

    def of(self, words: list[str]) -> list[bytes]:
        """The IDs of each of ``words``, as 32-bit numbers."""
        if len(self.known) + len(self.parts) > KNOWN_WORDS:
            self.known, self.parts = {}, {}
        whole = []
        for word in words:
            if word in self.known:
                continue
            if self.cuts_words and word.isascii() and word.isprintable() and _SPECIAL not in word:
                self.known[word] = self._cut(word)
            else:
                whole.append(word)
        self.known.update(zip(whole, self._whole(whole)))
        return [self.known[word] for word in words]


@lru_cache(maxsize=1)
def word_ids(vocabulary_file: str) -> WordIds:
    """The vocabulary's :class:`WordIds`, which a worker keeps from task to task."""
    return WordIds(vocabulary_file)


def text_ids(words: WordIds, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The token IDs of all ``texts``, each followed by ``end_id``, and the number of each text's.

    The vocabulary never joins what white space parts, so every different word is encoded once.
    """
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    coded = split.flatten().dictionary_encode()
    ids = [*words.of(coded.dictionary.to_pylist()), array("I", [end_id]).tobytes()]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    counts = pc.list_value_length(split).to_numpy()
    word = np.insert(coded.indices.to_numpy(), np.cumsum(counts), len(ids) - 1)
    flat = np.frombuffer(b"".join(map(ids.__getitem__, word.tolist())), dtype=np.uint32)
    return flat, np.add.reduceat(sizes[word], np.cumsum(counts + 1) - counts - 1)


def token_pieces(
    docs: DataFrame, vocabulary_file: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """The documents' token IDs in pieces of at most ``sequence_tokens``: doc_id, piece, start, length, ids.

    A document's IDs end with ``end_id``; NULL counts as empty. Only documents that don't fit are cut, and
    all their pieces but the last are full. ``ids`` are little-endian unsigned 32-bit numbers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary_file)
        for block in blocks(batches, "text", BLOCK_BYTES):
            ids, sizes = text_ids(words, block["text"], end_id)
            pieces = -(-sizes // sequence_tokens)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * sequence_tokens
            length = np.minimum(sizes[row] - start, sequence_tokens)
            cuts = np.r_[0, np.cumsum(length)] * 4
            raw = pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), raw],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


# --- the plan ----------------------------------------------------------------


def dominant_set(left: np.ndarray, length: int) -> list[int] | None:
    """A set with a piece of ``length`` that dominates all others with it, or None if none is found.

    ``left[n]`` counts the pieces of length ``n`` that are left; no piece is longer than ``length``.
    A set dominates another if its pieces can replace parts of the other, each at least as long as what
    it replaces: whatever the other's sequence leads to, this one leads to no more sequences.
    """
    rest, room = left.copy(), len(left) - 1 - length
    rest[length] -= 1
    present = np.flatnonzero(rest)
    shortest = np.repeat(present[:3], rest[present[:3]].clip(max=3))[:3]
    if not len(shortest) or shortest[0] > room:
        return [length]
    fitting = present[present <= room]
    partner = int(fitting[-1])
    if partner == room or shortest[:2].sum() > room or len(shortest) < 2:
        return [length, partner]
    if len(shortest) == 3 and shortest.sum() <= room:
        return None
    # At most two more pieces fit. For every piece, the longest that fits beside it.
    beside = fitting[np.searchsorted(fitting, room - fitting, side="right") - 1]
    possible = (fitting + beside <= room) & ((fitting != beside) | (rest[fitting] > 1))
    if not possible.any() or partner >= (fitting + beside)[possible].max():
        return [length, partner]
    rest[partner] -= 1
    third = np.flatnonzero(rest[: room - partner + 1])
    if not len(third):
        return None
    rest[partner] += 1
    longer = np.flatnonzero(rest[third[-1] + 1 :])[:2] + third[-1] + 1
    longer = np.repeat(longer, rest[longer].clip(max=2))[:2]
    return [length, partner, int(third[-1])] if len(longer) < 2 or longer.sum() > room else None


def reduce_by_dominance(left: np.ndarray) -> list[tuple[Contents, int]]:
    """Sequences that are settled by dominance, each with how often it occurs; takes their pieces from ``left``."""
    settled: list[tuple[Contents, int]] = []
    before = -1
    while len(settled) != before:  # fewer pieces let more sets dominate
        before = len(settled)
        for length in range(len(left) - 1, 0, -1):
            while left[length] and (chosen := dominant_set(left, length)):
                contents = [(n, chosen.count(n)) for n in dict.fromkeys(chosen)]
                times = min(int(left[n]) // k for n, k in contents)
                for n, k in contents:
                    left[n] -= k * times
                settled.append((contents, times))
    return settled


def best_fit(left: np.ndarray) -> list[tuple[Contents, int]]:
    """Sequences for the pieces in ``left``, longest first, each in the fullest sequence with enough room."""
    size = len(left) - 1
    open_: list[list[tuple[tuple | None, int]]] = [[] for _ in range(size + 1)]  # by room: (contents, sequences)
    for length in np.flatnonzero(left)[::-1].tolist():
        n, room = int(left[length]), length
        while n:
            while room < size and not open_[room]:
                room += 1
            contents, sequences = open_[room].pop() if open_[room] else (None, n)
            each = room // length
            full = min(sequences, n // each)
            if full:
                open_[room - each * length].append(((contents, length, each), full))
            n -= full * each
            if full < sequences and n:  # one more takes the rest
                open_[room - n * length].append(((contents, length, n), 1))
                full, n = full + 1, 0
            if full < sequences and contents:
                open_[room].append((contents, sequences - full))
    found = []
    for contents, sequences in (s for of_room in open_ for s in of_room):
        parts = []
        while contents:
            contents, length, times = contents
            parts.append((length, times))
        found.append((parts[::-1], sequences))
    return found


class Plan:
    """Where the pieces of every length go, by their running number."""

    def __init__(self, counts: np.ndarray):
        """``counts[n]`` is the number of pieces of length ``n``; a sequence holds ``len(counts) - 1`` tokens."""
        left = counts.copy()
        self.sequences = 0
        parts = []
        for contents, sequences in [*reduce_by_dominance(left), *best_fit(left)]:
            offset = 0
            for length, times in contents:
                parts.append((length, times, offset, self.sequences, times * sequences))
                offset += length * times
            self.sequences += sequences
        parts.sort(key=lambda part: part[0])
        _, self.times, self.offset, self.sequence, pieces = np.array(parts, dtype=np.int64).reshape(-1, 5).T
        self.first = np.cumsum(pieces) - pieces
        self.before = np.cumsum(counts) - counts

    def places(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset in it of the pieces with a ``number`` among those of their ``length``."""
        at = self.before[length] + number
        part = np.searchsorted(self.first, at, side="right") - 1
        nth = at - self.first[part]
        return self.sequence[part] + nth // self.times[part], self.offset[part] + nth % self.times[part] * length


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence that each goes to, and its offset there: sequence_id, offset.

    ``pieces`` has a ``length`` from 1 to ``sequence_tokens``; its other columns stay. Sequences have no
    gaps. An empty table gives an empty result.
    """

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, task = np.zeros(sequence_tokens + 1, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=len(seen))
            nth = np.empty(len(length), dtype=np.int64)
            nth[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task), pa.int32()), pa.array(nth + seen[length])],
                [*batch.schema.names, "_task", "_nth"],
            )
            seen += counts

    schema = pieces.select("*", F.lit(0).alias("_task"), F.lit(0).cast("long").alias("_nth")).schema
    numbered = through_shared_folder(pieces.mapInArrow(number, schema), "packing/pieces")
    of_task = numbered.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    earlier_tasks = of_task.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_earlier"))
    counts = np.zeros(sequence_tokens + 1, dtype=np.int64)
    for length, n in of_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    plan, names = Plan(counts), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nth = batch["_nth"].to_numpy() + batch["_earlier"].to_numpy()
            found = plan.places(batch["length"].to_numpy(), nth)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), *map(pa.array, found)], [*names, "sequence_id", "offset"]
            )

    placed = pieces.select("*", *(F.lit(0).cast("long").alias(c) for c in ("sequence_id", "offset"))).schema
    return numbered.join(earlier_tasks, ["length", "_task"]).mapInArrow(place, placed)
