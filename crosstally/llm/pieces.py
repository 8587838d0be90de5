"""Encoding and decoding texts with a merge-type SentencePiece vocabulary.

The encoder keeps an agenda of the adjacent symbol pairs that form a piece, and
merges the best-scored pair of a word (the leftmost of equals) until none is left.
No piece has a word mark after another character, so no merge crosses a word's
start: an Arrow batch is cut into words, each different word is encoded once, and
one step of the agenda is taken in all words at the same time.

The different words of a batch are checked against the ``sentencepiece`` library;
a difference stops the job.
"""

from __future__ import annotations

import functools
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crosstally.llm.shared import blocks

MARK = "▁"
#: File of the vocabulary in a folder of tokenizers.
MODEL_FILE = "piece_bpe_32k.model"
#: Code points below this are letters whose pairs are kept in one table.
LETTERS = 400
#: Symbols of a run above which it is merged by itself.
LONG_RUN = 300
#: UTF-8 bytes of text that are cut into words at a time; a longer text is taken alone.
BLOCK_BYTES = 8_000_000


class PieceCoder:
    """Encoder and decoder for a merge-type model with byte fallback.

    Symbols are numbers: a piece's ID, or for a character without a piece the size
    of the vocabulary plus its code point.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.size = size = self.library.get_piece_size()
        self.end_id = self.library.eos_id()
        names = [self.library.id_to_piece(i) for i in range(size)]
        hidden = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(size)]
        is_byte = [self.library.is_byte(i) for i in range(size)]
        ids = {p: i for i, p in enumerate(names) if not hidden[i] and not is_byte[i]}
        self.byte_ids = np.array([i for i in range(size) if is_byte[i]], dtype=np.int64)
        if any(MARK in p.lstrip(MARK) for p in ids) or len(self.byte_ids) != 256:
            raise ValueError("not a merge-type vocabulary with byte fallback whose pieces start at a word mark")
        if self.library.normalize(" a　\n b") != f"{MARK}{MARK}a　\n{MARK}b":
            raise ValueError("the model changes characters before encoding, which this coder doesn't")
        self.scores = np.array([self.library.get_score(i) for i in range(size)] + [-np.inf], dtype=np.float32)
        self.symbol_of = np.arange(0x110000, dtype=np.int32) + size
        for piece, i in ids.items():
            if len(piece) == 1:
                self.symbol_of[ord(piece)] = i
        self.symbol_of[ord(" ")] = self.symbol_of[ord(MARK)]
        pairs = {}
        for piece, i in ids.items():
            for cut in range(1, len(piece)):
                left, right = (ids.get(x, size + ord(x) if len(x) == 1 else None) for x in (piece[:cut], piece[cut:]))
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int32)
        # Most pairs of a new word are two letters; what they form is looked up directly.
        letters = np.arange(LETTERS)
        left, right = self.symbol_of[np.repeat(letters, LETTERS)], self.symbol_of[np.tile(letters, LETTERS)]
        self.letter_pairs = self._pieces_formed(left, right)
        spaced = [piece.replace(MARK, " ") for piece in ids]
        inside = sorted({ord(a) << 32 | ord(b) for piece in spaced for a, b in zip(piece, piece[1:])})
        self.neighbours = np.array(inside, dtype=np.int64)
        self.letter_neighbours = np.isin(np.repeat(letters, LETTERS) << 32 | np.tile(letters, LETTERS), self.neighbours)
        text = [b"" if hidden[i] else bytes([int(p[3:5], 16)]) if is_byte[i] else p.replace(MARK, " ").encode() for i, p in enumerate(names)]
        self.piece_bytes = pa.array(text, pa.binary())
        self.decimals = pa.array([str(i) for i in range(size)])

    def _pieces_formed(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or the vocabulary's size if none."""
        codes = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
        return np.where(self.pairs[at] == codes, self.merged[at], np.int32(self.size))

    def merge(self, points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the code points of many words, given one after another; their symbols and lengths.

        Words are cut further between characters that no piece holds side by side. Each
        round merges one pair in every run that still has one on its agenda, and runs
        without one leave, so the work is that of the merges made. A very long run would
        take very many rounds and has an agenda of its own.
        """
        word = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        symbols = self.symbol_of[points]
        formed = np.full(len(symbols), self.size, dtype=np.int32)  # by the symbol and the next one
        joined = np.zeros(len(symbols), dtype=bool)  # may be merged with the next one
        same = word[:-1] == word[1:]
        simple = np.flatnonzero((points[:-1] < LETTERS) & (points[1:] < LETTERS) & same)
        codes = points[simple] * LETTERS + points[simple + 1]
        formed[simple], joined[simple] = self.letter_pairs[codes], self.letter_neighbours[codes]
        same[simple] = False
        rare = np.flatnonzero(same)
        formed[rare] = self._pieces_formed(symbols[rare], symbols[rare + 1])
        joined[rare] = np.isin(points[rare].astype(np.int64) << 32 | points[rare + 1], self.neighbours)
        run = np.cumsum(np.r_[0, ~joined[:-1]], dtype=np.int32)[: len(symbols)]
        word_of_run = word[np.flatnonzero(np.r_[True, run[1:] != run[:-1]])] if len(run) else word
        done = []
        sizes = np.bincount(run) if len(run) else run
        for long in np.flatnonzero(sizes > LONG_RUN).tolist():
            merged = self._merge_alone(symbols[run == long].tolist())
            done.append((np.full(len(merged), long, dtype=np.int32), np.array(merged, dtype=np.int32)))
        if done:
            short = sizes[run] <= LONG_RUN
            run, symbols, formed = run[short], symbols[short], formed[short]
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            scores = self.scores[formed]
            best = np.maximum.reduceat(scores, starts)
            if not (open_ := best > -np.inf).all():
                stays = np.repeat(open_, sizes)
                done.append((run[~stays], symbols[~stays]))
                run, symbols, formed, scores = run[stays], symbols[stays], formed[stays], scores[stays]
                best, sizes = best[open_], sizes[open_]
                if not len(symbols):
                    break
            hits = np.flatnonzero(scores == np.repeat(best, sizes))
            at = hits[np.r_[True, run[hits[1:]] != run[hits[:-1]]]]  # the leftmost of equals
            symbols[at] = formed[at]
            left = np.ones(len(symbols), dtype=bool)
            left[at + 1] = False
            place = np.cumsum(left, dtype=np.int32) - 1
            run, symbols, formed, at = run[left], symbols[left], formed[left], place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            ahead = np.minimum(changed + 1, len(symbols) - 1)
            has_next = (ahead > changed) & (run[changed] == run[ahead])
            formed[changed] = self.size
            changed, ahead = changed[has_next], ahead[has_next]
            formed[changed] = self._pieces_formed(symbols[changed], symbols[ahead])
        if done:
            run, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(run, kind="stable")
        return symbols[order], np.bincount(word_of_run[run], minlength=len(lengths))

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """The symbols of one run after all merges, by a heap of its pairs."""
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        agenda: list[tuple[float, int, int, int, int]] = []

        def propose(at: list[int]) -> None:
            at = [i for i in at if i >= 0 and after[i] < size]
            left, right = np.array([(symbols[i], symbols[after[i]]) for i in at], dtype=np.int64).reshape(-1, 2).T
            for i, a, b, piece in zip(at, left.tolist(), right.tolist(), self._pieces_formed(left, right).tolist()):
                if piece < self.size:
                    heapq.heappush(agenda, (-float(self.scores[piece]), i, a, b, piece))

        propose(list(range(size)))
        while agenda:
            _, i, a, b, piece = heapq.heappop(agenda)
            if symbols[i] != a or after[i] >= size or symbols[after[i]] != b:
                continue  # one of the two has been merged since
            gone = after[i]
            symbols[i], symbols[gone], after[i] = piece, -1, after[gone]
            if after[i] < size:
                before[after[i]] = i
            propose([before[i], i])
        return [s for s in symbols if s >= 0]

    def word_ids(self, words: pa.StringArray) -> pa.ListArray:
        """The IDs of each word; a word starts with its blanks or marks."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[0].as_py()
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        symbols, counts = self.merge(points, pc.utf8_length(words).to_numpy())
        if (plain := symbols < self.size).all():
            ids = symbols
        else:  # characters without a piece become their UTF-8 bytes
            spelled = {s: self.byte_ids[list(chr(s - self.size).encode())] for s in np.unique(symbols[~plain]).tolist()}
            widths = np.ones(len(symbols), dtype=np.int64)
            widths[~plain] = [len(spelled[s]) for s in symbols[~plain].tolist()]
            ids = np.repeat(symbols, widths)
            ids[np.repeat(~plain, widths)] = np.concatenate([spelled[s] for s in symbols[~plain].tolist()])
            counts = np.add.reduceat(np.r_[widths, 0], np.cumsum(counts) - counts) * (counts > 0)
        return pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), pa.array(ids, pa.int32()))

    def check(self, words: pa.StringArray, ids: pa.ListArray) -> None:
        """Compare the words' IDs with the library's; it puts the first mark before a text itself."""
        texts = [w[1:] for w in words.to_pylist()]
        for text, ours, theirs in zip(texts, ids.to_pylist(), self.library.encode(texts, num_threads=1)):
            if text and ours != theirs:
                raise ValueError(f"{text!r} gives {ours}, the sentencepiece library {theirs}")

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The texts' words, as places in the list of different words, and each text's first place."""
        marked = pc.replace_substring(pc.fill_null(texts, ""), MARK, " ")
        marked = pc.if_else(pc.equal(marked, ""), marked, pc.binary_join_element_wise(" ", marked, ""))
        marked = pa.concat_arrays([marked])
        _, offsets, data = marked.buffers()
        ends = np.frombuffer(offsets, dtype=np.int32)[: len(marked) + 1]
        raw = np.frombuffer(data, dtype=np.uint8)[: ends[-1]] if data is not None else np.zeros(0, np.uint8)
        blank = raw == 32
        starts = blank.copy()
        starts[1:] &= ~blank[:-1]
        starts[ends[:-1][ends[:-1] < len(raw)]] = True
        cuts = np.flatnonzero(starts)
        bounds = pa.py_buffer(np.r_[cuts, len(raw)].astype(np.int32))
        words = pa.StringArray.from_buffers(len(cuts), bounds, data)
        return words.dictionary_encode(), np.searchsorted(cuts, ends)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of IDs, still with the blank that encoding puts first."""
        spelled = pa.ListArray.from_arrays(ids.offsets, self.piece_bytes.take(ids.values))
        return pc.binary_join(spelled, b"").cast(pa.string())


    def encode_and_decode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Number of IDs, the IDs as decimals joined by a space, and the decoded text of each text.

        Every different word is checked with the library.
        """
        places, first = self.words(texts)
        words = places.dictionary
        ids = self.word_ids(words)
        self.check(words, ids)
        written = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.decimals.take(ids.values)), " ")
        counts = np.r_[0, np.cumsum(np.diff(ids.offsets.to_numpy())[places.indices.to_numpy()])]

        def by_text(values: pa.Array) -> pa.ListArray:
            return pa.ListArray.from_arrays(first.astype(np.int32), values.take(places.indices))

        end = str(self.end_id)
        joined = pc.binary_join(by_text(written), " ")
        joined = pc.if_else(pc.equal(joined, ""), end, pc.binary_join_element_wise(joined, end, " "))
        decoded = pc.utf8_slice_codeunits(pc.binary_join(by_text(self.decode(ids)), ""), 1)
        return pa.array(counts[first[1:]] - counts[first[:-1]] + 1, pa.int64()), joined, decoded


@functools.lru_cache(maxsize=2)
def _coder(model: bytes) -> PieceCoder:
    return PieceCoder(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Each document's IDs and the text they decode to: doc_id, n_tokens, ids, decoded.

    ``ids`` are decimals joined by one space and end with the end ID, which is all that
    NULL and empty texts get. ``n_tokens`` counts all of them. Rows are taken one by one,
    whatever their ``doc_id``. Tasks hold a few megabytes of text at a time, or one text.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model)
        for block in blocks(batches, "text", BLOCK_BYTES):
            n_tokens, ids, decoded = coder.encode_and_decode(block["text"])
            yield pa.RecordBatch.from_arrays([block["doc_id"], n_tokens, ids, decoded], ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids string, decoded string"
    )
