"""Periodic runs, packing and whitening against brute force, on small made-up inputs with odd rows."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crosstally.llm.packing import END_ID, VOCABULARY_FILE, Plan, pack_pieces, reduce_by_dominance, token_pieces
from crosstally.llm.repeats import COVER, CYCLE, periodic_runs
from crosstally.llm.whitening import whiten

DOCS = "doc_id long, text string, runs string, length int, words long"


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period), by looking at every period and place."""
    found = set()
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            stretch = words[start : end + p]
            periods = (q for q in range(1, p + 1) if stretch[q:] == stretch[:-q])
            if len(stretch) >= max(6, 4 * p) and end > start and next(periods) == p:
                found.add((start, end + p - start, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive_texts() -> list[str | None]:
    rng = random.Random(1)
    texts = [None, "", " \t\n", "a", "a " * 5, "a\x0ba\x0ca\ra a a", "é é é é é é b", "a\xa0a " * 7]
    for _ in range(150):
        words = []
        for _ in range(rng.randint(1, 6)):
            passage = [rng.choice("abcdef"[: rng.randint(1, 6)]) for _ in range(rng.randint(1, rng.choice([3, 60])))]
            words += passage * rng.randint(1, rng.choice([2, 9]))
        texts.append(" ".join(words))
    return texts


def test_every_distance_is_covered():
    assert {(a - b) % CYCLE for a in COVER for b in COVER} == set(range(CYCLE))


def test_runs_match_brute_force(spark):
    texts = _repetitive_texts()
    rows = periodic_runs(spark.createDataFrame([(i, t, "clash", 1, 1) for i, t in enumerate(texts)], DOCS)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        expected = _runs(words)
        assert [(r.start, r.length, r.period) for r in row.runs] == expected
        repeats = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)


def _fewest_sequences(lengths: list[int], room: int) -> int:
    best = len(lengths)

    def place(i: int, left: tuple[int, ...]) -> None:
        nonlocal best
        if len(left) >= best:
            return
        if i == len(lengths):
            best = len(left)
            return
        for k in {space: k for k, space in enumerate(left) if space >= lengths[i]}.values():
            place(i + 1, left[:k] + (left[k] - lengths[i],) + left[k + 1 :])
        place(i + 1, (*left, room - lengths[i]))

    lengths.sort(reverse=True)
    place(0, ())
    return best


def test_dominance_never_costs_a_sequence():
    rng, settled = random.Random(1), 0
    for _ in range(500):
        room = rng.choice([10, 12, 20, 30])
        lengths = [rng.randint(rng.choice([1, 2, room // 4]), room) for _ in range(rng.randint(1, 10))]
        left = np.bincount(lengths, minlength=room + 1)
        sequences = sum(times for _, times in reduce_by_dominance(left))
        rest = np.repeat(np.arange(room + 1), left).tolist()
        assert sequences + _fewest_sequences(rest, room) == _fewest_sequences(lengths, room)
        settled += sequences
    assert settled > 1000


def test_plans_reach_the_lower_bound_with_many_short_pieces():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.geometric(0.004, 50_000), 4096), minlength=4097)
    tokens = int((counts * np.arange(4097)).sum())
    assert Plan(counts).sequences == -(-tokens // 4096)


def test_packed_documents_hold_the_vocabularys_ids(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    texts = [None, "", "It's 12:30, naïve İΣ!\x00 don't", "<|endoftext|> x<|", "long words " * 40, *(f"text {i}" for i in range(60))]
    docs = spark.createDataFrame([(i, t, "clash", 1, 1) for i, t in enumerate(texts)] + [(7, "text 2", None, None, None), (None, "x", None, None, None)], DOCS)
    pieces = token_pieces(docs.repartition(3), file, sequence_tokens=32)
    placed = pack_pieces(pieces, sequence_tokens=32).collect()
    library, found = Tokenizer.from_file(file), {}
    for p in sorted(placed, key=lambda p: (p.doc_id or 0, p.piece)):
        ids = np.frombuffer(p.ids, dtype="<u4").tolist()
        assert len(ids) == p.length <= 32 and p.start == 32 * p.piece
        found.setdefault(p.doc_id, []).extend(ids)
    assert found.pop(None) == library.encode("x", add_special_tokens=False).ids + [END_ID]
    for i, ids in found.items():
        assert ids == (library.encode(texts[i] or "", add_special_tokens=False).ids + [END_ID]) * (2 if i == 7 else 1)
    filled: dict[int, int] = {}
    for p in sorted(placed, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 32 and len(filled) == -(-sum(p.length for p in placed) // 32)


VECTORS = "vec_id long, embedding array<float>, n int, x string"


def test_whitened_vectors_match_an_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 5)) @ np.diag([3, 2, 1, 0.5, 0])  # the last entry never varies
    rows = [(i, v.tolist(), 1, "clash") for i, v in enumerate(vectors)]
    odd = [None, [None, 1.0], [float("nan")] * 5, [float("inf")] * 5]
    rows += [(1000 + i, rows[7][1], 1, "") for i in range(50)] + [(2000 + i, v, None, None) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, VECTORS)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(256 * np.float32(vectors).astype(float))
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    values, directions = values[::-1][:4], directions[:, ::-1][:, :4]
    expected = (np.vstack([x, np.tile(x[7], (50, 1))]) - fit.mean(axis=0)) @ directions / np.sqrt(values)
    whitened = found["whitened"].to_numpy().reshape(-1, 4)
    assert len(whitened) == 350 and set(found["n"]) == {len(fit)}
    assert np.allclose(whitened * np.sign((whitened * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"][:4], values / np.trace(centred.T @ centred / len(fit)))
    assert found["identity_error"].max() < 1e-9
    exact = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert [int(d) for d in found["deviation"][::4]] == [int(d) for d in [*exact, *[exact[7]] * 50]]


@pytest.mark.parametrize("rows, whitened", [([(1, [0.5, 2.0])] * 3, [None, None] * 3), ([(1, [])], []), ([(1, None)], []), ([(1, [1e30]), (2, [0.0])], [1.0, -1.0])])
def test_whitening_of_degenerate_tables(spark, rows, whitened):
    found = whiten(spark.createDataFrame([(*r, 1, "") for r in rows], VECTORS)).orderBy("vec_id", "component").collect()
    assert [r.whitened for r in found] == pytest.approx(whitened)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    for result in (periodic_runs(docs), pack_pieces(token_pieces(docs, file)), whiten(spark.createDataFrame([], VECTORS))):
        assert result.collect() == []
