"""Document operators against brute force, on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor

from crosstally.llm.exact_dedup import directory, mark_exact_copies
from crosstally.llm.line_dedup import drop_shared_lines, shard_copies, without_shared_lines
from crosstally.llm.mixing import take_mix
from crosstally.llm.near_dedup import group_near_copies, join_blocks
from crosstally.llm.pieces import MODEL_FILE, encode_documents

SCHEMA = "doc_id long, text string, source string, n_chars long, content string, slot int"
SHARED = "A line that is held by many documents."


def _words(seed: int, n: int) -> list[str]:
    return [hashlib.md5(f"{seed} {i}".encode()).hexdigest()[:5] for i in range(n)]


def _texts() -> dict[int, str | None]:
    base = _words(0, 100)
    near = base[:50] + ["changed"] + base[51:]
    return {
        1: " ".join(base), 2: " ".join(near), 3: "\n".join(base), 4: None, 5: "", 6: " \t\n",
        7: f"first\n{SHARED}", 8: f"  {SHARED.upper()} \nsecond\n\n", 9: f"{SHARED}\n{SHARED}", 10: "日本 語▁😀 x",
        11: "a" * 3000, 12: " ".join(_words(1, 60)), 13: " ".join(base), 14: "short", 15: "short",
    }


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "clash", 1) for i, t in _texts().items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("key_bits", [64, 2])
def test_exact_copies_match_brute_force(docs, key_bits):
    groups: dict[str, list[tuple[int, int]]] = {}
    for i, text in _texts().items():
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", text or ""), []).append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g}
    rows = mark_exact_copies(docs, capacity=400, key_bits=key_bits).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_the_directory_splits_overfull_buckets_and_shares_out_one_hot_text(spark):
    rng = random.Random(5)
    hot = 3 << 60
    keys = [rng.getrandbits(63) for _ in range(400)] + [-1 - rng.getrandbits(60) for _ in range(300)] + [hot] * 500
    slots, depth = directory(spark.createDataFrame([(k, 1) for k in keys], "key long, size long"), capacity=100)
    found = {r.slot: r for r in slots.collect()}
    slot_of = lambda key: (key % 2**64) >> (64 - depth)
    sizes = Counter(found[slot_of(k)].bucket for k in keys)
    for row in found.values():
        assert row.shares == -(-sizes[row.bucket] // 100)
        assert row.shares == 1 or row.bucket == row.slot == slot_of(hot)
    assert len(sizes) < len(found)


def test_near_copies_are_grouped_and_others_left_alone(docs):
    groups = {r.doc_id: r.group_id for r in group_near_copies(docs).collect()}
    assert groups == {i: {2: 1, 3: 1, 13: 1, 15: 14}.get(i, i) for i in _texts()}


def test_copies_that_resemble_only_a_late_original_stay_one_group(spark):
    original, rng = _words(2, 300), random.Random(3)
    rows = [(1000, " ".join(original)), (1001, " ".join(_words(3, 300)))]
    for i in range(400):  # each differs from the original in five words of its own
        copy = original.copy()
        for place in rng.sample(range(5, 295, 6), 5):
            copy[place] = f"edit{i}"
        rows.append((i, " ".join(copy)))
    groups = {r.doc_id: r.group_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {i: 1001 if i == 1001 else 0 for i, _ in rows}


def test_near_copies_with_a_long_repeated_filler_are_grouped(spark):
    rows = []
    for i in range(0, 40, 2):
        text = " ".join(_words(i + 10, 500))
        rows += [(i, text), (i + 1, text + " -" * 1500)]
    groups = {r.doc_id: r.group_id for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert groups == {i: i - i % 2 for i, _ in rows}


def test_a_document_with_two_texts_connects_their_near_copies(spark):
    a, b = _words(20, 100), _words(21, 100)
    edited = lambda words: " ".join([*words[:50], "edit", *words[51:]])
    rows = [(1, " ".join(a)), (1, " ".join(b)), (5, edited(a)), (3, edited(b)), (4, " ".join(_words(22, 100)))]
    found = {r.doc_id: (r.group_id, r.kept) for r in group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (1, True), 5: (1, False), 3: (1, False), 4: (4, True)}


@pytest.mark.parametrize("first, second", [(0, 0), (0, 1)])
def test_blocks_return_only_the_links_that_join_groups(first, second):
    runs = [np.arange(a, a + 10, dtype="<u4").tobytes() for a in (0, 0, 1, 50, 50, 90)]
    block = [0, second, 0, second, 0, second]
    rows = pd.DataFrame({"first": first, "second": second, "block": block, "node": range(6), "cluster_id": [0, 0, 2, 3, 4, 5], "runs": runs})
    assert {frozenset(x) for x in join_blocks(rows, 0.8).itertuples(index=False)} == {frozenset((0, 2)), frozenset((3, 4))}


def test_shared_lines_stay_only_in_the_last_document(docs):
    found = {r.doc_id: (r.text, r.n_dropped) for r in without_shared_lines(docs, ["doc_id"]).collect()}
    changed = {7: ("first", 1), 8: ("second\n\n", 1)}
    assert found == {i: changed.get(i, (t, 0)) for i, t in _texts().items()}


def test_shared_lines_of_large_and_missing_ids(spark):
    big, other = 2**53, "Another line that several documents share."
    rows = [(big + i, f"{SHARED}\n{i}") for i in range(1, 4)] + [(None, f"{other}\n{i}") for i in range(3)]
    found = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    kept = {(big + 1, "1"), (big + 2, "2"), (big + 3, f"{SHARED}\n3")}
    assert {(r.doc_id, r.text) for r in found} == kept | {(None, f"{other}\n{i}") for i in range(3)}


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs):
    many = spark.createDataFrame([(i, "w " * (i % 7 + 1), "abcd"[i * i % 4] if i % 9 else None, 0, "", 0) for i in range(600)], SCHEMA)
    rows = take_mix(many).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 7
        assert all(r.taken <= 2 * r.size for r in own)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    assert sorted(map(str, rows)) == sorted(map(str, take_mix(many).collect()))
    assert {r.doc_id for r in take_mix(docs).collect()} == set(_texts())


def test_mix_weighs_sources_and_prefers_longer_documents(spark):
    rows = [(i, "w " * (1 if i % 2 else 9), f"s{i % 4 // 2}", 0, "", 0) for i in range(4000)]
    found = take_mix(spark.createDataFrame(rows, SCHEMA), share=0.7).collect()
    assert {r.source: r.target for r in found} == pytest.approx({"s0": 10000, "s1": 4000})
    taken = lambda size: sum(r.copies for r in found if r.source == "s1" and r.size == size) / 1000
    assert 0.05 < 2 * taken(1) < taken(9) < 0.6


def test_piece_ids_equal_the_library(docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    library = SentencePieceProcessor(model_file=model)
    for r in encode_documents(docs, model).collect():
        ids = library.encode(_texts()[r.doc_id] or "", add_eos=True)
        assert (r.ids, r.n_tokens, r.decoded) == (" ".join(map(str, ids)), len(ids), library.decode(ids))


def test_empty_tables_give_empty_results(no_docs):
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    for result in (mark_exact_copies(no_docs), group_near_copies(no_docs), drop_shared_lines(no_docs), take_mix(no_docs), encode_documents(no_docs, model)):
        assert result.collect() == []


def test_a_shard_has_as_many_copies_as_its_probes_need(spark):
    lines = spark.createDataFrame([(p,) for p in [4] * 950 + [1] * 100 + [2, 3]], "place long")
    assert {r.shard: r.copies for r in shard_copies(lines, 4, copy_probes=100).collect()} == {0: 10}


def test_lines_are_found_in_every_copy_of_a_shard(spark, monkeypatch):
    monkeypatch.setattr("crosstally.llm.line_dedup.shard_copies", lambda lines, n: shard_copies(lines, n, copy_probes=7))
    rows = [(i, f"{SHARED}\nA line of document {i} alone.") for i in range(60)]
    found = without_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()
    assert {r.doc_id: r.n_dropped for r in found} == {i: int(i < 59) for i in range(60)}
