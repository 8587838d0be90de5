"""Operators with learned parts: held-out accuracy and exact cases, on made-up inputs."""

import random
import time

import numpy as np

from crosstally.llm.embedding_dedup import link_near_vectors
from crosstally.llm.labelled_pages import labelled_pages
from crosstally.llm.main_text import MAIN, PageModel, extract_main_text, parse_page
from crosstally.llm.personal_data import SpanClassifier, candidates, find_personal_data
from crosstally.llm.preferences import format_preferences
from crosstally.llm.toxicity import fit_toxicity


def test_main_text_of_unseen_layouts():
    model, pages = PageModel().fit(labelled_pages()), list(labelled_pages(100, seed=99))
    trees = [parse_page(p) for p in pages]
    expected = [" ".join(t for node, t in tree.pieces if tree.labels[node] == MAIN) for tree in trees]
    assert np.mean([a == b for a, b in zip(model.main_texts(pages), expected)]) >= 0.85


def test_main_text_of_odd_pages(spark):
    page = "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One  <b>t</b>wo.<p>Three<script>x('</p>')</script></article><footer>&copy; us</footer>"
    rows = [(1, None, page), (2, "u", None), (3, "u", ""), (3, "u", "plain text")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == ["A & B One two. Three", "", "", "plain text"]


def test_text_after_a_self_closed_icon_is_kept():
    for end in ("", "<svg><title>x</title></svg>"):
        page = parse_page(f'<body><svg class="icon"/><article><p>One <svg/>two.</p></article>{end}</body>')
        assert [text for _, text in page.pieces] == ["One two."]


def test_quotes_inside_plain_attribute_values_open_nothing():
    page = parse_page("<body><p title=it's>One.</p><p>Two.</p><p title='a > b' id = \"x>y\">That's three.</p></body>")
    assert [text for _, text in page.pieces] == ["One.", "Two.", "That's three."]


def test_menus_of_table_layouts_are_left_out(spark):
    story = "".join(f"<p>This is sentence {i} of a story, which goes on for a while, as stories do.</p>" for i in range(6))
    page = f'<table><tr><td><a href="/">Home</a> <a href="/about">About</a></td></tr><tr><td>{story}</td></tr></table>'
    (found,) = extract_main_text(spark.createDataFrame([(1, "u", page)], "page_id long, url string, html string")).collect()
    assert found.text.startswith("This is sentence 0") and found.text.endswith("as stories do.")


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(5)
    bad = ["grobal", "snurk", "vleem"]  # made-up insults
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(rng.randint(5, 40))]
        toxic = i % 5 == 0
        rows.append((i, " ".join(words + (rng.sample(bad, 2) if toxic else [])), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(table, table.where("doc_id < 600"))
    assert np.mean([(model.score(t) >= 0.5) == bool(y) for i, t, y in rows if i >= 600]) >= 0.98
    assert 0 <= model.score(None) < 0.5 and 0 <= model.score("") < 0.5
    assert fit_toxicity(table, table.where("false")).score("grobal") < 0.5


def test_personal_data_patterns_and_secrets(spark):
    secret = "password=0f9e8d7c6b5a49382716"  # made up
    rows = [(i, f"plain words here and {secret[:-2]}{i:02d} then internationalisation more") for i in range(30)]
    text = "é a@b.co, 1.2.3.4 and 300.1.1.1; 4111 1111 1111 1111 or +1 (555) 555-0100."  # made up
    rows += [(100, text), (101, None), (102, "")]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[100].pattern_spans] == [
        ("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100"),
    ]
    assert [s.kind for s in found[3].spans] == ["secret"] and not found[3].pattern_spans
    assert found[101].spans == found[102].spans == []


def test_a_long_text_full_of_addresses_takes_seconds(spark):
    text = " ".join(f"user{i}@mail.example key=0f9e8d7c6b5a4938{i:06d}" for i in range(40_000))  # made up
    start = time.monotonic()
    (found,) = find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"), SpanClassifier()).collect()
    assert len(found.pattern_spans) == 40_000 and time.monotonic() - start < 60


def test_short_values_are_candidates_after_a_secrets_name():
    text = "password=hunter2, pin: 4821 and PIN = '123456789012' but width=40, 123456789012 or note: short"  # made up
    assert sorted(text[s:e] for s, e, _ in candidates(text)) == ["123456789012", "4821", "hunter2"]


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 16))
    vectors = np.concatenate([centres[[i % 40]] + 0.05 * rng.standard_normal((1, 16)) for i in range(400)])
    rows = [(i, i % 3 if i % 50 else None, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(400, 1, rows[1][2]), (401, 1, None), (402, 1, [0.0] * 16), (403, 1, [float("nan")] * 16), (404, 1, [None, 1.0]), (405, 1, [])]
    found = {r.vec_id: r for r in link_near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()}
    assert len(found) == len(rows)
    usable = [(i, y, np.float32(v).astype(float)) for i, y, v in rows[:401] if y is not None]
    links = {i: {j for j, z, w in usable if i != j and y == z and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98} for i, y, v in usable}
    assert all(found[i].n_links == len(links.get(i, ())) for i in found)
    for i, near in links.items():
        assert all(found[i].component_id == found[j].component_id <= i for j in near)


def test_near_vectors_with_large_and_missing_ids(spark):
    big = 2**53
    rows = [(big + i, 1, [1.0, i / 100]) for i in range(1, 4)] + [(None, 1, [1.0, 0.0])]
    found = link_near_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")).collect()
    assert {tuple(r) for r in found} == {(big + i, 2, big + 1, i == 1) for i in range(1, 4)} | {(None, 0, None, True)}


def test_preferences_share_their_prompt_and_mask_all_but_replies(spark):
    schema = "pair_id long, turn long, role string, text string"
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello <|end|>"), (1, 2, "user", "Bye"), (2, 0, None, None)]  # made-up chat
    rejected = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Go away"), (2, 0, None, None)]
    found = {(r.pair_id, r.part): r for r in format_preferences(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(found) == {(1, "prompt"), (1, "chosen"), (1, "rejected"), (2, "prompt")}
    assert found[1, "prompt"].text == "<|user|>\nHi<|end|>\n" and not found[1, "prompt"].targets
    reply = found[1, "chosen"]
    assert [reply.text[t.start : t.end] for t in reply.targets] == ["Hello < |end|><|end|>\n"]
    assert reply.text.endswith("<|user|>\nBye<|end|>\n")
