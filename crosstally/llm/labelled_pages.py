"""Made-up web pages in many layouts, whose elements say what they are.

The pages train the model of :mod:`crosstally.llm.main_text`. Each puts an article among
menus, notices, adverts, forms, comments and footers, with or without telling tags and
class names, nested in frames. Words are random letters: only the layout is learned.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

PAGES = 500

#: Class names and tags of the parts of a page other than its main text, with their kind of content.
OTHER_PARTS = (
    ("nav", "nav menu navbar navigation breadcrumb breadcrumbs topbar toolbar", "links"),
    ("header", "header masthead banner branding site-header", "links"),
    ("footer", "footer site-footer copyright colophon legal", "line"),
    ("aside", "sidebar widget related recommended trending popular secondary rail", "links"),
    ("aside", "sidebar widget promo author-bio about", "text"),
    ("div", "ad ads advert advertisement sponsored sponsor promo banner-ad", "line"),
    ("div", "cookie consent notice gdpr alert message disclaimer banner popup modal overlay", "text"),
    ("form", "form search login signup newsletter subscribe contact", "form"),
    ("section", "comments comment-list discussion responses replies disqus reviews", "comments"),
    ("div", "share social sharing tags meta byline pagination pager tools", "links"),
)
MAIN_NAMES = "article content post entry story main body text post-content entry-content article-body page-content".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(1, 9))) for _ in range(rng.randint(low, high))]
    return "".join(w + rng.choices((" ", ", ", ". "), (12, 1, 1))[0] for w in words).strip().capitalize() + "."


def _named(rng: random.Random, names: list[str], tag: str, label: str, inner: str) -> str:
    name = f' {rng.choice(("class", "class", "id"))}="{rng.choice(names)}"' if rng.random() < (0.85 if tag == "div" else 0.5) else ""
    return f'<{tag}{name} data-label="{label}">{inner}</{tag}>'


def _other(rng: random.Random) -> str:
    tag, names, kind = rng.choice(OTHER_PARTS)
    label = 'data-label="other"'
    links = [f'<a href="/">{_words(rng, 1, 3)}</a>' for _ in range(rng.randint(2, 9))]
    if kind == "links":
        items = "".join(f"<li {label}>{x}</li>" for x in links)
        inner = f"<ul {label}>{items}</ul>" if rng.random() < 0.7 else " | ".join(links)
    elif kind == "form":
        inner = f"<p {label}>{_words(rng, 2, 12)}</p><label>{_words(rng, 1, 3)}</label><input name=q><div {label}>{_words(rng, 1, 4)}</div>"
    elif kind == "comments":
        entry = lambda: f'<div class="comment" {label}><p {label}>{_words(rng, 4, 40)}</p></div>'
        inner = f"<h3 {label}>{_words(rng, 1, 3)}</h3>" + "".join(entry() for _ in range(rng.randint(1, 6)))
    else:
        text = _words(rng, 3, 14 if kind == "line" else 45)
        inner = text if rng.random() < 0.5 else f"<p {label}>{text}</p>"
    plain = rng.random() < 0.35
    inner = f"<h4 {label}>{_words(rng, 1, 4)}</h4>{inner}" if rng.random() < 0.2 else inner
    if plain and tag != "form":  # told by the class name alone
        return f'<div class="{rng.choice(names.split())}" {label}>{inner}</div>'
    return _named(rng, names.split(), tag, "other", inner)


def _main(rng: random.Random) -> str:
    label = 'data-label="main"'
    parts = []
    for _ in range(rng.choice((1, 2, 3, 5, 9, 14))):
        kind = rng.choices(("p", "list", "quote", "heading", "pre", "table", "figure", "loose"), (30, 2, 2, 3, 1, 1, 1, 1))[0]
        text = _words(rng, 2, rng.choice((8, 40, 120)))
        if kind == "p":
            parts.append(f"<p {label}>{text}</p>")
        elif kind == "list":
            parts.append(f"<ul {label}>" + "".join(f"<li {label}>{_words(rng, 3, 20)}</li>" for _ in range(4)) + "</ul>")
        elif kind == "table":
            row = lambda: f"<tr {label}>" + "".join(f"<td {label}>{_words(rng, 1, 4)}</td>" for _ in range(3)) + "</tr>"
            parts.append(f"<table {label}>{row()}{row()}{row()}</table>")
        elif kind == "figure":
            parts.append(f"<figure {label}><figcaption {label}>{_words(rng, 3, 12)}</figcaption></figure>")
        else:
            tag = {"quote": "blockquote", "heading": rng.choice(("h2", "h3")), "pre": "pre", "loose": "div"}[kind]
            parts.append(f"<{tag} {label}>{text}</{tag}>")
    if rng.random() < 0.25:
        parts.insert(rng.randint(0, len(parts)), _other(rng))
    heading = f"<h1 {label}>{_words(rng, 2, 12)}</h1>" if rng.random() < 0.85 else ""
    if heading and rng.random() < 0.15:
        heading = f"<header {label}>{heading}</header>"
    return _named(rng, MAIN_NAMES, rng.choice(("article", "article", "main", "div", "div", "section")), "main", heading + "".join(parts))


def _table_layout(rng: random.Random, before: list[str], main: str, after: list[str]) -> str:
    """The parts of a page as the cells of a table: one below the other, or the last ones beside the main part."""
    cell = lambda part, label: f'<td data-label="{label}">{part}</td>'
    plain = lambda: "".join(f'<a href="/">{_words(rng, 1, 2)}</a> ' for _ in range(rng.randint(2, 7)))
    others = [cell(part if rng.random() < 0.5 else plain(), "other") for part in before + after] or [cell(plain(), "other")]
    cut = rng.randint(0, len(others))
    beside = others.pop(cut - 1) if cut and rng.random() < 0.5 else ""
    rows = [*others[:cut], beside + cell(main, "frame" if rng.random() < 0.5 else "main"), *others[cut:]]
    return '<table data-label="frame">' + "".join(f'<tr data-label="frame">{row}</tr>' for row in rows) + "</table>"


def labelled_pages(count: int = PAGES, seed: int = 7) -> Iterator[str]:
    """``count`` pages whose block elements carry ``data-label``: main, other or frame."""
    rng, tables = random.Random(seed), random.Random(f"{seed} tables")
    for _ in range(count):
        before = [_other(rng) for _ in range(rng.randint(0, 4))]
        after = [_other(rng) for _ in range(rng.randint(0, 4))]
        main = _main(rng)
        for _ in range(rng.choice((0, 0, 1, 2))):
            beside = _other(rng) if rng.random() < 0.5 else ""
            main = _named(rng, "wrapper container page row layout site inner main".split(), "div", "frame", main + beside)
        body = "".join(before) + main + "".join(after)
        if tables.random() < 0.15:
            body = _table_layout(tables, before, main, after)
        yield f'<html><body data-label="frame">{body}</body></html>'
