"""Finding personal data: fixed patterns, and secrets found by weak supervision.

E-mail addresses, IP addresses, card and phone numbers have exact patterns, and what
these match always counts. Passwords, keys and tokens have none. For those, every
long value in a text, and any value after a secret's name, is a candidate on which regex, gazetteer and context labelers
vote for, against, or not at all. Expectation maximisation estimates how reliable each
labeler is from the votes on all candidates of the corpus, and a logistic regression
over the candidates' traits learns the outcome and decides every span.

Votes and traits take few values each, so the corpus is summed to one row for each
combination, at most ``3**6 * 12``, before anything reaches the driver.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosstally.llm.shared import blocks

#: Kinds with an exact pattern, in the order in which equal starts are listed; then the learned one.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "secret")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't start inside a run of digits, so the look-behinds only save time on long ones.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Names of values that are secret, and of values that aren't.
SECRET_NAMES = frozenset("password passwd pwd passphrase secret token apikey api_key access_key auth authorization bearer credential credentials private_key key pin".split())
PLAIN_NAMES = frozenset("id name href src class style width height color url version date time page ref utm_source lang title type".split())
_VALUE = re.compile(r"(?:(?<![\w-])([A-Za-z][\w-]{0,30})[ \t]{0,3}([=:])[ \t]{0,3}[\"']?)?(?<![\w+/@.-])([\w+/-]{12,}+)(?![@.]\w)")
_SHORT_VALUE = re.compile(r"([=:])[ \t]{0,3}[\"']?([\w+/-]{1,11}+)(?![\w+/-]|[@.]\w)")
_NAME_BEFORE = re.compile(r"(?<![\w-])([A-Za-z][\w-]{0,30})[ \t]{0,3}\Z")
BLOCK_BYTES = 8_000_000


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < at and (match := _DOMAIN.match(text, at)):
            end = match.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the digits end in the right check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of every match of the exact patterns, in order."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def _values(text: str) -> Iterator[tuple[str | None, str | None, int, int]]:
    """Name, sign, start and end of every long value, and of the short ones after a secret's name."""
    for match in _VALUE.finditer(text):
        yield match[1], match[2], match.start(3), match.end(3)
    for match in _SHORT_VALUE.finditer(text):
        name = _NAME_BEFORE.search(text[max(0, match.start() - 35) : match.start()])
        if name and name[1].lower() in SECRET_NAMES:
            yield name[1], match[1], match.start(2), match.end(2)


def candidates(text: str) -> list[tuple[int, int, tuple[int, ...]]]:
    """Start, end and traits of every value that may be a secret.

    The first six traits are votes (1 for, -1 against, 0 none): the gazetteer of names, the
    sign before the value, hexadecimal form, mixed letters and digits, variety of characters,
    and word-like runs of letters. The others are the value's length and shape.
    """
    found = []
    for name, sign, start, end in _values(text):
        value = text[start:end]
        n_digits = sum(c in "0123456789" for c in value)
        if n_digits == len(value) and (name or "").lower() not in SECRET_NAMES:
            continue  # a number, which the exact patterns judge
        letters = re.findall(r"[^\W\d_]+", value)
        variety = len(set(value)) / min(len(value), 16)
        votes = (
            0 if name is None else 1 if name.lower() in SECRET_NAMES else -1 if name.lower() in PLAIN_NAMES else 0,
            1 if sign == "=" else 0 if sign else -1,
            1 if n_digits and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", value) else 0,
            1 if 0.1 <= n_digits / len(value) <= 0.9 else -1,
            1 if variety >= 0.6 else -1 if variety < 0.4 else 0,
            -1 if max(map(len, letters), default=0) >= 10 else 1,
        )
        found.append((start, end, (*votes, min(len(value) // 12, 3), min(len(letters), 2))))
    return found


@dataclass
class SpanClassifier:
    """Decides for a candidate's traits whether it is a secret."""

    weights: np.ndarray | None = None

    @staticmethod
    def features(traits: np.ndarray) -> np.ndarray:
        """One column for each value of each trait, and a constant."""
        values = [traits[:, i : i + 1] == v for i in range(6) for v in (-1, 0, 1)]
        values += [traits[:, 6:7] == v for v in range(4)] + [traits[:, 7:8] == v for v in range(3)]
        return np.hstack([*values, np.ones((len(traits), 1))]).astype(float)

    def accepts(self, traits: tuple[int, ...]) -> bool:
        return self.weights is not None and float((self.features(np.array([traits])) @ self.weights)[0]) >= 0

    def fit(self, traits: np.ndarray, counts: np.ndarray) -> SpanClassifier:
        """Learn from the labelers' votes on ``counts`` candidates of each combination of ``traits``."""
        target, x = label_posteriors(traits[:, :6], counts), self.features(traits)
        weights, share = np.zeros(x.shape[1]), counts / counts.sum()
        for _ in range(30):  # Newton steps
            chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (share * (chance - target)) + 1e-4 * weights
            curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(len(weights))
            weights = weights - np.linalg.solve(curve, slope)
        self.weights = weights
        return self


def label_posteriors(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of a secret for each combination of votes, by expectation maximisation.

    Starts from the majority and estimates how often each labeler votes for, against or not
    at all on secrets and on other values.
    """
    posterior = 1 / (1 + np.exp(-1.5 * votes.sum(axis=1)))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        logs = np.log(weights.sum(axis=1) + 1)[:, None] + np.zeros(len(votes))
        for k in range(votes.shape[1]):
            table = np.stack([np.bincount(votes[:, k] + 1, w, 3) for w in weights]) + 0.5
            logs += np.log(table / table.sum(axis=1, keepdims=True))[:, votes[:, k] + 1]
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return posterior


def fit_spans(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on the votes on every candidate in all texts of ``docs``."""

    def traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            rows = [list(t) for text in block["text"].to_pylist() if text for _, _, t in candidates(text)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], ["traits"])

    sums = docs.select("text").mapInArrow(traits, "traits array<int>").groupBy("traits").count().toPandas()
    if sums.empty:
        return SpanClassifier()
    sums = sums.sort_values("traits", key=lambda c: c.map(tuple))
    return SpanClassifier().fit(np.stack(sums["traits"].to_list()), sums["count"].to_numpy(float))


def find_personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Every document's spans: doc_id, pattern_spans, spans (arrays of kind, start, end).

    Positions are code points from 0, the end is exclusive, and spans are listed by start, then
    in the order of ``KINDS``. ``pattern_spans`` holds the exact patterns' matches alone, and
    ``spans`` adds the secrets that overlap none of them. NULL and empty texts have none. Rows
    are taken one by one, whatever their ``doc_id``.
    """
    classifier = classifier or fit_spans(docs)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            exact, every = [], []
            for text in block["text"].to_pylist():
                spans = pattern_spans(text) if text else []
                secrets = [(s, 4, e) for s, e, traits in candidates(text or "") if classifier.accepts(traits)]
                starts, ends = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
                free = [x for x in secrets if ends[bisect_left(starts, x[2])] <= x[0]]  # no span before its end goes beyond its start
                exact.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans])
                every.append([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(spans + free)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(exact, kind), pa.array(every, kind)], ["doc_id", "pattern_spans", "spans"])

    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, pattern_spans {spans}, spans {spans}")
