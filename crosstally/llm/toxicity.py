"""Toxicity scores by weak supervision: many small voters, a label model, a linear classifier.

Words and word stems that toxic documents of a labelled sample favour are dealt into
lexicons; each lexicon is a voter that fires when a document holds one of its terms,
and pattern voters look at how the terms are spread. No voter is trusted. A generative
label model explains all votes by one hidden label: it estimates how often each voter
fires on toxic and on clean documents, and, because voters repeat each other, links each
to the voter it depends on most. The label given to a document is one more vote, which
clear votes of the others overrule. A logistic regression over the terms then learns the posterior
labels, and scores every document.

The sample is bounded by ``SAMPLE_ROWS`` for each label and serves the fit alone;
scoring reads every whole text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosstally.llm.shared import through_shared_folder

#: Labelled documents of each label that the fit reads at most.
SAMPLE_ROWS = 20_000
#: Terms in all lexicons at most.
MAX_TERMS = 4_000
#: How much likelier a term's documents are if toxic texts favour it than by chance, as a
#: logarithm. Rare words, of which a corpus has a million, reach this about six times.
MIN_EVIDENCE = 12.0
#: How many times more frequent a term is in toxic documents than in clean ones.
MIN_RATIO = 20.0
LEXICONS = 12
#: How often the given labels are taken to be right.
LABEL_TRUST = 0.95
#: Sampled documents that share any one of so many sketches count once: hundreds of copies of
#: one toxic text would make evidence of each of its words.
SKETCHES = 4
STEM_LENGTHS = (4, 5)
_WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> set[str]:
    """The different words of a text in lower case, and the stems of its longer ones, marked by ``*``."""
    words = set(_WORD.findall(text.lower())) if text else set()
    return words | {f"{w[:n]}*" for n in STEM_LENGTHS for w in words if len(w) > n}


@F.pandas_udf(T.ArrayType(T.StringType()))
def _terms(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: sorted(terms_of(t)))


@F.pandas_udf(T.ArrayType(T.LongType()))
def _sketch(texts: pd.Series) -> pd.Series:
    """Smallest hashes of a text's five-word runs under ``SKETCHES`` seeds; near copies share most of them."""

    def sketch(text: str | None) -> list[int]:
        words = (text or "").split()
        runs = [" ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))]
        return [min(xxhash.xxh3_64_intdigest(r, seed) for r in runs) >> 1 for seed in range(SKETCHES)]

    return texts.map(sketch)


def votes_of(hits: list[np.ndarray]) -> np.ndarray:
    """A row of votes for each document, from the ranks of the terms it holds."""
    votes = np.zeros((len(hits), LEXICONS + 3), dtype=np.int8)
    for row, ranks in zip(votes, hits):
        row[np.unique(ranks % LEXICONS)] = 1
        row[LEXICONS:] = len(ranks) >= 2, len(ranks) >= 4, bool((ranks < 2 * LEXICONS).any())
    return votes


class LabelModel:
    """Hidden label with voters that each depend on it and on at most one other voter."""

    def fit(self, votes: np.ndarray, given_labels: np.ndarray, rounds: int = 15) -> np.ndarray:
        """The probability of a hidden 1 for each row of votes and the label given to it."""
        chance_of_label = np.where(given_labels == 1, LABEL_TRUST, 1 - LABEL_TRUST)
        posterior = chance_of_label
        for _ in range(rounds):
            self.parents = self._strongest_links(votes, posterior)
            weights = np.stack([1 - posterior, posterior])
            self.prior = (weights.sum(1) + 1) / (len(votes) + 2)
            logs = np.log(self.prior)[:, None] + np.log(np.stack([1 - chance_of_label, chance_of_label]))
            self.firing = []  # by voter: how often it fires given the hidden label and its parent's vote
            for k, parent in enumerate(self.parents):
                given = votes[:, parent] if parent >= 0 else np.zeros(len(votes), dtype=np.int8)
                total = np.stack([np.bincount(given, w, 2) for w in weights])
                fires = np.stack([np.bincount(given, w * votes[:, k], 2) for w in weights])
                self.firing.append(rate := (fires + 0.1) / (total + 0.2))
                chance = rate[:, given]
                logs += np.log(np.where(votes[:, k] == 1, chance, 1 - chance))
            posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        return posterior

    @staticmethod
    def _strongest_links(votes: np.ndarray, posterior: np.ndarray) -> list[int]:
        """Each voter's parent in the tree of the strongest correlations left within the labels."""
        size = votes.shape[1]
        strength = np.zeros((size, size))
        for weight in (posterior, 1 - posterior):
            share = weight / max(weight.sum(), 1e-9)
            centred = votes - share @ votes
            spread = (centred * share[:, None]).T @ centred
            scale = np.sqrt(np.outer(np.diag(spread), np.diag(spread))) + 1e-9
            strength += weight.mean() * np.abs(spread / scale)
        parents, best, link = [-1] * size, strength[size - 1].copy(), np.full(size, size - 1)
        outside = set(range(size - 1))
        while outside:
            k = max(outside, key=lambda i: best[i])
            outside.remove(k)
            parents[k] = int(link[k]) if best[k] > 0.1 else -1
            closer = strength[k] > best
            best[closer], link[closer] = strength[k][closer], k
        return parents


@dataclass
class ToxicityModel:
    """Weights of a logistic regression over terms; ``bias`` is the score of a text without any."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = self.weights.keys() & terms_of(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[t] for t in sorted(found)), -50, 50))))

    def scores(self, text: Column) -> Column:
        """The score, 0 to 1, of a text column; a NULL text counts as empty."""
        return F.pandas_udf("double")(_scorer(self))(text)


def _scorer(model: ToxicityModel):
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype("float64")

    return score


def _regression(hits: list[np.ndarray], target: np.ndarray, size: int, steps: int = 400) -> np.ndarray:
    """Weights of ``size`` terms and a bias that give the rows with ``hits`` the probabilities ``target``."""
    rows = np.repeat(np.arange(len(hits)), [len(h) for h in hits])
    columns = np.concatenate([*hits, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    weights, speed, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = weights[-1] + np.bincount(rows, weights[columns], len(hits))
        error = 1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target
        slope = np.r_[np.bincount(columns, error[rows], size), error.sum()] / len(hits)
        slope[:-1] += 1e-6 * weights[:-1]
        speed, square = 0.9 * speed + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Rows without a label or ID are left out. Without toxic labels every score is 0.
    """
    by_draw = [labels.where(F.col("toxic") == y).where("doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for y in (0, 1)]
    drawn = by_draw[0].unionByName(by_draw[1]).select("doc_id", "toxic")
    # The sample has 2 * sample_rows short rows at most, so sending it to all tasks is safe.
    drawn_texts = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    sample = drawn_texts.select("toxic", _terms("text").alias("terms"), _sketch("text").alias("sketch"))
    for i in range(SKETCHES):
        sample = sample.withColumn("part", F.col("sketch")[i]).dropDuplicates(["toxic", "part"])
    sample = through_shared_folder(sample.select("toxic", "terms"), "toxicity/sample")
    toxic, clean = (sample.where(F.col("toxic") == y).count() for y in (1, 0))
    if not toxic:
        return ToxicityModel({}, -50.0)
    share = toxic / (toxic + clean)
    ratio = ((F.col("toxic_docs") + 0.1) / toxic) / ((F.col("clean_docs") + 0.1) / max(clean, 1))
    held_by = F.col("toxic_docs") + F.col("clean_docs")
    evidence = F.col("toxic_docs") * F.ln((F.col("toxic_docs") + 1e-9) / (held_by * share)) + F.col("clean_docs") * F.ln(
        (F.col("clean_docs") + 1e-9) / (held_by * (1 - share) + 1e-9)
    )
    chosen = (
        sample.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic_docs"), F.sum(1 - F.col("toxic")).alias("clean_docs"))
        .withColumn("evidence", evidence)
        .where((ratio >= MIN_RATIO) & (F.col("evidence") >= MIN_EVIDENCE))
        .orderBy(F.desc("evidence"), "term")
        .limit(MAX_TERMS)
    )
    lexicon = [row.term for row in chosen.select("term").collect()]
    rank = {term: i for i, term in enumerate(lexicon)}
    held = sample.select("toxic", F.array_intersect("terms", F.array(*map(F.lit, lexicon)) if lexicon else F.array().cast("array<string>")).alias("held"))
    rows = held.toPandas()
    hits = [np.array(sorted(rank[t] for t in terms), dtype=np.int64) for terms in rows["held"]]
    weights = _regression(hits, LabelModel().fit(votes_of(hits), rows["toxic"].to_numpy()), len(lexicon))
    return ToxicityModel({t: float(w) for t, w in zip(lexicon, weights)}, float(weights[-1]))
