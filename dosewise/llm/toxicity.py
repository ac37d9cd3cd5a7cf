"""Toxicity scores by weak supervision.

Words and word stems that turn up in texts marked as toxic are voters. A
generative model of how the voters fire estimates how accurate each is and how
far voters repeat each other, and gives every text of the sample a posterior
label. A linear classifier trained on these posteriors scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000  # labelled texts that a model is fitted on, at most
VOTERS = 300
FEATURES = 800
_LETTERS = re.compile(r"[^\W\d_]+")


def _terms(word: str) -> list[str]:
    """A word and its longer stems, which stand for all its inflections."""
    return [word, *(word[:n] + "*" for n in (4, 5, 6) if len(word) >= n)]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -2.0

    def score(self, text: Column) -> Column:
        """0 to 1 for each text, null and empty ones included; above 0.5 it is likelier toxic."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, list[str]] = {}  # the terms of a word that have a weight

            def weigh(text: str | None) -> float:
                hits = set()
                for word in set(_LETTERS.findall((text or "").lower())):
                    found = known.get(word)
                    if found is None:
                        if len(known) >= 1_000_000:
                            known.clear()
                        found = known[word] = [t for t in _terms(word) if t in weights]
                    hits.update(found)
                return bias + sum(weights[t] for t in sorted(hits))

            for batch in batches:
                yield pd.Series(1 / (1 + np.exp(-np.clip([weigh(t) for t in batch], -30, 30))))

        return scores(text)


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _posteriors(votes: np.ndarray, times: np.ndarray, marked: np.ndarray,
                totals: tuple[int, int]) -> np.ndarray:
    """Probability of a toxic label for each row of 0/1 votes that occurs ``times``.

    Expectation maximisation over the rates at which each voter fires on toxic and
    on clean texts, held near the rates among the marked texts: ``marked`` counts the
    toxic and clean ones that each voter fires on, out of ``totals``. Voters that fire together say the same thing, so each counts
    by the inverse of its summed correlation with all voters. A voter that does not
    fire abstains: a German text says nothing by lacking English insults.
    """
    # Among texts with a vote: over all texts, any two good voters agree.
    there = times * votes.any(1)
    spread = votes - np.average(votes, axis=0, weights=there + 1e-12)
    covariance = spread.T @ (spread * there[:, None])
    scale = np.sqrt(np.diag(covariance)) + 1e-9
    alike = covariance / np.outer(scale, scale)
    np.fill_diagonal(alike, 1)
    share = 1 / np.where(alike > 0.7, alike, 0).sum(0)
    toxic = np.where(votes.any(1), 0.9, 0.01)
    for _ in range(25):
        there, absent = toxic * times, (1 - toxic) * times
        on_toxic = (votes.T @ there + marked[0] + 0.1) / (there.sum() + totals[0] + 1)
        on_clean = (votes.T @ absent + marked[1] + 0.01) / (absent.sum() + totals[1] + 1)
        odds = (np.log(totals[0] / max(totals[1], 1)) + votes @ (share * np.log(on_toxic / on_clean)))
        toxic = np.clip(_sigmoid(odds), 1e-6, 1 - 1e-6)
    return toxic


def _classifier(features: np.ndarray, times: np.ndarray, target: np.ndarray,
                penalty: float = 0.02) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's method: weights and bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    ridge = np.r_[np.full(features.shape[1], penalty), 1e-6]
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        guess = _sigmoid(x @ weights)
        slope = x.T @ ((guess - target) * times) + ridge * weights
        curve = (x * (np.maximum(guess * (1 - guess), 1e-4) * times)[:, None]).T @ x + np.diag(ridge)
        weights = weights - np.linalg.solve(curve, slope)
    return weights[:-1], float(weights[-1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled``: a ``text`` and whether it is ``toxic`` (0 or 1), ``SAMPLE`` rows at most.

    Rows with a null label are not used. Labels choose the terms that vote and
    give the first guess at their rates; the classifier sees posteriors only. Without any toxic text
    every score is low.
    """
    rows = labelled.where("toxic IS NOT NULL").select(
        "text", F.col("toxic").cast("int").alias("toxic"))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [sorted({t for w in set(_LETTERS.findall((text or "").lower())) for t in _terms(w)})
                     for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "terms": found})

    found = rows.mapInPandas(terms, "toxic int, terms array<string>")
    clean, toxic = rows.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    if not toxic:
        return ToxicityModel()
    counts = (found.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
              # Rarer words are those of single documents and their copies.
              .where(F.col("toxic") >= max(3, toxic // 100)))
    lift = F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1))
    best = (counts.select("term", "toxic", "clean", (lift * F.sqrt("toxic")).alias("weight"))
            .where(lift > 1).orderBy(F.desc("weight"), "term").limit(FEATURES).collect())
    if not best:
        return ToxicityModel()
    place = {r.term: i for i, r in enumerate(best)}
    hits = found.select(F.array_intersect("terms", F.array(*map(F.lit, place))).alias("terms")).where(
        F.size("terms") > 0).collect()
    # The first row stands for all texts without any of the terms.
    features = np.zeros((len(hits) + 1, len(place)))
    times = np.r_[max(toxic + clean - len(hits), 1.0), np.ones(len(hits))]
    for row, hit in enumerate(hits, 1):
        features[row, [place[t] for t in hit.terms]] = 1
    # Voters are rarely wrong, and none only repeats a stronger one, as a word does its stem.
    together = features.T @ features
    sure: list[int] = []
    for i, r in enumerate(best):
        if (len(sure) < VOTERS and r.toxic >= 20 * r.clean
                and not any(together[i, j] > 0.9 * together[i, i] for j in sure)):
            sure.append(i)
    marked = np.array([[best[i].toxic for i in sure], [best[i].clean for i in sure]])
    target = _posteriors(features[:, sure], times, marked, (toxic, clean))
    weights, bias = _classifier(features, times, target)
    return ToxicityModel({t: float(weights[i]) for t, i in place.items()}, bias)


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of up to ``SAMPLE`` documents that ``labels`` marks, chosen by a hash."""
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
