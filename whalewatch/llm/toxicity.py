"""Toxicity scores from a classifier that group names can't sway.

A linear classifier over the words of a text and their beginnings (which catch
inflected forms) is fitted to labelled texts. Each labelled text that names a
group of people is read again with the name swapped for others of its kind, and
with a neutral word; the fit is penalised for every change in score between the
readings. So neutral mentions of groups that insults often name are not taken
for insults.

A feature counts once for a text, however long the text is. Null and empty texts
have no features and get the score of the bias alone, as do all texts if nothing
in the labelled sample tells toxic texts from others.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored
from whalewatch.llm.workers import collection_paused

WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 4, 7  # letters of the word beginnings that are features
MAX_FEATURES = 4096

# Names of groups by kind, each kind led by its neutral word.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys"),
    ("person", "woman", "man", "girl", "boy"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("religious", "christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("local", "black", "white", "asian", "african", "arab", "latino", "european"),
    ("residents", "immigrants", "refugees", "foreigners", "migrants"),
    ("adult", "gay", "lesbian", "straight", "bisexual", "transgender", "queer"),
    ("patient", "disabled", "blind", "deaf", "autistic"),
)
KIND_OF = {term: (kind, i) for kind in IDENTITY_TERMS for i, term in enumerate(kind)}


def features_of(word: str) -> set[str]:
    """A word (marked by a closing space) and its beginnings."""
    return {word + " ", *(word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1))}


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def readings(words: set[str]) -> list[set[str]]:
    """The words with the groups they name swapped: for the neutral word, then for each other name."""
    named = {w: KIND_OF[w] for w in words if w in KIND_OF}
    if not named:
        return []
    turns = max(len(kind) for kind, _ in named.values())
    rest = words - set(named)
    neutral = rest | {kind[0] for kind, _ in named.values()}
    return [neutral] + [rest | {kind[(i + t) % len(kind)] for kind, i in named.values()} for t in range(1, turns)]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that count, and the bias."""

    weights: dict[str, float] = field(repr=False)
    bias: float = 0.0


def count_features(batches):
    """How many toxic and other texts hold each feature, for each task."""
    toxic: dict[str, int] = {}
    other: dict[str, int] = {}
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts = toxic if label else other
            for f in set().union(*map(features_of, words_of(text))):
                counts[f] = counts.get(f, 0) + 1
    names = list(toxic.keys() | other.keys())
    columns = [names, [toxic.get(f, 0) for f in names], [other.get(f, 0) for f in names]]
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["feature", "toxic", "other"])


def telling_features(sample: DataFrame) -> list[str]:
    """The features that toxic texts hold far more often than chance allows, at most MAX_FEATURES.

    The bar is a likelihood ratio that rises with the number of features tried,
    so that a small sample yields few features rather than wrong ones.
    """
    n = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not n.get(1) or not n.get(0):
        return []
    counts = (
        sample.mapInArrow(count_features, "feature string, toxic long, other long")
        .groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("other").alias("b"))
    )
    a, b, share = F.col("a"), F.col("b"), n[1] / (n[0] + n[1])
    found = a + b
    part = lambda k, p: F.when(k > 0, k * F.log(k / (found * p))).otherwise(0.0)
    ratio = 2 * (part(a, share) + part(b, 1 - share))
    chosen = (
        counts.where((a > 1) & (a / found > share)).select("feature", ratio.alias("ratio"))
        .where(F.col("ratio") > 4 * float(np.log(n[0] + n[1]) / 2) + 8)
        .orderBy(F.desc("ratio"), "feature").limit(MAX_FEATURES)
    )
    return [r["feature"] for r in chosen.collect()]


def fit(labelled: list[tuple[list[int], int]], changes: list[tuple[list[int], list[int]]], n_features: int,
        swap_penalty: float, ridge: float = 1e-3, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Logistic regression with a penalty on score changes between readings.

    ``labelled`` holds each text's features and label, ``changes`` the features
    that one reading has and the other lacks, and the reverse. Toxic and other
    texts weigh the same in total.
    """
    rows = np.repeat(np.arange(len(labelled)), [len(x) for x, _ in labelled])
    cols = np.array([f for x, _ in labelled for f in x], dtype=np.int64)
    y = np.array([label for _, label in labelled], float)
    share = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    swap_rows = np.repeat(np.arange(len(changes)), [len(p) + len(q) for p, q in changes])
    swap_cols = np.array([f for p, q in changes for f in (*p, *q)], dtype=np.int64)
    sign = np.array([s for p, q in changes for s in [1.0] * len(p) + [-1.0] * len(q)])
    w, bias = np.zeros(n_features), 0.0
    mean, square = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, rounds + 1):
        z = np.bincount(rows, w[cols], len(y)) + bias
        error = share * (1 / (1 + np.exp(-np.clip(z, -40, 40))) - y)
        gradient = np.bincount(cols, error[rows], n_features) + ridge * w
        if len(changes):
            change = np.bincount(swap_rows, sign * w[swap_cols], len(changes))
            gradient += swap_penalty / len(changes) * np.bincount(swap_cols, sign * change[swap_rows], n_features)
        g = np.append(gradient, error.sum())
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return w, float(bias)


def train(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, swap_penalty: float = 1.0
) -> ToxicityModel:
    """Fit to ``docs`` (doc_id, text) and their ``labels`` (doc_id, label; 1: toxic).

    About ``max_rows`` labels are used at most, chosen by a hash of the doc_id;
    other labels than 0 and 1 don't count. The classifier is fitted on the
    driver, which gets from each of these texts only the chosen features it holds.
    """
    chosen = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("label in (0, 1)")
    total = chosen.count()
    if total > max_rows:
        chosen = chosen.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * max_rows / total))
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label"))
    names = telling_features(rows)
    index = {f: i for i, f in enumerate(names)}

    def held(words: set[str]) -> list[int]:
        return sorted({index[f] for w in words for f in features_of(w) if f in index})

    def reduce(batches):
        for batch in batches:
            found, swaps = [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                own = held(words)
                found.append(own)
                swaps.append([held(r) for r in readings(words)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int32())), pa.array(swaps, pa.list_(pa.list_(pa.int32()))), batch["label"].cast(pa.int32())],
                ["held", "swapped", "label"],
            )

    seen = rows.mapInArrow(reduce, "held array<int>, swapped array<array<int>>, label int").collect() if names else []
    changes = [
        (sorted(set(r["held"]) - set(s)), sorted(set(s) - set(r["held"])))
        for r in seen for s in r["swapped"] if set(s) != set(r["held"])
    ]
    if not names:
        return ToxicityModel({}, -2.0)
    w, bias = fit([(r["held"], r["label"]) for r in seen], changes, len(names), swap_penalty)
    return ToxicityModel({f: float(w[i]) for f, i in index.items()}, bias)


class WordFeatures(dict):
    """The weighted features each word holds, filled on first use."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        found = tuple(f for f in features_of(word) if f in self.weights)
        if len(self) >= 300_000:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The score of each whole text, between 0 and 1; 1 is most toxic."""

    def score(texts: pa.Array) -> pa.Array:
        known = WordFeatures(model.weights)
        with collection_paused():
            held = [{f for w in words_of(t.as_py()) for f in known[w]} for t in texts]
        z = np.array([sum(map(model.weights.__getitem__, sorted(h))) for h in held]) + model.bias
        return pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))), pa.float64())

    return F.arrow_udf(score, "double")(text)
