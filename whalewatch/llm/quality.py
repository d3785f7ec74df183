"""Text quality without labelled texts.

Simple labellers each look at one trait of a text and vote good, bad, or not at
all. Expectation-maximisation estimates how accurate each labeller is from how
they agree over the whole corpus, and gives every combination of votes a
probability of being good. These probabilities are then the labels from which a
linear scorer over hashed word shapes learns, so that it also judges texts on
which the labellers say little.

Null and empty texts count as bad: their score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.workers import collection_paused

GOOD, BAD, NONE = 1, 0, 2
N_BUCKETS = 512


def traits(words: list[str]) -> tuple[float, ...]:
    """What the labellers look at, as shares of a text's words (at least one)."""
    n = len(words)
    letters = sum(map(str.isalpha, words))
    return (
        n,
        len(set(words)) / n,
        sum(map(str.__eq__, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        letters / n,
        sum(map(len, words)) / n,
        sum(not w[-1].isalnum() for w in words) / n,
    )


# For each trait: votes bad below the first or above the last bound, and good
# between the two in the middle.
BOUNDS = (
    (4, 25, 1e9, 1e9),  # words
    (0.08, 0.35, 1.01, 1.01),  # share of different words
    (-1, -1, 0.05, 0.2),  # words that repeat the one before
    (-1, -1, 0.1, 0.4),  # words in capitals
    (0.5, 0.75, 1.01, 1.01),  # words of letters only
    (2, 3, 9, 14),  # letters in a word
    (0.005, 0.02, 0.35, 0.5),  # words that end in a mark
)


def votes(words: list[str]) -> int:
    """The labellers' votes, as the digits of one number in base 3."""
    number = 0
    for value, (low, good_from, good_to, high) in zip(traits(words), BOUNDS):
        vote = BAD if value < low or value > high else GOOD if good_from <= value <= good_to else NONE
        number = number * 3 + vote
    return number


def votes_of(text: str | None) -> int | None:
    words = (text or "").split()
    return votes(words) if words else None


def vote_posteriors(counts: dict[int, int], rounds: int = 100) -> dict[int, float]:
    """The probability of being good for each combination of votes, by expectation-maximisation.

    Labellers are taken as independent given the quality. The first guess is the
    majority of votes, so that good keeps its meaning.
    """
    patterns = sorted(counts)
    digits = np.array([[p // 3**i % 3 for i in reversed(range(len(BOUNDS)))] for p in patterns])
    n = np.array([counts[p] for p in patterns], float)
    bad, good = (digits == BAD).sum(1), (digits == GOOD).sum(1)
    posterior = (good + 1) / (good + 3 * bad + 2)  # a single bad trait outweighs three good ones
    for _ in range(rounds):
        share = (n * posterior).sum() / n.sum()
        chance = []
        for weight in (n * (1 - posterior), n * posterior):
            cast = np.array([[(weight * (column == v)).sum() for v in range(3)] for column in digits.T]) + 0.1
            chance.append(cast / cast.sum(1, keepdims=True))
        like = [np.log(c[np.arange(len(BOUNDS)), digits]).sum(1) for c in chance]
        odds = like[1] - like[0] + np.log((share + 1e-9) / (1 - share + 1e-9))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, map(float, posterior)))


def shape(word: str) -> str:
    """A word's look: kinds of characters in order, runs cut to one, with its rough length."""
    kinds = ["A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:24]]
    return "".join(k for k, before in zip(kinds, [""] + kinds) if k != before) + str(min(len(word), 24) // 4)


def bucket(feature: str) -> int:
    """A feature's place in the hashed weights, the same in every process."""
    number = 0
    for b in feature.encode():
        number = (number * 257 + b) % 1_000_003
    return number % N_BUCKETS


class Shapes(dict):
    """The bucket of each word's shape, filled on first use."""

    def __missing__(self, word: str) -> int:
        found = bucket(shape(word))
        if len(self) >= 300_000:
            self.clear()
        if len(word) <= 64:
            self[word] = found
        return found


def hashed(words: list[str], shapes: Shapes) -> np.ndarray:
    """Shares of word shapes and levels of the text's traits, hashed to N_BUCKETS numbers."""
    x = np.bincount([shapes[w] for w in words], minlength=N_BUCKETS) / len(words)
    for i, value in enumerate(traits(words)):
        level = int(np.log2(value + 1) * 2) if i in (0, 5) else int(value * 12)
        x[bucket(f"trait {i} {level}")] += 1.0
    return x


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray = field(repr=False)
    bias: float


def train(docs: DataFrame, text: str = "text", max_rows: int = 8_000, rounds: int = 400) -> QualityModel:
    """Learn from unlabelled ``docs``.

    Votes are counted over all texts. The scorer is fitted on the driver to at
    most about ``max_rows`` texts, chosen by a hash of the text.
    """
    texts = docs.select(docs[text].alias("text"))

    def cast(column: pa.Array) -> pa.Array:
        return pa.array([votes_of(t.as_py()) for t in column], pa.int32())

    counted = texts.groupBy(F.arrow_udf(cast, "int")("text").alias("votes")).count().where("votes is not null")
    counts = {r["votes"]: r["count"] for r in counted.collect()}
    total = sum(counts.values())
    if not total:
        return QualityModel(np.zeros(N_BUCKETS), 0.0)
    posteriors = vote_posteriors(counts)

    def examples(batches):
        shapes = Shapes()
        for batch in batches:
            split = [t.split() for t in batch["text"].to_pylist() if t and not t.isspace()]
            rows = [hashed(words, shapes).astype(np.float32).tobytes() for words in split]
            labels = [posteriors.get(votes(words), 0.5) for words in split]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(labels, pa.float64())], ["x", "y"])

    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1e6 * min(1, max_rows / total))
    seen = texts.where(part).mapInArrow(examples, "x binary, y double").collect()
    if not seen:
        return QualityModel(np.zeros(N_BUCKETS), 0.0)
    x = np.frombuffer(b"".join(r["x"] for r in seen), np.float32).reshape(len(seen), N_BUCKETS)
    y = np.array([r["y"] for r in seen])
    w, bias = np.zeros(N_BUCKETS), 0.0
    mean, square = np.zeros(N_BUCKETS + 1), np.zeros(N_BUCKETS + 1)
    for step in range(1, rounds + 1):
        error = 1 / (1 + np.exp(-np.clip(x @ w + bias, -40, 40))) - y
        g = np.append(error @ x / len(y) + 1e-4 * w, error.mean())
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return QualityModel(w, float(bias))


def quality(text: Column | str, model: QualityModel) -> Column:
    """The score of each whole text, between 0 and 1; 1 is best."""

    def score(texts: pa.Array) -> pa.Array:
        shapes = Shapes()
        with collection_paused():
            split = [(t.as_py() or "").split() for t in texts]
            z = [hashed(words, shapes) @ model.weights + model.bias if words else -np.inf for words in split]
        return pa.array(1 / (1 + np.exp(-np.clip(z, -700, 700))) * (np.array(z) > -np.inf), pa.float64())

    return F.arrow_udf(score, "double")(text)
