"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate: the share of the mix it should have, over
the share of the corpus it has. A document is repeated as often as a Poisson
variable with that mean says, drawn by inverting the distribution at a number
hashed from the document's key, so that reruns give the same mix. The copies
are then dealt to partitions and ordered within them by a hash.

Sizes are characters of text. Sources that are not listed, and null, form one
group of their own. Null texts have size 0 and are repeated like others. A
source without any text keeps rate 1. Equal keys repeat equally often.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Higher rates are drawn in equal parts of at most this rate, whose sum is Poisson too.
LARGEST_DRAWN = 16.0


def repetition_rates(
    docs: DataFrame, weights: dict[str, float], rest: float, source: str = "source", text: str = "text"
) -> dict[str | None, float]:
    """Mean repetitions of each listed source, and under None of all others.

    ``weights`` and ``rest`` are the wanted shares of the mix, in any unit. The
    mix is as large as the corpus. One row for each listed source is collected.
    """
    if min([*weights.values(), rest], default=0) < 0:
        raise ValueError("weights must not be negative")
    group = F.when(docs[source].isin(list(weights)), docs[source])
    rows = docs.groupBy(group.alias("g")).agg(F.sum(F.length(docs[text])).alias("size")).collect()
    sizes = {r["g"]: float(r["size"] or 0) for r in rows}
    present = {g: (rest if g is None else weights[g]) for g, size in sizes.items() if size}
    total, wanted = sum(sizes.values()), sum(present.values())
    return {
        g: present[g] / wanted * total / sizes[g] if g in present and wanted else 1.0
        for g in [*weights, None]
    }


def poisson_thresholds(rate: float) -> list[float]:
    """P(count <= k) for k from 0 to where it can't be told from 1."""
    term = below = math.exp(-rate)
    thresholds = [below]
    while below < 1 - 2**-53 and len(thresholds) < 200:
        term *= rate / len(thresholds)
        below += term
        thresholds.append(below)
    return thresholds


def uniform(key: Column, *seed: int | Column) -> Column:
    """A number in [0, 1) from a hash of the key; null has a number too."""
    bits = F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, seed)), 11)
    return bits.cast("double") / F.lit(float(2**53))


def repetitions(rate: float, key: Column, seed: int) -> Column:
    """The Poisson count with this mean whose probability range holds the key's number."""
    parts = max(1, math.ceil(rate / LARGEST_DRAWN))
    steps = F.array(*map(F.lit, poisson_thresholds(rate / parts)))
    drawn = lambda u: F.size(F.filter(steps, lambda t: t <= u))
    if parts == 1:
        return drawn(uniform(key, seed))
    return F.aggregate(F.sequence(F.lit(1), F.lit(parts)), F.lit(0), lambda n, part: n + drawn(uniform(key, seed, part)))


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float],
    rest: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """The rows of ``docs``, repeated to the target weights and shuffled, with all their columns."""
    rates = repetition_rates(docs, weights, rest, source, text)
    counts = repetitions(rates[None], docs[key], seed)
    for name, rate in rates.items():
        if name is not None:
            counts = F.when(docs[source] == name, repetitions(rate, docs[key], seed)).otherwise(counts)
    columns = [f"c{i}" for i in range(len(docs.columns))]  # safe from clashing names
    copies = docs.select(*(docs[c].alias(n) for c, n in zip(docs.columns, columns)), counts.alias("n"))
    copies = copies.where("n > 0").select(*columns, F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    place = F.xxhash64(f"c{docs.columns.index(key)}", "copy", F.lit(seed + 1))
    shuffled = copies.withColumn("place", place).repartition("place").sortWithinPartitions("place")
    return shuffled.select(*(F.col(n).alias(c) for n, c in zip(columns, docs.columns)))
