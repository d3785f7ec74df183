"""Aggregation primitives.

Each primitive takes a child column and yields one value per parent. The
input kind says which columns it applies to; ``empty`` is its value for a
parent without children (None means null, later filled by the model step).
Standard deviation is the population one, so a single row gives 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Aggregation:
    name: str
    input_kind: str  # numeric, boolean, categorical or index
    fn: Callable[[Column], Column]
    empty: float | None
    output_kind: str = "numeric"


def _percent_true(c: Column) -> Column:
    return F.avg(F.coalesce(c.cast("boolean"), F.lit(False)).cast("int"))


def _num_unique(c: Column) -> Column:
    return F.count_distinct(c)


AGGREGATIONS = {
    "SUM": Aggregation("SUM", "numeric", F.sum, 0.0),
    "STD": Aggregation("STD", "numeric", F.stddev_pop, None),
    "MAX": Aggregation("MAX", "numeric", F.max, None),
    "MIN": Aggregation("MIN", "numeric", F.min, None),
    "MEAN": Aggregation("MEAN", "numeric", F.avg, None),
    "COUNT": Aggregation("COUNT", "index", lambda c: F.count(F.lit(1)), 0),
    "PERCENT_TRUE": Aggregation("PERCENT_TRUE", "boolean", _percent_true, None),
    "NUM_UNIQUE": Aggregation("NUM_UNIQUE", "categorical", _num_unique, 0),
}


def aggregate(name: str, c: Column) -> Column:
    return AGGREGATIONS[name].fn(c)
