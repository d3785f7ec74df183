"""Integrity checks of an entity set: null keys, repeated keys and orphan
references, one row per check.

Each table is scanned once for its key checks, with one grouped count per
key; orphans are found with an anti join, which never multiplies rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "entity string, column string, check string, bad_rows bigint, total_rows bigint"


@dataclass(frozen=True)
class Reference:
    table: str
    column: str
    parent: str
    parent_key: str


def key_checks(name: str, df: DataFrame, key: str) -> DataFrame:
    """Null keys and rows whose key occurs more than once (every copy counted)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    s = per_key.agg(
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dups"),
        F.sum("n").alias("total"),
    )
    return s.select(F.inline(F.array(
        F.struct(F.lit(name).alias("entity"), F.lit(key).alias("column"), F.lit("null_key").alias("check"),
                 F.coalesce("nulls", F.lit(0)).cast("bigint").alias("bad_rows"),
                 F.coalesce("total", F.lit(0)).cast("bigint").alias("total_rows")),
        F.struct(F.lit(name).alias("entity"), F.lit(key).alias("column"), F.lit("duplicate_key").alias("check"),
                 F.coalesce("dups", F.lit(0)).cast("bigint").alias("bad_rows"),
                 F.coalesce("total", F.lit(0)).cast("bigint").alias("total_rows")),
    )))


def orphan_check(name: str, df: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows with a non-null reference that matches no parent key.

    The child is first reduced to its distinct references with their row
    counts, so the anti join moves one row per reference, not per event.
    """
    refs = df.groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("n"))
    keys = (parent.select(F.col(parent_key).alias("_ref")).where(F.col("_ref").isNotNull())
            .distinct().withColumn("_found", F.lit(True)))
    matched = refs.join(keys, "_ref", "left")
    orphan = F.col("_ref").isNotNull() & F.col("_found").isNull()
    return matched.agg(
        F.lit(name).alias("entity"), F.lit(column).alias("column"), F.lit("orphan").alias("check"),
        F.coalesce(F.sum(F.when(orphan, F.col("n")).otherwise(0)), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
    )


def entity_set_integrity(tables: dict[str, DataFrame], keys: dict[str, str], refs: list[Reference]) -> DataFrame:
    parts = [key_checks(n, tables[n], k) for n, k in keys.items()]
    parts += [orphan_check(r.table, tables[r.table], r.column, tables[r.parent], r.parent_key) for r in refs]
    return reduce(DataFrame.unionByName, parts)
