"""What each of several text filters removes, in every order that they can run in.

Documents that fail the same filters share a fate in every order, so they are
counted once, by the set of filters they fail. For a set and an order, the step
that removes the documents is the least position that a failed filter has in the
order: the min-plus product of the matrix of failed filters with the matrix of
positions. All figures follow from that step and the counts.

Null texts are empty ones. Words are what stands between spaces, tabs and line
breaks. Null parts count as the empty string. A repeated row is a copy of its
text like any other. Labels other than 1, missing ones too, count as 0. An
empty table gives an empty report.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
COUNTS = ("n", "good", "toxic")
MAX_FILTERS = 6  # a report holds a row for each step of each order


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters on a document's own text: whether it fails each."""
    n_words = F.size(words)
    return {
        "A": n_words < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 5 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


COPIES = "E"  # fails a text that a document with a smaller key has too
FILTERS = "ABCDE"


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """How many documents of each part fail exactly which filters.

    Returns part, failing (bit i stands for filter i of FILTERS), and COUNTS:
    documents, those labelled of good quality and those labelled toxic.
    """
    body = F.coalesce(docs[text], F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, r"[ \t-\r]+")).otherwise(F.array().cast("array<string>"))
    rows = docs.select(docs[key].alias("id"), F.coalesce(docs[part].cast("string"), F.lit("")).alias("part"), body.alias("body"), words.alias("words"))
    failures = text_failures(F.col("body"), F.col("words"))
    bits = sum((F.when(fails, 1 << FILTERS.index(name)).otherwise(0) for name, fails in failures.items()), F.lit(0))
    rows = rows.select("id", "part", bits.alias("failing"), F.sha2("body", 256).alias("digest"))

    flag = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("long"))
    known = labels.groupBy(F.col("doc_id").alias("id")).agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    rows = rows.join(known, "id", "left").fillna(0, ["good", "toxic"])

    # copies of a text fail the same filters, so one aggregation finds both their number and the first of them
    kind = ["part", "failing", "good", "toxic"]
    texts = stored(rows.groupBy("digest", *kind).agg(F.count("*").alias("n"), F.min("id").alias("id")))
    first = texts.groupBy("digest").agg(F.min_by(F.struct(*kind), "id").alias("first")).select("first.*")
    is_copy = F.col("failing").bitwiseOR(F.lit(1 << FILTERS.index(COPIES)))
    counted = (
        texts.select(*kind, "n").withColumn("failing", is_copy)
        .unionByName(first.withColumn("n", F.lit(-1)).withColumn("failing", is_copy))
        .unionByName(first.withColumn("n", F.lit(1)))
    )
    return counted.groupBy("part", "failing").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")
    )


def order_report(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """A row for each part, order of the filters and step.

    ``counts`` is what :func:`failure_counts` returns. Columns: part,
    filter_order, step, kept (after the step), removed (at it), redundant (failing
    its filter, but removed earlier), unique_fails (failing no other filter),
    good_lost, toxic_lost (removed at the step), and shapley: what the step's
    filter removes, summed over all orders.
    """
    if not 2 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"two to {MAX_FILTERS} filters can be compared, not {len(filters)}")
    places = range(len(filters))
    orders = F.array(*(
        F.struct(
            F.lit("".join(filters[i] for i in order)).alias("name"),
            F.array(*(F.lit(1 << i) for i in order)).alias("bits"),
            F.array(*(F.lit(order.index(i) + 1) for i in places)).alias("position"),
        )
        for order in permutations(places)
    ))
    fates = counts.select("part", "failing", *COUNTS, F.explode(orders).alias("order"))
    fails = lambda bit: F.col("failing").bitwiseAND(bit) != 0
    removed_at = F.least(*(F.when(fails(F.lit(1 << i)), F.col("order.position")[i]) for i in places))
    fates = fates.withColumn("removed_at", F.coalesce(removed_at, F.lit(len(filters) + 1)))

    steps = fates.select("*", F.posexplode("order.bits").alias("place", "bit")).withColumn("step", F.col("place") + 1)
    here = F.col("removed_at") == F.col("step")
    total = lambda which, what="n": F.sum(F.when(which, F.col(what)).otherwise(0)).cast("long")
    report = steps.groupBy("part", F.col("order.name").alias("filter_order"), "step", "bit").agg(
        total(F.col("removed_at") > F.col("step")).alias("kept"),
        total(here).alias("removed"),
        total(fails(F.col("bit")) & (F.col("removed_at") < F.col("step"))).alias("redundant"),
        total(F.col("failing") == F.col("bit")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "bit"))).drop("bit")
