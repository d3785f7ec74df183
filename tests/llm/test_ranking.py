"""Ranked documents against scoring every pair."""

import math
import random
import re
from collections import Counter

import pytest

from whalewatch.llm import ranking

DOCS = "doc_id long, text string, score double, rank int"


def terms(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def all_scores(items, docs, k):
    held = {d: c for d, t in docs if (c := terms(t))}
    n_docs, n_terms = len(held), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    best = {}
    for item, text in items:
        scores = []
        for d, c in held.items():
            m = 100 - 25 + (25 * c.total() * n_docs) // n_terms
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(text).items() if t in c
            )
            if score > 0:
                scores.append((-score, d))
        best |= {(item, r): (d, -s) for r, (s, d) in enumerate(sorted(scores)[:k], 1)}
    return best


@pytest.mark.parametrize("limits", [{}, {"MAX_SENT_BYTES": 0, "BLOCK_DOCS": 7, "BUNDLE_ITEMS": 2}])
def test_ranking_equals_scoring_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranking, name, value)
    draw = random.Random(5)
    text = lambda n: " ".join(f"W{min(int(draw.expovariate(0.1)), 60)}" for _ in range(n))
    docs = [(i, text(draw.randint(1, 40))) for i in range(80)]
    docs += [(100, docs[3][1]), (101, docs[3][1]), (102, None), (103, ""), (104, "Été É été-x_y"), (105, "w1 " * 5000), (106, "--")]
    items = [(i, text(12)) for i in range(6)] + [(7, None), (8, "unheard"), (9, "É w1 w1 w2, W1")]
    found = ranking.best_documents(
        spark.createDataFrame(items, "item_id long, text string"),
        spark.createDataFrame([(*d, 0.5, 1) for d in docs], DOCS), k=5,
    )
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found.collect()} == all_scores(items, docs, 5)


def test_repeated_rows_count_once(spark):
    docs = spark.createDataFrame([(1, "a b", 0.0, 0)] * 3 + [(2, "c d e", 0.0, 0), (None, "a b", 0.0, 0)], DOCS)
    items = spark.createDataFrame([(5, "a"), (None, "a")], "item_id long, text string")
    rows = ranking.best_documents(items, docs).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows} == all_scores([(5, "a")], [(1, "a b"), (2, "c d e")], 20)


def test_empty_tables(spark):
    items, docs = spark.createDataFrame([(1, "a")], "item_id long, text string"), spark.createDataFrame([(1, "a", 0.0, 0)], DOCS)
    assert ranking.best_documents(items.limit(0), docs).count() == ranking.best_documents(items, docs.limit(0)).count() == 0
