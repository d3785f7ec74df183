"""Fingerprints of edited texts, on small made-up rows."""

import hashlib
import random

from whalewatch.llm import order_minhash

DOCS = "doc_id long, text string, next long, parts string"


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeinrst") for _ in range(5)) for _ in range(n))


def parts_of(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r["id"]: r["parts"] for r in order_minhash.fingerprints(rows, "id").collect()}


def agree(a, b):
    return sum(x == y for x, y in zip(a, b)) / order_minhash.PARTS


def test_likeness_falls_with_edits_and_with_moved_halves(spark):
    words = prose(1, 600).split()
    edited = lambda step: " ".join("changed" if i % step == 0 else w for i, w in enumerate(words))
    moved = " ".join(words[300:] + words[:300])
    parts = parts_of(spark, [" ".join(words), edited(100), edited(10), prose(2, 600), moved, " ".join(words)])
    likeness = [agree(parts[0], parts[i]) for i in range(6)]
    assert likeness[5] == 1 > likeness[1] > likeness[2] > likeness[3] == 0
    # a moved half leaves nearly all pairs of words, but about half of the pairs of them stand in another order
    assert 0.3 < likeness[4] < 0.7


def test_repeats_count(spark):
    parts = parts_of(spark, ["a b c d " * 3, "a b c d " * 30])
    assert agree(parts[0], parts[1]) < 0.3


def test_edited_texts(spark):
    texts = {10: prose(3, 200), 8: None, 7: "", 6: "é😀x", 5: "a", 4: prose(3, 200), 1: "long " * 20000}
    rows = [(k, t, 0, "") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], (None, "x", 0, "")], DOCS)
    found = {r["doc_id"]: r for r in order_minhash.edited_fingerprints(docs).collect()}
    assert found.keys() == texts.keys()
    order = sorted(texts, reverse=True)
    for k, following in zip(order, order[1:] + order[:1]):
        text, after = texts[k] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        r = found[k]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["near_next"] == 1 if text == after else 0 <= r["near_next"] <= 1
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (r["near_edited"] == 1)
    assert found[10]["fingerprint"] == found[4]["fingerprint"]
    assert found[8]["fingerprint"] == found[7]["fingerprint"]


def test_empty_table(spark):
    assert order_minhash.edited_fingerprints(spark.createDataFrame([], DOCS)).count() == 0
