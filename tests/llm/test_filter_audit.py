"""The report on filter orders against counting document by document."""

import re
from collections import defaultdict
from itertools import permutations

import pytest

from whalewatch.llm import filter_audit

DOCS = "doc_id long, text string, source string, n long, part string"
PROSE = " ".join(f"w{i}" for i in range(60))


def failed(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        name for name, fails in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": text in smaller,
        }.items() if fails
    }


def counted_one_by_one(docs, labels):
    """(part, order, step) -> kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley."""
    smaller, report, removed_by = set(), {}, defaultdict(int)
    fates = []
    for doc_id, text, source in sorted(docs, key=lambda d: d[0]):
        fates.append((source or "", failed(text or "", smaller), labels.get(doc_id, (None, None))))
        smaller.add(text or "")
    for part in {f[0] for f in fates}:
        for order in permutations("ABCDE"):
            left = [f for f in fates if f[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                hit = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                redundant = sum(name in f[1] for f in gone)
                unique = sum(f[0] == part and f[1] == {name} for f in fates)
                lost = [sum(f[2][i] == 1 for f in hit) for i in (0, 1)]
                report[part, "".join(order), step] = [len(left), len(hit), redundant, unique, *lost]
                removed_by[part, name] += len(hit)
                gone += hit
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in report.items()}


def test_report_equals_counting(spark):
    texts = [None, "", PROSE, PROSE, PROSE + " #", "SHOUT " * 70, "a b # C", "a b # C", PROSE.upper(), "x" * 9000, " \n\t", PROSE + " é$"]
    rows = [(3 * i, t, [None, "web", ""][i % 3], 0, "clash") for i, t in enumerate(texts)]
    labels = {0: (1, 0), 3: (None, 1), 6: (1, 1), 9: (1, None), 15: (0, 1)}
    frame = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    report = filter_audit.order_report(filter_audit.failure_counts(spark.createDataFrame(rows, DOCS), frame)).collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in report}
    assert len(report) == len(found)
    assert found == counted_one_by_one([r[:3] for r in rows], labels)


def test_repeated_rows_are_copies(spark):
    docs = spark.createDataFrame([(1, PROSE, "a", 0, "")] * 3, DOCS)
    counts = filter_audit.failure_counts(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert {r["failing"]: r["n"] for r in counts.where("n > 0").collect()} == {0: 1, 16: 2}


def test_empty_table_and_too_many_filters(spark):
    empty = spark.createDataFrame([], DOCS)
    counts = filter_audit.failure_counts(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert filter_audit.order_report(counts).count() == 0
    with pytest.raises(ValueError):
        filter_audit.order_report(counts, "ABCDEFG")
