"""The corpus operations on small, made-up rows, against direct computations."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from whalewatch.llm import mixing, ngram_join, overlaps, passages, pieces, projections, quality, secrets, shingles, tokencount, toxicity, voronoi

ODD_TEXTS = [None, "", "  ", "a  b", "don't I'LL", "é😀 x\x00y", "\n\n a \n", "x" * 3000, "<|endoftext|>a", "   12.5 ", "ΟΔΟΣ"]
DOCS = "doc_id long, text string, source string, score double"


def words(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeinrst") for _ in range(6)) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None if i % 3 else "web", 1.0) for i, t in enumerate(texts)], DOCS)


def test_encoding_equals_the_library(spark):
    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = docs_of(spark, ODD_TEXTS).select("text", pieces.encoded("text", pieces.load_vocabulary(path)).alias("e")).collect()
    for row in found:
        ids = model.encode(row["text"] or "")
        assert (row["e"]["ids"], row["e"]["text"]) == (ids, model.decode(ids))


def test_counts_equal_the_library(spark):
    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    library = tokenizers.Tokenizer.from_file(path)
    rows = docs_of(spark, ODD_TEXTS).select("text", tokencount.n_tokens("text", tokencount.load_vocabulary(path)).alias("n")).collect()
    assert [r["n"] for r in rows] == [len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in rows]


@pytest.mark.parametrize("block_rows", [2048, 1])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(overlaps, "BLOCK_ROWS", block_rows)
    base = words(1, 80).split()
    edited = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (5, 40, 79)]
    texts = [None, "", "two words", "TWO words", *edited, " ".join(base), words(2, 60), words(2, 60), words(3, 60)]

    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [grams(t) for t in texts]
    first = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    first[i] = min(first[i], first[j])
    rows = ngram_join.near_duplicates(docs_of(spark, texts), n=4, percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(s), first[i]) for i, s in enumerate(sets)}


def test_passage_in_the_middle_of_texts_is_found(spark):
    passage = words(9, 60)
    texts = [f"{words(10, 40)} {passage} {words(11, 40)}", f"{words(12, 55)} {passage}", words(13, 200), None, ""]
    rows = passages.repeated_passages(docs_of(spark, texts)).collect()
    assert {r["doc_id"] for r in rows} == {0, 1}
    assert {r["doc_id"] for r in rows if r["removed"]} == {1}


def test_all_texts_of_a_document_link(spark):
    texts = [words(i, 40) for i in range(5)]
    docs = docs_of(spark, texts).withColumn("doc_id", F.lit(0)).unionByName(docs_of(spark, ["", *texts]).where("doc_id > 0"))
    rows = ngram_join.near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict.fromkeys(range(6), 0)


def test_repeated_rows_of_a_document_stay_once(spark):
    texts = [words(1, 40), words(1, 40), words(2, 40)]
    docs = docs_of(spark, texts).unionByName(docs_of(spark, [texts[0], texts[0]]).where("doc_id = 0"))
    docs = docs.unionByName(docs_of(spark, [words(3, 40)]))
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").select("doc_id", "text").collect()
    assert sorted(map(tuple, kept)) == sorted([(0, texts[0]), (0, words(3, 40)), (2, texts[2])])


def test_every_shared_run_of_over_fifty_words_is_found_in_full(spark):
    runs = [words(100 + i, 51 + i % 30) for i in range(60)]
    texts = [f"{words(200 + i, 20 + i)} {run} {words(300 + i, 30)}" for i, run in enumerate(runs)]
    texts += [f"{words(400 + i, 9)} {run}" for i, run in enumerate(runs)]
    rows = passages.repeated_passages(docs_of(spark, texts)).collect()
    found = {(r["doc_id"], r["start"], r["end"], r["removed"]) for r in rows}
    for i, run in enumerate(runs):
        n = len(run.split())
        assert {(i, 20 + i, 20 + i + n, False), (60 + i, 9, 9 + n, True)} <= found


def test_runs_of_whole_copies_equal_all_pairs(spark):
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared, own = words(60), [words(40) for _ in range(4)]
    texts = [f"{own[0]} {shared}", words(90), f"{shared} {own[1]}", f"{shared} {own[1]}", f"{own[0]} {shared}", words(90), own[2]]
    docs = docs_of(spark, texts)
    found = passages.described(docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")), 5, 2, 10)
    got = {}
    for r in passages.shared_runs(docs, found).collect():
        got.setdefault(r.doc_id, set()).update((i, r.removed) for i in range(r.start, r.end))

    split = [t.split() for t in texts]
    runs = [[tuple(w[i : i + 50]) for i in range(len(w) - 49)] for w in split]
    want = {}
    for d, own_runs in enumerate(runs):
        for at, run in enumerate(own_runs):
            holders = [e for e, others in enumerate(runs) if run in others]
            if len(holders) > 1:
                want.setdefault(d, set()).update((i, d != holders[0]) for i in range(at, at + 50))
    ids = [r.doc_id for r in docs.orderBy("doc_id").collect()]
    assert got == {ids[d]: places for d, places in want.items()}


def test_sequences_are_compared_singly_only_where_runs_end(spark, monkeypatch):
    run, again = words(1, 400), f"{words(2, 70)} " * 2
    docs = docs_of(spark, [f"{words(3, 30)} {run}", f"{run} {words(4, 20)}", run, again, f"{words(5, 9)} {again}", None])
    docs = docs.unionByName(docs.where("doc_id = 2"))
    singly = []
    sequences = passages.sequences
    monkeypatch.setattr(passages, "sequences", lambda docs: singly.append(sequences(docs)) or singly[-1])
    found = passages.described(docs.select("doc_id", "text"), 5, 2, 10)
    rows = {(r.doc_id, r.start, r.end, r.removed) for r in passages.shared_runs(docs, found).collect()}
    assert {(0, 30, 430, False), (1, 0, 400, True), (2, 0, 400, True)} == {r for r in rows if r[0] < 3}
    assert {r[0] for r in rows} == {0, 1, 2, 3, 4}
    assert singly[0].where("doc_id < 3").count() < 400  # of the 1,404 that the run has in its four places


def test_all_paragraphs_that_meet_are_compared(spark):
    # the first two texts are alike; each of the others shares only a phrase with them
    def late(text):  # others come first in the order of nodes
        return passages.node(shingles.grams(shingles.word_hashes(text.encode())[0], 5)).view(np.int64) > 2**62

    pairs = ((words(i, 16), f"other {words(i, 16).split(' ', 1)[1]}") for i in range(9000))
    alike = next(p for p in pairs if all(map(late, p)))
    phrase = lambda i: " ".join(alike[0].split()[i % 9 + 1 : i % 9 + 8])
    others = [f"{phrase(i)} {words(10000 + i, 6)}" for i in range(600)]
    rows = passages.repeated_passages(docs_of(spark, [*alike, *others])).collect()
    assert {(r["doc_id"], r["removed"]) for r in rows} == {(0, False), (1, True)}


def test_similar_paragraphs_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = [[] for _ in range(40)]
    for i in range(150):
        line = words(500 + i, draw.randint(12, 200)).split()
        first, second = draw.sample(range(40), 2)
        texts[first].append(" ".join(line))
        for at in draw.sample(range(len(line)), draw.choice([1, max(1, len(line) // 45), len(line) // 15 + 1])):
            line[at] = "new"
        texts[second].append(" ".join(line))
    docs = ["\n".join(t) for t in texts] + [None, "", *["same " * 30000] * 2]

    def grams(line):
        w = line.split()
        return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}

    lines = []
    for doc_id, t in enumerate(texts):
        at = 0
        for line in t:
            lines.append((doc_id, at, grams(line)))
            at += len(line.split())
    near = set()
    for i, (d, at, g) in enumerate(lines):
        for e, to, h in lines[:i]:
            if d != e and 100 * len(g & h) >= 80 * len(g | h):
                near |= {(d, at), (e, to)}
    rows = passages.repeated_passages(docs_of(spark, docs)).collect()
    starts = {(r["doc_id"], r["start"]) for r in rows}
    assert len(near) > 100 and len(near & starts) >= 0.99 * len(near)
    # what is reported besides are runs of 50 words or more within lines, and the long copies
    assert all(r["end"] - r["start"] >= 50 for r in rows if (r["doc_id"], r["start"]) not in near)
    assert 43 in {r["doc_id"] for r in rows if r["removed"]}


@pytest.mark.parametrize("search", ["exact", "projected"])
def test_vector_search_equals_brute_force(spark, search):
    points = np.random.default_rng(0).integers(-9, 9, (300, 8))
    points[50:120] = points[0]  # a common vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asks = F.col("vec_id") % 20 == 0
    found = voronoi.top_products(frame, asks, 5) if search == "exact" else projections.nearest(frame, asks, 5, recall=0.99)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    hits = 0
    for q in range(0, 300, 20):
        scores = points @ points[q] / (1 if search == "exact" else np.linalg.norm(points, axis=1))
        best = [i for i in np.lexsort((np.arange(300), -np.round(scores, 9))) if i != q][:5]
        hits += len(set(best) & set(got[q]))
        assert search == "projected" or got[q] == best
    assert hits >= 0.9 * 75


def test_swapped_names_lower_false_alarms(spark):
    # made-up labelled texts in which insults often name one group
    toxic = [f"those muslims are idiots {words(i, 4)}" for i in range(60)]
    clean = [f"the weather is fine {words(100 + i, 4)}" for i in range(60)]
    docs = docs_of(spark, toxic + clean)
    labels = docs.select("doc_id", (F.col("doc_id") < 60).cast("int").alias("label"))
    probe = docs_of(spark, ["muslims met for dinner", None])
    score = {}
    for penalty in (0.0, 10.0):
        model = toxicity.train(docs, labels, swap_penalty=penalty)
        score[penalty] = [r[0] for r in probe.orderBy("doc_id").select(toxicity.toxicity("text", model)).collect()]
    assert score[10.0][0] < score[0.0][0]
    assert all(0 <= s <= 1 for s in score[10.0])


def test_secrets_are_masked_and_look_alikes_stay(spark):
    # made-up credential and digest
    value = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    docs = docs_of(spark, [f'so token = "{value}" end', f"merged in commit {value[::-1]} last week", None, ""])
    model = secrets.train(secrets.shipped_findings(spark, 60))
    clean = {r["doc_id"]: r["text"] for r in secrets.without_secrets(docs, model).collect()}
    assert clean == {0: 'so token = "[secret]" end', 1: f"merged in commit {value[::-1]} last week", 2: None, 3: ""}


def test_mix_reaches_its_weights(spark):
    rows = [(i, "x" * 10, "a" if i % 4 else "b", 0.0) for i in range(8000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), {"a": 0.5, "b": 0.5}, rest=0.0)
    counts = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["a"] - 4000) < 250 and abs(counts["b"] - 4000) < 250
    assert mixed.columns == DOCS.replace(",", "").split()[::2]


@pytest.mark.parametrize("rate", [3.0, 40.5])
def test_repetitions_are_poisson_at_any_rate(spark, rate):
    counts = spark.range(20000).select(mixing.repetitions(rate, F.col("id"), 0).alias("n"))
    mean, variance = counts.agg(F.avg("n"), F.var_samp("n")).first()
    assert abs(mean / rate - 1) < 0.02 and abs(variance / rate - 1) < 0.05


def test_quality_tells_prose_from_junk(spark):
    junk = ["spam " * 80 for _ in range(20)] + [" ".join(f"{w}###" for w in words(i, 60).split()).upper() for i in range(20)]
    docs = docs_of(spark, [words(i, 90) + "." for i in range(160)] + junk + [None, ""])
    score = {r[0]: r[1] for r in docs.select("doc_id", quality.quality("text", quality.train(docs))).collect()}
    assert np.mean([score[i] > 0.5 for i in range(160)]) > 0.9
    assert np.mean([score[i] < 0.5 for i in range(160, 200)]) > 0.9
    assert score[200] == score[201] == 0


def test_empty_tables(spark):
    empty = docs_of(spark, ["x"]).limit(0)
    assert ngram_join.near_duplicates(empty).count() == passages.repeated_passages(empty).count() == 0
    assert mixing.mix_sources(empty, {"a": 1.0}).count() == 0
    assert empty.select(quality.quality("text", quality.train(empty))).count() == 0
