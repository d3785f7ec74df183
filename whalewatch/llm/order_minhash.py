"""Fingerprints of texts that tell how close their edit distance is (Order MinHash).

A text's pairs of neighbouring words are numbered by occurrence, so repeats
count. Under each of many hash functions one of them is minimal. Two minimal ones
at a time are put in the order in which they stand in the text and hashed together.
Texts agree in such a part only if both pairs of words are minimal in both texts and
stand in the same order, so moved passages lower the likeness, unlike in MinHash.

Null texts are empty ones, and all texts without words have one fingerprint.
Texts of any length give fingerprints of the same size. Equal texts have equal
ones, whatever their key. Everything is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.storage import stored

PARTS = 64
SPACES = " \t\n\x0b\x0c\r"
PLACE_BITS = 31  # the longest text has fewer words


def word_pairs(text: Column) -> Column:
    """A hash of each word with the next one; the last word has none."""
    words = F.split(F.btrim(text, F.lit(SPACES)), r"[ \t-\r]+")
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))


def fingerprints(texts: DataFrame, *key: str, text: str = "text") -> DataFrame:
    """``key`` and ``parts``, a list of PARTS integers, for each row of ``texts``.

    Rows with equal keys would count as one text, so keys must be unique.
    """
    names = [f"k{i}" for i in range(len(key))]  # safe from clashing names
    pairs = texts.select(
        *(texts[k].alias(n) for k, n in zip(key, names)), F.posexplode(word_pairs(F.coalesce(texts[text], F.lit("")))).alias("place", "pair")
    )
    occurrence = F.row_number().over(Window.partitionBy(*names, "pair").orderBy("place"))
    numbered = pairs.select(*names, "place", F.xxhash64("pair", occurrence).alias("item"))

    # the upper bits of a hash, with the place in the lower ones
    low = (1 << PLACE_BITS) - 1
    packed = lambda i: F.xxhash64("item", F.lit(i)).bitwiseAND(F.lit(~low)).bitwiseOR(F.col("place").cast("long"))
    least = numbered.groupBy(*names).agg(*(F.min(packed(i)).alias(f"m{i}") for i in range(PARTS)))

    def part(a: str, b: str) -> Column:
        ahead = F.col(a).bitwiseAND(F.lit(low)) <= F.col(b).bitwiseAND(F.lit(low))
        first, second = F.shiftright(a, PLACE_BITS), F.shiftright(b, PLACE_BITS)
        return F.when(ahead, F.hash(first, second)).otherwise(F.hash(second, first))

    parts = F.array(*(part(f"m{i}", f"m{(i + 1) % PARTS}") for i in range(PARTS)))
    return least.select(*(F.col(n).alias(k) for n, k in zip(names, key)), parts.alias("parts"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda n, x: n + x) / F.lit(float(PARTS))


def as_text(parts: Column | str) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(parts, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def next_keys(keys: DataFrame, key: str) -> DataFrame:
    """Each different key with the next lower one as ``next``; the lowest is followed by the highest.

    Keys are sorted in ranges. Only the first key of each range, of which there
    are as many as partitions, is looked at in one place.
    """
    dealt = keys.select(key).distinct().repartitionByRange(F.desc(key)).withColumn("range", F.spark_partition_id())
    dealt = stored(dealt)
    heads = {r["range"]: r["head"] for r in dealt.groupBy("range").agg(F.max(key).alias("head")).collect()}
    order = sorted(heads)
    follows = [(r, heads[order[(i + 1) % len(order)]]) for i, r in enumerate(order)]
    after = keys.sparkSession.createDataFrame(follows, "range int, after long")
    inside = F.lead(key).over(Window.partitionBy("range").orderBy(F.desc(key)))
    return dealt.withColumn("inside", inside).join(F.broadcast(after), "range").select(key, F.coalesce("inside", "after").alias("next"))


def edited_fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react when the second half of a text is replaced by the start of the next text.

    The next document is the one with the next lower doc_id; the last is followed by the first.
    Returns doc_id, n_chars, edited_sha256, both fingerprints, and the likeness of
    the text's fingerprint to the edited text's and to the next document's. Rows
    without doc_id are ignored; of rows that share one, the longest text counts.
    """
    docs = docs.select(docs[doc_id].cast("long").alias("doc_id"), F.coalesce(docs[text], F.lit("")).alias("text"))
    docs = docs.where("doc_id is not null")
    sizes = docs.groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    chain = stored(next_keys(docs, "doc_id").join(sizes, "doc_id"))
    docs = docs.groupBy("doc_id").agg(F.max(F.struct(F.length("text"), "text"))["text"].alias("text"))

    half = F.floor(F.col("n_chars") / 2).cast("int")
    lent = docs.withColumnRenamed("doc_id", "next").join(chain, "next")
    lent = lent.select("doc_id", "next", "n_chars", F.substring("text", F.lit(1), half).alias("start"))
    both = docs.join(lent, "doc_id")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - half), "start")
    both = both.select("doc_id", "next", "n_chars", "text", edited.alias("edited"))

    versions = F.posexplode(F.array("text", "edited")).alias("version", "text")
    prints = stored(fingerprints(both.select("doc_id", versions), "doc_id", "version"))
    of = lambda version, name, key="doc_id": prints.where(F.col("version") == version).select(F.col("doc_id").alias(key), F.col("parts").alias(name))
    rows = both.select("doc_id", "next", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    rows = rows.join(of(0, "own"), "doc_id").join(of(1, "changed"), "doc_id").join(of(0, "following", "next"), "next")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"),
    )
