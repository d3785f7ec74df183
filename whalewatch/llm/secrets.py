"""Finding credentials in texts, with a random forest that sorts out false alarms.

Every long run of letters and digits that holds both is a candidate. A random
forest judges it by its length, its character transitions, the share that
dictionary words cover, the path of the text and the neighbouring words. The
forest learns from labelled findings; :func:`shipped_findings` makes a set that
covers common kinds of keys and of look-alikes, to which a team can add its own.

Everything is built from Spark's own expressions and MLlib. Null and empty texts
have no candidates. Repeated rows give repeated findings. A null path counts as
an ordinary one.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = r"[A-Za-z0-9_+/=-]{16,}"
CANDIDATE = r"(?=[A-Za-z_+/=-]*[0-9])(?=[0-9_+/=-]*[A-Za-z])" + RUN
MASK = "[secret]"

# Words that identifiers and placeholders are made of.
DICTIONARY = """
    access account action address admin agent alert amount apply archive article asset author backup balance
    batch block bucket buffer build button cache call campaign card category center change channel chart check
    client cloud cluster code column comment config content control copy count country create customer data
    date default delete detail device direct disk document domain download draft dummy edit email engine entry
    error event example export factory fail feature field file filter final find first flag folder form format
    frame free function get global group handle header help here home host image import index info input insert
    invoice item job language last layer layout level library limit line link list load local lock login main
    manager map master media member message method metric mobile mode model module month name network node note
    number object offer office option order output package page panel parent part path payment phone picture
    place plan player point policy pool post price print process product profile project public query queue
    record region release report request result return review role root route sample save schema screen search
    section select server service session setting shop show size source stage start state status store stream
    string style summary support system table target task team template test text theme thread time title total
    trace track type update upload user value vendor version video view week widget window work write year your
""".split()

KEY_WORDS = r"(?i)secret|token|passw|pwd|api|key|auth|bearer|credential|private"
HARMLESS_WORDS = r"(?i)commit|sha|md5|hash|digest|checksum|uuid|guid|revision|build|etag|example|dummy|placeholder|order|invoice|tracking|session|image"
TEST_PATH = r"(?i)(^|[/_.-])(tests?|fixtures?|examples?|samples?|docs?|mocks?|vendor|lock)([/_.-]|$)"

FEATURES = [
    "length", "digits", "symbols", "class_changes", "vowel_changes", "repeats", "is_hex", "covered",
    "test_path", "key_before", "harmless_near", "assigned",
]

# Kinds of findings, as reviewers see them: text, path, and whether it is a
# secret. The values are made up; <..> stands for a value made for each row.
KINDS = [
    ('token = "<hex40>"', "app/settings.py", 1),
    ('the access token = "<hex40>" was', "notes", 1),
    ("TOKEN = \"<HEX40>\"!!", "notes", 1),
    ("api_key: <base64>", "deploy/config.yaml", 1),
    ("password=<mixed>", "env/prod", 1),
    ("export SECRET_KEY=<mixed><hex40>", "run.sh", 1),
    ("Authorization: Bearer <base64>", "client/http.txt", 1),
    ("aws_access_key_id = AKIA<UPPER16>", "credentials", 1),
    ("remote uses ghp_<mixed><mixed>", "notes", 1),
    ("private key <base64><base64>", "server/id", 1),
    ("merged in commit <hex40> last week", "changes", 0),
    ("sha256 <hex64>", "release/notes", 0),
    ("checksum: <hex40>", "packages", 0),
    ("request <uuid> took", "logs/app", 0),
    ("see /assets/image-<hex20>.png", "site/page", 0),
    ('token = "<words>1"', "tests/fixtures/login", 0),
    ("api_key: your-example-key-<digits>", "docs/start", 0),
    ("calls <words>V2 from", "src/app", 0),
    ("order <digits>-<UPPER16>", "mail", 0),
    ('token = "<hex40>"', "tests/fixtures/auth", 0),
    ("session_name = <words><digits>", "src/web", 0),
    ("on the page <words>-<words>-2", "notes", 0),
]


def shipped_findings(spark: SparkSession, per_kind: int = 150) -> DataFrame:
    """Labelled findings of every kind in KINDS: ``text``, ``path`` and ``label`` (1: a secret)."""
    rows = spark.createDataFrame(KINDS, "text string, path string, label int")
    rows = rows.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(per_kind))))
    key = F.concat_ws("|", "text", "path", "n")
    sha = F.sha2(key, 256)
    base64 = F.base64(F.unhex(sha))
    words = F.array(*map(F.lit, DICTIONARY))
    word = lambda i: F.initcap(F.element_at(words, F.pmod(F.xxhash64(key, F.lit(i)), F.lit(len(DICTIONARY))).cast("int") + 1))
    values = {
        "<hex40>": F.sha1(key), "<HEX40>": F.upper(F.sha1(key)), "<hex64>": sha, "<hex20>": F.substring(sha, 1, 20),
        "<base64>": F.regexp_replace(base64, "=", ""), "<mixed>": F.substring(F.regexp_replace(base64, "[+/=]", "x"), 1, 20),
        "<UPPER16>": F.substring(F.upper(F.regexp_replace(base64, "[+/=]", "7")), 1, 16),
        "<digits>": F.substring(F.conv(F.substring(sha, 1, 12), 16, 10), 1, 10),
        "<uuid>": F.regexp_replace(F.substring(sha, 1, 32), "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"),
        "<words>": F.concat(word(1), word(2), word(3), word(4)),
    }
    text = F.col("text")
    for mark, value in values.items():
        text = F.replace(text, F.lit(mark), value)
    return rows.select(text.alias("text"), "path", "label")


def holds_candidates(text: Column) -> Column:
    """Whether a text has candidates; false for null."""
    return F.coalesce(text.rlike(CANDIDATE), F.lit(False))


def candidates(texts: DataFrame, text: str, path: str, *keep: str) -> DataFrame:
    """One row for each candidate: the ``keep`` columns, its word's place, ``secret``, and FEATURES."""
    columns = [f"k{i}" for i in range(len(keep))]  # safe from clashing names
    found = texts.where(holds_candidates(texts[text])).select(
        *(texts[k].alias(c) for k, c in zip(keep, columns)),
        F.coalesce(texts[path].cast("string"), F.lit("")).alias("path"),
        # exploding the list of lists keeps Spark from splitting the text anew for each word
        F.explode(F.array(F.split(texts[text], r"\s+"))).alias("words"),
    )
    places = F.filter(F.sequence(F.lit(1), F.size("words")), lambda i: F.element_at("words", i).rlike(CANDIDATE))
    near = lambda d: F.coalesce(F.get("words", F.col("at") - 1 + d), F.lit(""))
    found = found.withColumn("at", F.explode(places)).select(
        *columns, "path", "at", near(0).alias("word"),
        F.concat_ws(" ", near(-3), near(-2), near(-1)).alias("before"), near(1).alias("after"),
    )
    found = found.withColumn("secret", F.explode(F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), 1)))
    secret, size = F.col("secret"), F.length("secret")
    left = F.concat_ws(" ", "before", F.expr("substring_index(word, secret, 1)"))
    share = lambda pattern: F.regexp_count(secret, F.lit(pattern)) / size
    known = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    flag = lambda c: c.cast("double")
    return found.select(
        *(F.col(c).alias(k) for k, c in zip(keep, columns)), "at", "secret",
        size.cast("double").alias("length"),
        share("[0-9]").alias("digits"),
        share("[_+/=-]").alias("symbols"),
        share("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[a-z0-9])|(?<=[0-9])(?=[A-Za-z])").alias("class_changes"),
        share("(?i)(?<=[aeiou])(?=[b-df-hj-np-tv-z])|(?<=[b-df-hj-np-tv-z])(?=[aeiou])").alias("vowel_changes"),
        share(r"(.)(?=\1)").alias("repeats"),
        flag(secret.rlike("^([0-9a-f-]+|[0-9A-F-]+)$")).alias("is_hex"),
        (1 - F.length(F.regexp_replace(F.lower(secret), known, "")) / size).alias("covered"),
        flag(F.col("path").rlike(TEST_PATH)).alias("test_path"),
        flag(left.rlike(KEY_WORDS)).alias("key_before"),
        flag(F.concat_ws(" ", left, "after").rlike(HARMLESS_WORDS)).alias("harmless_near"),
        flag(left.rlike("[=:][^A-Za-z0-9]*$")).alias("assigned"),
    )


def assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)


def train(findings: DataFrame, trees: int = 40, seed: int = 0) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings (``text``, ``path``, ``label``), both labels present."""
    rows = assembled(candidates(findings, "text", "path", "label"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, labelCol="label")
    return forest.fit(rows)


def find_secrets(
    docs: DataFrame, model: RandomForestClassificationModel, *keep: str, text: str = "text", path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """The secrets in ``docs``: the ``keep`` columns, ``at`` (the word's number), ``secret`` and ``score``."""
    names = [f"id{i}" for i in range(len(keep))]
    slim = docs.select(*(docs[k].alias(n) for k, n in zip(keep, names)), docs[text].alias("text"), docs[path].alias("path"))
    judged = model.transform(assembled(candidates(slim, "text", "path", *names)))
    score = vector_to_array("probability")[1]
    kept = judged.select(*(F.col(n).alias(k) for k, n in zip(keep, names)), "at", "secret", score.alias("score"))
    return kept.where(F.col("score") > threshold)


def without_secrets(
    docs: DataFrame, model: RandomForestClassificationModel, text: str = "text", path: str = "source"
) -> DataFrame:
    """All rows of ``docs`` with their secrets replaced by MASK.

    Only texts with candidates are joined with the findings, by a hash of the
    text, so that copies of a text share its findings.
    """
    key = F.xxhash64(docs[text])
    columns = [f"c{i}" for i in range(len(docs.columns))]
    named = docs.select(*(docs[c].alias(n) for c, n in zip(docs.columns, columns)), key.alias("key"))
    body, place = columns[docs.columns.index(text)], columns[docs.columns.index(path)]
    found = find_secrets(named, model, "key", text=body, path=place)
    found = found.groupBy("key").agg(F.collect_set("secret").alias("secrets"))
    suspect = holds_candidates(F.col(body))
    # longer ones first, as a secret may hold another
    longest = F.array_sort("secrets", lambda a, b: F.length(b) - F.length(a))
    masked = F.aggregate(longest, F.col(body), lambda t, s: F.replace(t, s, F.lit(MASK)))
    changed = named.where(suspect).join(found, "key", "left")
    changed = changed.withColumn(body, F.when(F.col("secrets").isNull(), F.col(body)).otherwise(masked))
    both = named.where(~suspect).select(columns).unionByName(changed.select(columns))
    return both.select(*(F.col(n).alias(c) for n, c in zip(columns, docs.columns)))
