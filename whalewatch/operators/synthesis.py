"""Deep feature synthesis over a parent -> target -> child entity set.

Features are stacked from primitives along relationships, after Kanter and
Veeramachaneni's deep feature synthesis:

* an entity's own columns have depth 0; keys and raw time columns are
  inputs only and never features themselves;
* a transform (a calendar part of a time column) adds 1;
* an aggregation of a child's feature to the parent adds 1, and may span
  two one-to-many steps (parent <- target <- child) in one level;
* a copy of a parent's feature onto the target adds 1;
* a feature copied from the parent is never aggregated back to it.

Every feature is a small JSON-serialisable spec with a readable name such
as ``MEAN(daily_transactions.amount)`` and a safe column name, so chosen
features can be saved and recomputed on another range.

The plan is shaped for scale: the child is scanned once, in one grouped
aggregation per target key that also emits the partial sums the parent
level needs; the parent level aggregates one row per target entity; the
parent's features (one row per parent) are broadcast, since parents here
are signup weeks, a table the date range bounds.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from whalewatch.functions.dates import TRANSFORMS
from whalewatch.functions.primitives import AGGREGATIONS

NUMERIC_AGGS = ("SUM", "STD", "MAX", "MIN", "MEAN")
TRANSFORM_NAMES = tuple(TRANSFORMS)


# ---------------------------------------------------------------- entity set

@dataclass
class Entity:
    name: str
    df: DataFrame
    index: str
    time_index: str | None = None
    foreign_keys: tuple[str, ...] = ()
    kinds: dict[str, str] = field(default_factory=dict)
    ignore: tuple[str, ...] = ()

    def column_kinds(self) -> dict[str, str]:
        """Role of each column from its Spark type, with overrides."""
        out = {}
        for f in self.df.schema.fields:
            c = f.name
            if c == self.index or c in self.foreign_keys or c in self.ignore:
                continue
            if c in self.kinds:
                out[c] = self.kinds[c]
            elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
                out[c] = "time"
            elif isinstance(f.dataType, T.BooleanType):
                out[c] = "boolean"
            elif isinstance(f.dataType, T.StringType):
                out[c] = "categorical"
            elif isinstance(f.dataType, T.NumericType):
                out[c] = "numeric"
        return out


@dataclass
class EntitySet:
    """A parent, a target and a child entity, related by shared key names."""

    parent: Entity
    target: Entity
    child: Entity
    parent_key: str  # in target, refers to parent.index
    child_key: str   # in child, refers to target.index
    rolled_up: DataFrame | None = None  # the child's aggregates where they are kept, see :func:`roll_up`


# ---------------------------------------------------------------- feature specs

@dataclass(frozen=True)
class Feature:
    name: str
    kind: str              # identity, transform, aggregation, direct, encoded
    entity: str            # entity the value belongs to
    depth: int
    dtype: str             # numeric, boolean, categorical
    primitive: str | None = None
    base: "Feature | None" = None
    column: str | None = None      # source column of an identity
    through: str | None = None     # for parent aggregations of the child: the target
    of: str | None = None          # aggregated entity
    value: str | None = None       # encoded category; None is 'unknown'
    safe: str = ""

    def to_dict(self) -> dict:
        d = {k: getattr(self, k) for k in
             ("name", "kind", "entity", "depth", "dtype", "primitive", "column", "through", "of", "value", "safe")}
        d["base"] = self.base.to_dict() if self.base else None
        return d

    @classmethod
    def from_dict(cls, d: dict) -> "Feature":
        d = dict(d)
        d["base"] = cls.from_dict(d["base"]) if d.get("base") else None
        return cls(**d)


def safe_name(name: str) -> str:
    s = re.sub(r"[^0-9a-zA-Z]+", "_", name).strip("_").lower()
    return "f_" + s


def _assign_safe(features: list[Feature]) -> list[Feature]:
    seen: dict[str, int] = {}
    out = []
    for f in features:
        s = safe_name(f.name)
        if s in seen:
            seen[s] += 1
            s = f"{s}_{seen[s]}"
        else:
            seen[s] = 0
        out.append(replace(f, safe=s))
    return out


def _identity(e: Entity, c: str, kind: str) -> Feature:
    return Feature(c, "identity", e.name, 0, kind, column=c)


def _transform(e: Entity, c: str, t: str) -> Feature:
    kind = TRANSFORMS[t][1]
    return Feature(f"{t}({c})", "transform", e.name, 1, kind, primitive=t,
                   base=Feature(c, "identity", e.name, 0, "time", column=c))


def _agg(parent: str, child: str, prim: str, base: Feature | None, through: str | None = None) -> Feature:
    inner = child if base is None else f"{child}.{base.name}"
    return Feature(f"{prim}({inner})", "aggregation", parent, (base.depth if base else 0) + 1, "numeric",
                   primitive=prim, base=base, of=child, through=through)


def _direct(parent: Entity, f: Feature, target: str) -> Feature:
    return Feature(f"{parent.name}.{f.name}", "direct", target, f.depth + 1, f.dtype, base=f)


def _aggs_of(parent: str, child: str, feats: list[Feature], through: str | None = None) -> list[Feature]:
    out = [_agg(parent, child, "COUNT", None, through)]
    for f in feats:
        if f.dtype == "numeric":
            out += [_agg(parent, child, p, f, through) for p in NUMERIC_AGGS]
        elif f.dtype == "boolean":
            out.append(_agg(parent, child, "PERCENT_TRUE", f, through))
        elif f.dtype == "categorical" and through is None:
            out.append(_agg(parent, child, "NUM_UNIQUE", f, through))
    return out


def _own(e: Entity) -> tuple[list[Feature], list[Feature]]:
    """(depth-0 identities, depth-1 transforms) of an entity's own columns."""
    ident, trans = [], []
    for c, kind in e.column_kinds().items():
        if kind == "time":
            trans += [_transform(e, c, t) for t in TRANSFORM_NAMES]
        else:
            ident.append(_identity(e, c, kind))
    return ident, trans


def synthesize(es: EntitySet, max_depth: int = 2) -> list[Feature]:
    """Every type-valid feature of the target up to ``max_depth``, ordered by depth then name.

    Raises ``ValueError`` for depths other than 1 and 2.
    """
    if max_depth not in (1, 2):
        raise ValueError(f"features can be one or two steps deep, not {max_depth}")
    p, t, c = es.parent, es.target, es.child
    t_ident, t_trans = _own(t)
    c_ident, c_trans = _own(c)
    p_ident, p_trans = _own(p)
    feats = list(t_ident) + t_trans
    # aggregations of the child at the target: depth 1 from identities, 2 from transforms
    feats += _aggs_of(t.name, c.name, c_ident)
    feats += [f for f in _aggs_of(t.name, c.name, c_trans) if f.primitive != "COUNT"]
    # parent features copied onto the target: parent depth <= max_depth - 1
    parent_feats = list(p_ident)
    if max_depth >= 2:
        parent_feats += p_trans
        parent_feats += _aggs_of(p.name, t.name, t_ident)
        parent_feats += _aggs_of(p.name, c.name, c_ident, through=t.name)
    feats += [_direct(p, f, t.name) for f in parent_feats]
    feats = [f for f in feats if f.depth <= max_depth]
    feats.sort(key=lambda f: (f.depth, f.name))
    return _assign_safe(feats)


# ---------------------------------------------------------------- computation

def _transform_expr(f: Feature) -> Column:
    return TRANSFORMS[f.primitive][0](F.col(f.base.column))


def _value_expr(f: Feature) -> Column:
    """Expression of an identity or transform on its own entity's row."""
    if f.kind == "identity":
        return F.col(f.column)
    if f.kind == "transform":
        return _transform_expr(f)
    raise ValueError(f"not a row feature: {f.name}")


def _needed(features: list[Feature]) -> set[Feature]:
    out: set[Feature] = set()

    def walk(f: Feature):
        out.add(f)
        if f.base is not None:
            walk(f.base)
    for f in features:
        walk(f)
    return out


def _partials(f: Feature, tag: str) -> dict[str, Column]:
    """Per-target partial aggregates of a child feature by name, for the parent level."""
    x = _value_expr(f.base) if f.base is not None else None
    if f.primitive == "COUNT":
        return {f"{tag}_n": F.count(F.lit(1))}
    if f.primitive == "PERCENT_TRUE":
        return {f"{tag}_t": F.count_if(F.coalesce(x.cast("boolean"), F.lit(False))), f"{tag}_n": F.count(F.lit(1))}
    x = x.cast("double")
    return {f"{tag}_s": F.sum(x), f"{tag}_c": F.count(x), f"{tag}_q": F.sum(x * x), f"{tag}_mn": F.min(x), f"{tag}_mx": F.max(x)}


def _from_partials(f: Feature, tag: str) -> Column:
    """Parent-level value of a child aggregate from summed partials."""
    p = f.primitive
    if p == "COUNT":
        return F.coalesce(F.sum(f"{tag}_n"), F.lit(0)).cast("double")
    if p == "PERCENT_TRUE":
        return F.try_divide(F.sum(f"{tag}_t").cast("double"), F.sum(f"{tag}_n"))
    s, c, q = F.sum(f"{tag}_s"), F.sum(f"{tag}_c"), F.sum(f"{tag}_q")
    if p == "SUM":
        return F.coalesce(s, F.lit(0.0))
    if p == "MEAN":
        return F.try_divide(s, c)
    if p == "MAX":
        return F.max(f"{tag}_mx")
    if p == "MIN":
        return F.min(f"{tag}_mn")
    if p == "STD":
        mean = F.try_divide(s, c)
        return F.sqrt(F.greatest(F.try_divide(q, c) - mean * mean, F.lit(0.0)))
    raise ValueError(p)


def _agg_expr(f: Feature) -> Column:
    """Direct aggregate of a feature over the rows of the aggregated entity."""
    if f.primitive == "COUNT":
        return F.count(F.lit(1))
    x = _value_expr(f.base)
    if f.primitive == "NUM_UNIQUE":
        if f.base.kind == "transform":
            # calendar parts have at most 53 values: a set needs no expansion
            # of the rows and no second shuffle, unlike exact distinct counts
            return F.size(F.collect_set(x)).cast("bigint")
        return F.count_distinct(x)
    return AGGREGATIONS[f.primitive].fn(x)


def _with_defaults(df: DataFrame, feats: list[Feature]) -> DataFrame:
    """Empty-group defaults: 0 for sums and counts."""
    zero = [f.safe or safe_name(f.name) for f in feats if AGGREGATIONS[f.primitive].empty is not None]
    return df.fillna(0, zero) if zero else df


def _child_level(es: EntitySet, need: set[Feature]) -> tuple[list[Feature], dict[Feature, str]]:
    """Child aggregates at the target, and those at the parent with the tag of their partials.

    Aggregates of the same child column share its partials.
    """
    at_target = [f for f in need if f.kind == "aggregation" and f.entity == es.target.name and f.of == es.child.name]
    at_parent = [f for f in need if f.kind == "aggregation" and f.entity == es.parent.name and f.through == es.target.name]
    return at_target, {f: f"_p{es.child.df.columns.index(f.base.column)}" if f.base else "_p" for f in at_parent}


def roll_up(es: EntitySet, features: list[Feature]) -> DataFrame:
    """Per target key, every aggregate of the child that the features depend on.

    A row depends on its target's child rows alone. Where many entity sets share
    targets, it can be kept and handed to each as ``rolled_up``.
    """
    at_target, tags = _child_level(es, _needed(features))
    partials = {name: col for f, tag in tags.items() for name, col in _partials(f, tag).items()}
    return es.child.df.groupBy(F.col(es.child_key).alias(es.target.index)).agg(
        *[_agg_expr(f).alias(f.safe or safe_name(f.name)) for f in at_target],
        *[col.alias(name) for name, col in partials.items()])


def compute(es: EntitySet, features: list[Feature]) -> DataFrame:
    """The target's rows with exactly the given (non-encoded) features.

    Only what the features depend on is computed: unused aggregations are
    left out and unused relationships are not joined.
    """
    t, p = es.target, es.parent
    tk, pk = t.index, es.parent_key
    need = _needed(features)
    child_feats, tags = _child_level(es, need)

    frame = t.df
    if child_feats or tags:
        frame = frame.join(roll_up(es, features) if es.rolled_up is None else es.rolled_up, tk, "left")
        frame = _with_defaults(frame, child_feats)

    # parent level: own columns, transforms, aggregates of the target and of the child
    direct = [f for f in need if f.kind == "direct"]
    if direct:
        pf = [f.base for f in direct]
        over_target = [f for f in pf if f.kind == "aggregation" and f.of == t.name]
        over_child = [f for f in pf if f.kind == "aggregation" and f.through == t.name]
        cols = [p.index] + [
            _value_expr(f).alias(f.safe or safe_name(f.name)) for f in pf if f.kind in ("identity", "transform")
        ]
        parent = p.df.select(*cols)
        if over_target or over_child:
            level = frame.groupBy(F.col(pk).alias(p.index)).agg(
                *[_agg_expr(f).alias(f.safe or safe_name(f.name)) for f in over_target],
                *[_from_partials(f, tags[f]).alias(f.safe or safe_name(f.name)) for f in over_child],
            )
            parent = parent.join(level, p.index, "left")
            parent = _with_defaults(parent, over_target + over_child)
        renamed = parent.select(
            F.col(p.index).alias(pk),
            *[F.col(f.base.safe or safe_name(f.base.name)).alias(f.safe) for f in direct],
        )
        frame = frame.join(F.broadcast(renamed), pk, "left")

    out = [F.col(tk)]
    for f in features:
        if f.kind in ("identity", "transform"):
            out.append(_value_expr(f).alias(f.safe))
        elif f.kind in ("aggregation", "direct"):
            out.append(f.safe)
        else:
            raise ValueError(f"compute takes unencoded features; got {f.name}")
    return frame.select(*out)


# ---------------------------------------------------------------- encoding

TOP_N = 10


def fit_vocabularies(matrix: DataFrame, categorical: list[Feature], top_n: int = TOP_N) -> dict[str, list[str]]:
    """The ``top_n`` most frequent values of each categorical feature, ties by value.

    One pass: the categorical columns are unpivoted to (feature, value)
    pairs and counted together. At most ``top_n`` values per feature reach
    the driver.
    """
    if not categorical:
        return {}
    from pyspark.sql import Window

    long = matrix.select(F.explode(F.array(*[
        F.struct(F.lit(f.safe).alias("feature"), F.col(f.safe).cast("string").alias("value"))
        for f in categorical
    ])).alias("kv")).select("kv.feature", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("feature").orderBy(F.col("n").desc(), F.col("value"))
    top = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= top_n)
    vocab: dict[str, list[str]] = {f.safe: [] for f in categorical}
    for r in top.orderBy("feature", "rk").collect():
        vocab[r["feature"]].append(r["value"])
    return vocab


def encoded_features(categorical: list[Feature], vocab: dict[str, list[str]]) -> list[Feature]:
    """One indicator per vocabulary value and one 'unknown' per categorical feature."""
    out = []
    for f in categorical:
        for v in vocab.get(f.safe, []):
            out.append(Feature(f"{f.name} = {v}", "encoded", f.entity, f.depth, "numeric", base=f, value=v))
        out.append(Feature(f"{f.name} is unknown", "encoded", f.entity, f.depth, "numeric", base=f, value=None))
    return out


# The model matrix has hundreds of columns. Its expressions are SQL text, since a
# frame takes a list of those in one call, and building columns one by one takes seconds.

def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encode_sql(f: Feature, vocab: dict[str, list[str]]) -> str:
    """1 where the base has the feature's value, or for 'unknown' none of the vocabulary."""
    x = f"CAST(`{f.base.safe}` AS STRING)"
    if f.value is not None:
        return f"CAST({x} <=> {_quoted(f.value)} AS INT)"
    known = ", ".join(map(_quoted, vocab.get(f.base.safe, [])))
    return f"CAST({x} IS NULL OR {x} NOT IN ({known}) AS INT)" if known else "1"


def fill_sql(col: str, dtype: T.DataType) -> str:
    """Missing numbers become 0 (NaN included); booleans become 0 or 1."""
    if isinstance(dtype, T.BooleanType):
        return f"coalesce(CAST(`{col}` AS INT), 0)"
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return f"coalesce(nanvl(`{col}`, 0D), 0D)"
    return f"coalesce(`{col}`, 0)"


def encode_expr(f: Feature, vocab: dict[str, list[str]]) -> Column:
    return F.expr(encode_sql(f, vocab))


def fill_expr(col: str, dtype: T.DataType) -> Column:
    return F.expr(fill_sql(col, dtype))


def encoded_matrix(raw: DataFrame, fs: "FeatureSet", *keep: str) -> DataFrame:
    """The columns to keep as they are and every feature, encoded and filled."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    cols = [encode_sql(f, fs.vocab) if f.kind == "encoded" else fill_sql(f.safe, types[f.safe]) for f in fs.features]
    return raw.selectExpr(*(f"`{k}`" for k in keep), *(f"{c} AS `{f.safe}`" for c, f in zip(cols, fs.features)))


@dataclass
class FeatureSet:
    """Chosen model inputs: ordered features, their bases and frozen vocabularies."""

    features: list[Feature]
    vocab: dict[str, list[str]]
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.safe for f in self.features]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def to_dict(self) -> dict:
        return {"features": [f.to_dict() for f in self.features], "vocab": self.vocab, "extra": self.extra}

    @classmethod
    def from_dict(cls, d: dict) -> "FeatureSet":
        return cls([Feature.from_dict(f) for f in d["features"]], d["vocab"], d.get("extra", {}))

    def subset(self, names: list[str]) -> "FeatureSet":
        by = {f.name: f for f in self.features}
        chosen = [by[n] for n in names]
        bases = {f.base.safe for f in chosen if f.kind == "encoded"}
        return FeatureSet(chosen, {k: v for k, v in self.vocab.items() if k in bases}, dict(self.extra))


def _with_encoded_safe(features: list[Feature]) -> list[Feature]:
    taken = {f.safe for f in features if f.kind != "encoded"}
    out, seen = [], {}
    for f in features:
        if f.kind == "encoded" and not f.safe:
            s = safe_name(f.name)
            if s in taken or s in seen:
                seen[s] = seen.get(s, 0) + 1
                s = f"{s}_{seen[s]}"
            seen.setdefault(s, 0)
            f = replace(f, safe=s)
        out.append(f)
    return out


def model_matrix(es: EntitySet, fs: FeatureSet) -> DataFrame:
    """The filled model matrix of a feature set: target key plus one column per feature.

    Categorical bases are computed, turned into indicators with the frozen
    vocabularies and dropped; every other value is filled.
    """
    bases = []
    for f in fs.features:
        b = f.base if f.kind == "encoded" else f
        if b not in bases:
            bases.append(b)
    return encoded_matrix(compute(es, bases), fs, es.target.index)


def encoded_columns(rows: DataFrame, numeric: list[str], categorical: list[str], entity: str = "users", top_n: int = TOP_N) -> FeatureSet:
    """Columns that ``rows`` already holds as a feature set, with vocabularies fitted on these rows."""
    own = lambda c, dtype: Feature(c, "identity", entity, 0, dtype, column=c, safe=c)
    texts = [own(c, "categorical") for c in categorical]
    vocab = fit_vocabularies(rows, texts, top_n)
    return FeatureSet(_with_encoded_safe([own(c, "numeric") for c in numeric] + encoded_features(texts, vocab)), vocab)


def feature_synthesis(es: EntitySet, max_depth: int = 2, top_n: int = TOP_N) -> tuple[DataFrame, FeatureSet]:
    """Every feature up to ``max_depth``, encoded and filled, with its feature set.

    Categorical features are one-hot encoded with the ``top_n`` most frequent
    values plus 'unknown'; their vocabularies are fitted on this entity set
    and frozen in the returned feature set.
    """
    feats = synthesize(es, max_depth)
    raw = compute(es, feats)
    categorical = [f for f in feats if f.dtype == "categorical"]
    # Vocabularies come from a plan of the categorical features alone, which
    # here are user and cohort columns: the child is not scanned for them.
    vocab = fit_vocabularies(compute(es, categorical), categorical, top_n)
    model_feats = []
    for f in feats:
        if f.dtype == "categorical":
            model_feats += encoded_features([f], vocab)
        else:
            model_feats.append(f)
    fs = FeatureSet(_with_encoded_safe(model_feats), vocab)
    return encoded_matrix(raw, fs, es.target.index), fs
