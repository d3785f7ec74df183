"""Feature synthesis over any graph of entities.

The caller names the tables, how they refer to each other, the primitives and how
deep features may be stacked. Features of an entity are

* its own columns (depth 0; keys and times are no features) and their transforms (1);
* aggregates of a child's features (one deeper than those), each child apart, so that
  the rows of one never multiply those of another;
* aggregates of the own columns of entities further down, over all of their rows;
* features of a parent (one deeper), which may themselves aggregate the parent's
  children, but are never aggregated back to that parent.

The plan has one aggregation for each path and level, and computes only what the
chosen features need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.dates import TRANSFORMS
from whalewatch.functions.primitives import AGGREGATIONS
from whalewatch.operators.synthesis import Entity


@dataclass(frozen=True)
class Relationship:
    """Rows of ``child`` refer to the index of ``parent`` by ``key``."""

    child: str
    key: str
    parent: str


@dataclass(frozen=True)
class GraphFeature:
    """A readable definition: ``name`` says how the value comes about."""

    name: str
    entity: str
    depth: int
    kind: str  # numeric, boolean or categorical
    column: str | None = None
    primitive: str | None = None
    path: tuple[Relationship, ...] = ()  # from the entity down to the aggregated one, or up to its parent
    base: "GraphFeature | None" = None


class EntityGraph:
    def __init__(self, entities: list[Entity], relationships: list[Relationship]):
        self.entities = {e.name: e for e in entities}
        self.relationships = relationships
        for r in relationships:
            for name in (r.child, r.parent):
                if name not in self.entities:
                    raise ValueError(f"relationship {r} names an unknown entity")
        pairs = [(r.child, r.parent) for r in relationships]
        if len(set(pairs)) < len(pairs):
            raise ValueError("two entities can have one relationship only")

    def keys(self, name: str) -> list[str]:
        """The foreign keys of an entity."""
        return [r.key for r in self.relationships if r.child == name]

    def paths_down(self, name: str) -> Iterator[tuple[Relationship, ...]]:
        for r in self.relationships:
            if r.parent == name:
                yield (r,)
                yield from ((r, *rest) for rest in self.paths_down(r.child))

    # ---------------------------------------------------------------- definitions

    def own_features(self, name: str, transforms: tuple[str, ...]) -> list[GraphFeature]:
        found = []
        for column, kind in self.entities[name].column_kinds().items():
            if column in self.keys(name):
                continue
            if kind == "time":
                found += [GraphFeature(f"{t}({column})", name, 1, TRANSFORMS[t][1], column, t) for t in transforms]
            else:
                found.append(GraphFeature(column, name, 0, kind, column))
        return found

    def features(
        self, name: str, depth: int, aggregations: tuple[str, ...] = tuple(AGGREGATIONS),
        transforms: tuple[str, ...] = tuple(TRANSFORMS), without_parent: str | None = None,
    ) -> list[GraphFeature]:
        """Every feature of an entity up to ``depth`` that the primitives allow."""
        if depth < 0:
            return []
        found = [f for f in self.own_features(name, transforms) if f.depth <= depth]
        for path in self.paths_down(name) if depth else ():
            child = path[-1].child
            if len(path) == 1:
                bases = self.features(child, depth - 1, aggregations, transforms, without_parent=name)
            else:
                bases = [f for f in self.own_features(child, transforms) if f.depth < depth]
            where = ".".join(r.child for r in path)
            if "COUNT" in aggregations:
                found.append(GraphFeature(f"COUNT({where})", name, 1, "numeric", None, "COUNT", path))
            found += [
                GraphFeature(f"{a}({where}.{f.name})", name, f.depth + 1, "numeric", None, a, path, f)
                for f in bases for a in aggregations if AGGREGATIONS[a].input_kind == f.kind
            ]
        for r in self.relationships if depth else ():
            if r.child == name and r.parent != without_parent:
                found += [
                    GraphFeature(f"{r.parent}.{f.name}", name, f.depth + 1, f.kind, None, None, (r,), f)
                    for f in self.features(r.parent, depth - 1, aggregations, transforms)
                ]
        return found

    # ---------------------------------------------------------------- values

    def values(self, name: str, features: list[GraphFeature]) -> DataFrame:
        """The entity's index, foreign keys and a column for each feature, under the feature's name."""
        entity = self.entities[name]
        kinds = dict(entity.df.dtypes)
        own = [f for f in features if f.column is not None]
        keys = dict.fromkeys([entity.index, *self.keys(name)])
        frame = entity.df.select(*(k for k in keys if k), *(_own_value(f, kinds[f.column]).alias(f.name) for f in own))

        for path in dict.fromkeys(f.path for f in features if f.path and f.path[0].parent == name):
            asked = [f for f in features if f.path == path]
            rows = self.values(path[-1].child, list(dict.fromkeys(f.base for f in asked if f.base)))
            for above, r in zip(reversed(path[:-1]), reversed(path[1:])):
                # climb from the rows' own parents to the parents of those
                parents = self.entities[above.child].df.select(F.col(self.entities[above.child].index).alias(r.key), F.col(above.key).alias("above"))
                rows = rows.join(parents, r.key).drop(*(k for k in self.keys(path[-1].child))).withColumnRenamed("above", above.key)
            totals = rows.groupBy(F.col(path[0].key).alias(entity.index)).agg(*(_aggregate(f).alias(f.name) for f in asked))
            frame = frame.join(totals, entity.index, "left")
            zero = [f.name for f in asked if AGGREGATIONS[f.primitive].empty is not None]
            frame = frame.withColumns({c: F.coalesce(f"`{c}`", F.lit(0)) for c in zero}) if zero else frame

        for path in dict.fromkeys(f.path for f in features if f.path and f.path[0].child == name):
            asked = [f for f in features if f.path == path]
            parents = self.values(path[0].parent, list(dict.fromkeys(f.base for f in asked)))
            parents = parents.select(
                F.col(self.entities[path[0].parent].index).alias(path[0].key), *(F.col(f"`{f.base.name}`").alias(f.name) for f in asked)
            )
            frame = frame.join(parents, path[0].key, "left")
        return frame


def _own_value(f: GraphFeature, dtype: str) -> Column:
    value = F.col(f"`{f.column}`")
    if f.primitive:
        return TRANSFORMS[f.primitive][0](value)
    return F.nullif(value, F.lit(float("nan")).cast(dtype)) if dtype in ("double", "float") else value


def _aggregate(f: GraphFeature) -> Column:
    value = F.col(f"`{f.base.name}`") if f.base else F.lit(1)
    if f.primitive == "NUM_UNIQUE" and f.base.primitive in TRANSFORMS:
        # calendar parts have few values, and a set spares the second shuffle of a distinct count
        return F.size(F.collect_set(value)).cast("bigint")
    return AGGREGATIONS[f.primitive].fn(value)


def synthesize_features(
    graph: EntityGraph, target: str, depth: int, aggregations: tuple[str, ...] = tuple(AGGREGATIONS),
    transforms: tuple[str, ...] = tuple(TRANSFORMS), only: dict[str, str] | None = None,
) -> tuple[DataFrame, list[GraphFeature]]:
    """The feature matrix of ``target``, one row for each of its rows, and the definitions of its columns.

    ``only`` picks features and names their columns: column name to feature name.
    Without it, all features are computed and columns have the features' names.
    Missing values stay null.
    """
    known = {f.name: f for f in graph.features(target, depth, aggregations, transforms)}
    only = {name: name for name in known} if only is None else only
    unknown = sorted(set(only.values()) - known.keys())
    if unknown:
        raise ValueError(f"no such features up to depth {depth}: {unknown}")
    chosen = [known[name] for name in only.values()]
    matrix = graph.values(target, list(dict.fromkeys(chosen)))
    index = graph.entities[target].index
    return matrix.select(index, *(F.col(f"`{f.name}`").alias(column) for column, f in zip(only, chosen))), chosen
