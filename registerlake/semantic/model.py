"""A small metric layer: declare tables, links, facts, dimensions and metrics
once, then ask for any metrics by any dimensions.

Evaluation rules, which keep counts right across grains:

1. Metrics are grouped by the table that owns them and aggregated there.
2. Dimensions of coarser tables (reached through many-to-one links) are
   attached with left joins, which never multiply rows.
3. Dimensions of a finer table are attached through its distinct
   (owner key, dimension values) rows, so each owner row counts once per
   group; an owner row with no finer rows falls in the NULL group.
4. Per-owner results are full-joined on the dimensions with NULL-safe
   equality; missing counts become 0, missing ratios stay NULL.
5. Names resolve as qualified name, then bare name, then synonym; a name
   that matches several members raises.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registerlake.functions import safe_ratio

ColumnFn = Callable[[dt.date], Column]


def col(name: str) -> ColumnFn:
    """A member defined as a stored column."""
    return lambda as_of: F.col(name)


@dataclass(frozen=True)
class SemTable:
    """A logical table of a view: its name, key columns and synonyms."""

    name: str
    key: tuple[str, ...]
    synonyms: tuple[str, ...] = ()


@dataclass(frozen=True)
class Relationship:
    """A many-to-one link: each child row refers to at most one parent row."""

    child: str
    parent: str
    columns: tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class Member:
    """A fact or dimension: a row-level expression of one table."""

    table: str
    name: str
    expr: ColumnFn
    synonyms: tuple[str, ...] = ()
    kind: str = "dimension"


@dataclass(frozen=True)
class Metric:
    """An aggregate owned by one table.

    ``kind`` is one of ``count`` (non-null values of ``expr`` where ``cond``
    holds), ``distinct`` (distinct non-null values), ``max``, ``mean``
    (exactly rounded average of a whole-number fact), ``ratio`` (of two
    metrics in ``parts``, times ``factor``), ``difference`` (of two metrics)
    and ``per_constant`` (a metric divided by ``constant``).
    """

    table: str
    name: str
    kind: str
    expr: ColumnFn | None = None
    cond: ColumnFn | None = None
    parts: tuple[str, ...] = ()
    factor: int = 1
    constant: int = 1
    synonyms: tuple[str, ...] = ()
    column: str | None = None


@dataclass
class SemanticView:
    """A named metric model over lazily supplied table DataFrames."""

    name: str
    tables: Sequence[SemTable]
    relationships: Sequence[Relationship]
    members: Sequence[Member]
    metrics: Sequence[Metric]
    data: Mapping[str, DataFrame] = field(default_factory=dict)

    # -- lookup ------------------------------------------------------------

    def table(self, name: str) -> SemTable:
        for t in self.tables:
            if t.name == name:
                return t
        raise KeyError(f"{self.name}: no table {name!r}")

    def resolve(self, name: str, kinds: Sequence[str] = ("dimension", "fact", "metric")):
        """Find a member or metric by qualified name, bare name or synonym."""
        pool = [m for m in self.members if m.kind in kinds]
        if "metric" in kinds:
            pool += list(self.metrics)
        for stage in ("qualified", "bare", "synonym"):
            if stage == "qualified":
                hits = [m for m in pool if f"{m.table}.{m.name}" == name]
            elif stage == "bare":
                hits = [m for m in pool if m.name == name]
            else:
                hits = [m for m in pool if name in m.synonyms]
            if len(hits) > 1:
                found = ", ".join(f"{m.table}.{m.name}" for m in hits)
                raise ValueError(f"{self.name}: {name!r} is ambiguous ({found}); qualify it")
            if hits:
                return hits[0]
        raise KeyError(f"{self.name}: no member or metric named {name!r}")

    # -- row-level form ----------------------------------------------------

    def rows(self, table: str, as_of: dt.date, names: Sequence[str] | None = None) -> DataFrame:
        """The table with its facts and dimensions as columns (only ``names`` if given)."""
        df = self.data[table]
        own = [m for m in self.members if m.table == table and (names is None or m.name in names)]
        extra = [m.expr(as_of).alias(m.name) for m in own if m.name not in df.columns]
        replaced = {m.name: m.expr(as_of) for m in own if m.name in df.columns}
        if replaced:
            df = df.select(*[replaced.get(c, F.col(c)).alias(c) if c in replaced else F.col(c)
                             for c in df.columns])
        return df.select("*", *extra)

    def register_views(self, as_of: dt.date) -> dict[str, DataFrame]:
        """Expose each table's row-level form as a temporary view ``<view>__<table>``."""
        out = {}
        for t in self.tables:
            df = self.rows(t.name, as_of)
            df.createOrReplaceTempView(f"{self.name}__{t.name}")
            out[t.name] = df
        return out

    # -- paths -------------------------------------------------------------

    def _up_path(self, start: str, goal: str) -> list[Relationship] | None:
        """Many-to-one links leading from ``start`` to ``goal``."""
        frontier = [(start, [])]
        seen = {start}
        while frontier:
            node, path = frontier.pop(0)
            if node == goal:
                return path
            for r in self.relationships:
                if r.child == node and r.parent not in seen:
                    seen.add(r.parent)
                    frontier.append((r.parent, path + [r]))
        return None

    # -- queries -----------------------------------------------------------

    def query(self, metrics: Sequence[str], by: Sequence[str] = (),
              where: Mapping[str, object] | None = None, as_of: dt.date | None = None) -> DataFrame:
        """Metrics by dimensions, with optional dimension filters.

        ``where`` maps a dimension name to a value (equality), a list of
        values (membership) or a function from the dimension column to a
        condition.
        """
        if as_of is None:
            raise ValueError("pass the reporting date as_of; metrics never read the clock")
        wanted = [self.resolve(m, ("metric",)) for m in metrics]
        dims = [self.resolve(d, ("dimension", "fact")) for d in by]
        filters = [(self.resolve(k, ("dimension", "fact")), v) for k, v in (where or {}).items()]
        base = _base_metrics(self, wanted)
        owners: dict[str, list[Metric]] = {}
        for m in base:
            owners.setdefault(m.table, []).append(m)
        # Dimensions of two tables that share a name carry their table's name in the result.
        names = [d.name for d in dims]
        dim_names = [d.name if names.count(d.name) == 1 else f"{d.table}_{d.name}" for d in dims]
        parts = [self._aggregate_owner(owner, ms, dict(zip(dim_names, dims)), filters, as_of) for owner, ms in owners.items()]
        result = parts[0]
        for p in parts[1:]:
            result = _full_join(result, p, dim_names)
        counts = [m.name for m in base if m.kind in ("count", "distinct")]
        for c in counts:
            result = result.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("bigint"))
        derived = {}
        for m in wanted:
            derived[m.name] = _final_expr(self, m)
        return result.select(*dim_names, *[derived[m.name].alias(m.name) for m in wanted])

    def _attach(self, owner: str, rows: DataFrame, need: Sequence[Member], as_of: dt.date) -> DataFrame:
        """Attach dimensions of other tables to the owner's rows."""
        by_table: dict[str, list[Member]] = {}
        for m in need:
            if m.table != owner:
                by_table.setdefault(m.table, []).append(m)
        for table, members in by_table.items():
            up = self._up_path(owner, table)
            if up is not None:
                rows = self._attach_up(rows, up, members, as_of)
                continue
            down = self._up_path(table, owner)
            if down is None:
                raise ValueError(f"{self.name}: {table} is not linked to {owner}")
            rows = self._attach_down(rows, table, down, members, as_of)
        return rows

    def _attach_up(self, rows: DataFrame, path: list[Relationship], members: list[Member],
                   as_of: dt.date) -> DataFrame:
        # Follow the links one hop at a time. Each parent is unique per key
        # (a declared many-to-one link), so the left joins keep the owner's
        # row count.
        current = rows
        for i, rel in enumerate(path):
            last = i == len(path) - 1
            parent = self.rows(rel.parent, as_of, [m.name for m in members] if last else [])
            if last:
                wanted = [F.col(m.name).alias(_attached(m)) for m in members]
            else:
                wanted = [F.col(c) for c, _ in path[i + 1].columns if c not in current.columns]
            keys = [f"_k{j}" for j in range(len(rel.columns))]
            right = parent.select(*[F.col(p).alias(k) for k, (_, p) in zip(keys, rel.columns)], *wanted)
            cond = None
            for k, (c, _) in zip(keys, rel.columns):
                e = current[c] == right[k]
                cond = e if cond is None else cond & e
            current = current.join(right, on=cond, how="left").drop(*keys)
        return current

    def _attach_down(self, rows: DataFrame, table: str, path: list[Relationship], members: list[Member],
                     as_of: dt.date) -> DataFrame:
        # The finer table reaches the owner through ``path``; only direct
        # links are supported, which covers every view here.
        if len(path) != 1:
            raise ValueError(f"{self.name}: {table} must link directly to the owner")
        rel = path[0]
        finer = self.rows(table, as_of, [m.name for m in members])
        bridge = finer.select(*[F.col(c).alias(f"_b{j}") for j, (c, _) in enumerate(rel.columns)],
                              *[F.col(m.name).alias(_attached(m)) for m in members]).distinct()
        cond = None
        for j, (_, p) in enumerate(rel.columns):
            e = rows[p] == bridge[f"_b{j}"]
            cond = e if cond is None else cond & e
        return rows.join(bridge, on=cond, how="left").drop(*[f"_b{j}" for j in range(len(rel.columns))])

    def _aggregate_owner(self, owner: str, metrics: list[Metric], dims: dict[str, Member],
                         filters: list[tuple[Member, object]], as_of: dt.date) -> DataFrame:
        def place(m: Member) -> str:
            return m.name if m.table == owner else _attached(m)

        needed = list({(m.table, m.name): m for m in [*dims.values(), *[m for m, _ in filters]]}.values())
        rows = self.rows(owner, as_of, [m.name for m in needed if m.table == owner])
        rows = self._attach(owner, rows, needed, as_of)
        for member, value in filters:
            c = F.col(place(member))
            if callable(value):
                rows = rows.where(value(c))
            elif isinstance(value, (list, tuple, set)):
                rows = rows.where(c.isin(list(value)))
            else:
                rows = rows.where(c == value)
        key = self.table(owner).key
        if any(m.table != owner and self._up_path(owner, m.table) is None for m, _ in filters):
            # A filter on a finer table may match one owner row several times.
            rows = rows.dropDuplicates(list(dict.fromkeys([*key, *[place(d) for d in dims.values()]])))
        # Owner rows are unique per owner key within each group, so a distinct
        # count of the key is a plain count, which avoids one row copy per
        # distinct aggregate.
        unique = len(key) == 1
        aggs = [_aggregate(m, as_of, key[0] if unique else None).alias(m.name) for m in metrics]
        if dims:
            return rows.groupBy(*[F.col(place(d)).alias(name) for name, d in dims.items()]).agg(*aggs)
        return rows.agg(*aggs)


def _attached(m: Member) -> str:
    """Column of a member on the rows of another table, which may have a column of its name."""
    return f"{m.table}__{m.name}"


def _base_metrics(view: SemanticView, wanted: list[Metric]) -> list[Metric]:
    out: dict[str, Metric] = {}

    def visit(m: Metric) -> None:
        if m.kind in ("ratio", "difference", "per_constant"):
            for p in m.parts:
                visit(view.resolve(p, ("metric",)))
        elif m.kind == "mean":
            out[f"{m.name}__sum"] = Metric(m.table, f"{m.name}__sum", "sum", m.expr, m.cond)
            out[f"{m.name}__n"] = Metric(m.table, f"{m.name}__n", "count", m.expr, m.cond)
        else:
            out[m.name] = m

    for m in wanted:
        visit(m)
    return list(out.values())


def _aggregate(m: Metric, as_of: dt.date, unique_key: str | None = None) -> Column:
    value = m.expr(as_of) if m.expr else F.lit(1)
    if m.cond is not None:
        value = F.when(m.cond(as_of), value)
    if m.kind == "count":
        return F.count(value)
    if m.kind == "distinct":
        if unique_key is not None and m.column == unique_key:
            return F.count(value)
        return F.count_distinct(value)
    if m.kind == "max":
        return F.max(value)
    if m.kind == "sum":
        return F.sum(value)
    raise ValueError(f"unknown metric kind {m.kind}")


def _final_expr(view: SemanticView, m: Metric) -> Column:
    if m.kind == "ratio":
        a, b = m.parts
        return safe_ratio(_final_expr(view, view.resolve(a, ("metric",))),
                          _final_expr(view, view.resolve(b, ("metric",))), m.factor)
    if m.kind == "difference":
        a, b = m.parts
        return (_final_expr(view, view.resolve(a, ("metric",))) -
                _final_expr(view, view.resolve(b, ("metric",)))).cast("bigint")
    if m.kind == "per_constant":
        return safe_ratio(_final_expr(view, view.resolve(m.parts[0], ("metric",))), F.lit(m.constant), m.factor)
    if m.kind == "mean":
        return safe_ratio(F.col(f"{m.name}__sum"), F.col(f"{m.name}__n"))
    return F.col(m.name)


def _full_join(left: DataFrame, right: DataFrame, dims: Sequence[str]) -> DataFrame:
    if not dims:
        return _single_row_join(left, right)
    renamed = right
    for d in dims:
        renamed = renamed.withColumnRenamed(d, f"_r_{d}")
    cond = None
    for d in dims:
        e = left[d].eqNullSafe(renamed[f"_r_{d}"])
        cond = e if cond is None else cond & e
    joined = left.join(renamed, on=cond, how="full_outer")
    for d in dims:
        joined = joined.withColumn(d, F.coalesce(F.col(d), F.col(f"_r_{d}"))).drop(f"_r_{d}")
    return joined


def _single_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    # Both sides are one-row aggregates; join them on a constant key.
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), on="_one").drop("_one")
