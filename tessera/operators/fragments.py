"""Horizontal, vertical and hybrid fragmentation of a table, with audits.

A *horizontal scheme* is a list of named fragments, each holding the rows
whose value lies in a declared range.  Every range is tested on its own, so a
row goes to every fragment it satisfies and NULL goes nowhere; NaN compares
above every number, as in Spark.  All fragments of a scheme are produced in
one scan by exploding the list of satisfied fragment names.

A *hybrid scheme* is a list of fragments that each keep a subset of the
columns and optionally a row range.  Fragments with the same columns form a
*column group*; a table row is held when each group holds its projection.

Audits work on fragment DataFrames (stored or computed), never on the
predicates, so they check what was actually stored:

* completeness -- source rows held by no fragment (repeats counted);
* disjointness -- distinct rows held by two fragments of the same columns;
* reconstruction -- distinct rows lost or invented by the rebuild.

Rows compare with NULL equal to NULL and NaN equal to NaN (Spark grouping
and null-safe joins).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import sized_join


@dataclass(frozen=True)
class Range:
    """A declared value range; ``None`` is unbounded."""

    lower: float | None = None
    lower_inclusive: bool = False
    upper: float | None = None
    upper_inclusive: bool = False

    def predicate(self, col: Column) -> Column:
        cond = F.lit(True)
        if self.lower is not None:
            cond = cond & ((col >= self.lower) if self.lower_inclusive else (col > self.lower))
        if self.upper is not None:
            cond = cond & ((col <= self.upper) if self.upper_inclusive else (col < self.upper))
        return cond & col.isNotNull()

    def may_overlap(self, other: "Range") -> bool:
        """False only when no value can satisfy both ranges.

        NaN is above every number, so it lies in any range without an upper
        bound.
        """
        if self.upper is None and other.upper is None:
            return True
        lo, lo_inc = _max_lower(self, other)
        hi, hi_inc = _min_upper(self, other)
        if lo is None or hi is None:
            return True
        if lo < hi:
            return True
        return lo == hi and lo_inc and hi_inc


def _max_lower(a: Range, b: Range):
    if a.lower is None:
        return b.lower, b.lower_inclusive
    if b.lower is None or a.lower > b.lower:
        return a.lower, a.lower_inclusive
    if b.lower > a.lower:
        return b.lower, b.lower_inclusive
    return a.lower, a.lower_inclusive and b.lower_inclusive


def _min_upper(a: Range, b: Range):
    if a.upper is None:
        return b.upper, b.upper_inclusive
    if b.upper is None or a.upper < b.upper:
        return a.upper, a.upper_inclusive
    if b.upper < a.upper:
        return b.upper, b.upper_inclusive
    return a.upper, a.upper_inclusive and b.upper_inclusive


@dataclass(frozen=True)
class HorizontalScheme:
    """Named row fragments over one column, all keeping the same columns."""

    name: str
    column: str
    fragments: tuple[tuple[str, Range], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.fragments]

    def fragments_for(self, query: Range) -> list[str]:
        """Fragments whose declared range can hold a value of ``query``."""
        return [n for n, r in self.fragments if r.may_overlap(query)]


@dataclass(frozen=True)
class HybridFragment:
    name: str
    columns: tuple[str, ...]
    rows: Range | None = None


@dataclass(frozen=True)
class HybridScheme:
    """Fragments that keep a column subset and optionally a row range."""

    name: str
    column: str
    fragments: tuple[HybridFragment, ...]
    all_columns: tuple[str, ...] = field(default=())

    def groups(self) -> dict[tuple[str, ...], list[str]]:
        out: dict[tuple[str, ...], list[str]] = {}
        for f in self.fragments:
            out.setdefault(f.columns, []).append(f.name)
        return out


# The three ratings schemes.  B1 overlaps on purpose; B3 is disjoint only for
# half-star values.
B1 = HorizontalScheme(
    "B1",
    "rating",
    (
        ("f1", Range(2.0, False, 3.5, True)),
        ("f2", Range(3.0, True, None)),
        ("f3", Range(None, False, 3.0, True)),
    ),
)
B2 = HybridScheme(
    "B2",
    "rating",
    (
        HybridFragment("f1", ("movieid", "rating"), Range(None, False, 3.0, False)),
        HybridFragment("f2", ("userid", "movieid"), None),
        HybridFragment("f3", ("movieid", "rating"), Range(3.0, True, None)),
    ),
    ("userid", "movieid", "rating"),
)
B3 = HorizontalScheme(
    "B3",
    "rating",
    (
        ("f1", Range(None, False, 3.0, False)),
        ("f2", Range(2.5, False, 4.0, True)),
        ("f3", Range(4.0, False, None)),
    ),
)


def split_rows(df: DataFrame, scheme: HorizontalScheme, columns: list[str] | None = None) -> DataFrame:
    """``(fragment, *columns)``: one row per (input row, fragment it satisfies)."""
    cols = columns or df.columns
    value = F.col(scheme.column)
    tags = F.array_compact(F.array(*[F.when(r.predicate(value), F.lit(n)) for n, r in scheme.fragments]))
    return df.select(F.explode(tags).alias("fragment"), *cols)


def split_hybrid(df: DataFrame, scheme: HybridScheme) -> DataFrame:
    """``(fragment, *all_columns)`` with the columns a fragment lacks set to NULL."""
    all_cols = list(scheme.all_columns)
    types = dict(df.dtypes)
    value = F.col(scheme.column)
    entries = []
    for f in scheme.fragments:
        cond = f.rows.predicate(value) if f.rows is not None else F.lit(True)
        fields = [F.lit(f.name).alias("fragment")] + [
            (F.col(c) if c in f.columns else F.lit(None).cast(types[c])).alias(c) for c in all_cols
        ]
        entries.append(F.when(cond, F.struct(*fields)))
    return df.select(F.inline(F.array_compact(F.array(*entries))))


def hybrid_fragment(df: DataFrame, scheme: HybridScheme, name: str) -> DataFrame:
    """One hybrid fragment with its own columns only."""
    f = next(x for x in scheme.fragments if x.name == name)
    rows = df.where(f.rows.predicate(F.col(scheme.column))) if f.rows is not None else df
    return rows.select(*f.columns)


def rebuild_union(fragments: DataFrame) -> DataFrame:
    """Duplicate-removing union of tagged row fragments."""
    return fragments.drop("fragment").distinct()


def query_fragments(
    fragments: DataFrame,
    scheme: HorizontalScheme,
    condition: Column,
    value_range: Range | None = None,
) -> DataFrame:
    """Distinct rows satisfying ``condition`` across the fragments of a scheme.

    When the condition bounds the scheme column (``value_range``), only the
    fragments whose declared range can match are read; on a store
    partitioned by ``fragment`` this prunes whole partitions.
    """
    rows = fragments
    if value_range is not None:
        rows = rows.where(F.col("fragment").isin(scheme.fragments_for(value_range)))
    return rows.where(condition).drop("fragment").distinct()


def hybrid_rebuild(groups: list[DataFrame], on: list[str]) -> DataFrame:
    """Join two column groups on their shared columns; the result is distinct.

    Each group is de-duplicated first, so the join emits each combined row
    once and needs no final ``distinct``.  The second group is joined by
    :func:`sized_join` (broadcast when its counted size allows).
    """
    left, right = (g.distinct() for g in groups)
    return sized_join(left, right, on, "inner")


# ---------------------------------------------------------------- audits


def _held_flags(source: DataFrame, groups: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """Distinct source rows with a count and a held flag per column group."""
    cols = source.columns
    rows = source.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    flags = []
    for i, (gcols, frag) in enumerate(groups.items()):
        flag = f"_g{i}"
        held = frag.select(*[F.col(c).alias(f"_h_{c}") for c in gcols]).distinct().withColumn(flag, F.lit(True))
        cond = [F.col(c).eqNullSafe(F.col(f"_h_{c}")) for c in gcols]
        rows = rows.join(held, cond, "left").select(*cols, "_n", *flags, flag)
        flags.append(flag)
    held_all = F.lit(True)
    for f in flags:
        held_all = held_all & F.coalesce(F.col(f), F.lit(False))
    return rows.select(*cols, "_n", held_all.alias("_held"))


def missing_rows(source: DataFrame, groups: dict[tuple[str, ...], DataFrame]) -> DataFrame:
    """One row ``missing_rows``: source rows (repeats counted) not held."""
    flags = _held_flags(source, groups)
    return flags.agg(
        F.coalesce(F.sum(F.when(~F.col("_held"), F.col("_n"))), F.lit(0)).cast("long").alias("missing_rows")
    )


def overlapping_rows(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """One row ``overlapping_rows``: distinct rows found in two or more fragments."""
    per_row = tagged.groupBy(*columns).agg(F.count_distinct("fragment").alias("_f"))
    return per_row.agg(F.count(F.when(F.col("_f") > 1, 1)).cast("long").alias("overlapping_rows"))


def reconstruction_counts_union(source: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """``missing_rows, spurious_rows`` of a rebuild, by one grouped comparison."""
    cols = source.columns
    tagged = source.select(*cols, F.lit(1).alias("_s"), F.lit(0).alias("_r")).unionByName(
        rebuilt.select(*cols, F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.max("_s").alias("_s"), F.max("_r").alias("_r"))
    return per_row.agg(
        F.count(F.when((F.col("_s") == 1) & (F.col("_r") == 0), 1)).cast("long").alias("missing_rows"),
        F.count(F.when((F.col("_s") == 0) & (F.col("_r") == 1), 1)).cast("long").alias("spurious_rows"),
    )


def reconstruction_counts_join(source: DataFrame, group_a: DataFrame, group_b: DataFrame, on: list[str]) -> DataFrame:
    """``missing_rows, spurious_rows`` of a two-group join rebuild, without building it.

    A distinct source row is rebuilt exactly when both of its projections are
    held.  The rebuild has ``sum over keys of a(k) * b(k)`` rows, where a(k)
    and b(k) count the distinct rows of each group with that key, so the
    spurious count needs no join of the full groups.
    """
    distinct_source = source.distinct()
    groups = {tuple(group_a.columns): group_a, tuple(group_b.columns): group_b}
    flags = _held_flags(distinct_source, groups)
    held = flags.agg(
        F.count(F.lit(1)).alias("_s"),
        F.count(F.when(F.col("_held"), 1)).alias("_h"),
    )
    ka = group_a.distinct().groupBy(*on).agg(F.count(F.lit(1)).alias("_a"))
    kb = group_b.distinct().groupBy(*on).agg(F.count(F.lit(1)).alias("_b"))
    size = ka.join(kb, on, "inner").agg(F.coalesce(F.sum(F.col("_a") * F.col("_b")), F.lit(0)).alias("_size"))
    one = [F.lit(1).alias("_one")]
    return held.select("*", *one).join(size.select("*", *one), "_one").select(
        (F.col("_s") - F.col("_h")).cast("long").alias("missing_rows"),
        (F.col("_size") - F.col("_h")).cast("long").alias("spurious_rows"),
    )
