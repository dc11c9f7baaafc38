"""Jobs over movie ratings: lookups, fragmentation schemes, rebuilds and audits.

The ratings table is ``movie_ratings (userid, movieid, rating, rated_ts)``;
raw text lines are ``rating_lines (line)``.  Three fragmentation schemes are
studied: B1 (overlapping rating ranges), B2 (two column groups joined on
``movieid``) and B3 (declared rating ranges).
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.functions.ratings import loaded_line
from tessera.operators import fragments as frag
from tessera.operators import ratings as rt
from tessera.operators import recommendations
from tessera.operators.joins import parted, sized_join
from tessera.session import materialize, read_table, run_folder
from tessera.sources.readers import read_rating_text
from tessera.sources.writers import read_snapshot, store_named, write_table

COLS = list(rt.RATING_COLS)
#: Rows that a task of the reconstruction audit groups, in several ways at once.
AUDITED_ROWS_PER_TASK = 250_000

# The five lookups of the study: (name, equality filters, strict lower bounds).
LOOKUPS = {
    "ratings_by_user": ({"userid": 7}, {}),
    "ratings_by_user_movie": ({"userid": 8, "movieid": 420}, {}),
    "ratings_by_movie": ({"movieid": 733}, {}),
    "ratings_by_movie_above": ({"movieid": 442}, {"rating": 2.5}),
    "ratings_above": ({}, {"rating": 4.0}),
}


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_ratings")


def _lookup(spark: SparkSession, folder: str, name: str) -> DataFrame:
    equals, above = LOOKUPS[name]
    return rt.select_rows(_ratings(spark, folder), equals=equals, above=above)


def ratings_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings of user 7 (time dropped, repeats kept)."""
    return _lookup(spark, folder, "ratings_by_user")


def ratings_by_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings of movie 420 by user 8."""
    return _lookup(spark, folder, "ratings_by_user_movie")


def ratings_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """All ratings of movie 733."""
    return _lookup(spark, folder, "ratings_by_movie")


def ratings_by_movie_above(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of movie 442 strictly above 2.5."""
    return _lookup(spark, folder, "ratings_by_movie_above")


def ratings_above(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings strictly above 4."""
    return _lookup(spark, folder, "ratings_above")


def fragment_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme B1: every (row, fragment it satisfies)."""
    return frag.split_rows(_ratings(spark, folder), frag.B1, COLS)


def fragment_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme B3: every (row, fragment it satisfies)."""
    return frag.split_rows(_ratings(spark, folder), frag.B3, COLS)


def fragment_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Scheme B2: fragment rows with absent columns as NULL."""
    return frag.split_hybrid(_ratings(spark, folder), frag.B2)


def reconstruct_overlapping(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-removing union of the B1 fragments."""
    return frag.rebuild_union(fragment_overlapping(spark, folder))


def reconstruct_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-removing union of the B3 fragments."""
    return frag.rebuild_union(fragment_ranges(spark, folder))


def _b2_groups(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    users = frag.hybrid_fragment(df, frag.B2, "f2")
    values = frag.hybrid_fragment(df, frag.B2, "f1").unionByName(frag.hybrid_fragment(df, frag.B2, "f3"))
    return users, values


def rebuild_hybrid(df: DataFrame) -> DataFrame:
    """B2 rebuild: (userid, movieid) joined to (movieid, rating) on movieid."""
    users, values = _b2_groups(df)
    return frag.hybrid_rebuild([users, values], ["movieid"]).select(*COLS)


def reconstruct_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild of scheme B2; spurious rows appear because movieid is no key."""
    return rebuild_hybrid(_ratings(spark, folder))


def _from_ranges(spark: SparkSession, folder: str, name: str) -> DataFrame:
    equals, above = LOOKUPS[name]
    rng = frag.Range(above["rating"], False, None) if "rating" in above else None
    cond = rt.row_condition(equals=equals, above=above)
    return frag.query_fragments(fragment_ranges(spark, folder), frag.B3, cond, rng)


def fragments_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ratings of user 7 answered from the B3 fragments."""
    return _from_ranges(spark, folder, "ratings_by_user")


def fragments_by_user_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ratings of movie 420 by user 8 from the B3 fragments."""
    return _from_ranges(spark, folder, "ratings_by_user_movie")


def fragments_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ratings of movie 733 from the B3 fragments."""
    return _from_ranges(spark, folder, "ratings_by_movie")


def fragments_by_movie_above(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ratings of movie 442 above 2.5 from the B3 fragments."""
    return _from_ranges(spark, folder, "ratings_by_movie_above")


def store_row_fragments(df: DataFrame, scheme: frag.HorizontalScheme, path: str) -> DataFrame:
    """Store a horizontal fragmentation partitioned by fragment, replacing the old one.

    Returns the stored table; its schema is given on read so an empty store
    still reads.
    """
    tagged = frag.split_rows(df, scheme, COLS)
    write_table(tagged, path, partition_by=["fragment"])
    return read_snapshot(df.sparkSession, path, schema=tagged.schema)


def write_rating_fragments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store scheme B3 partitioned by fragment and read it back."""
    out = out or run_folder(spark, "rating_fragments")
    stored = store_row_fragments(_ratings(spark, folder), frag.B3, f"{out}/fragments")
    return stored.select("fragment", *COLS)


def fragments_above(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Distinct ratings above 4 from the stored B3 fragments, reading only f3.

    The declared ranges of f1 (< 3) and f2 (2.5..4] cannot hold a rating
    above 4, so the fragment filter prunes their partitions at the scan.
    """
    out = out or run_folder(spark, "rating_fragments")
    stored = store_row_fragments(_ratings(spark, folder), frag.B3, f"{out}/fragments")
    equals, above = LOOKUPS["ratings_above"]
    cond = rt.row_condition(equals=equals, above=above)
    return frag.query_fragments(stored, frag.B3, cond, frag.Range(above["rating"], False, None))


def store_hybrid_fragments(df: DataFrame, scheme: frag.HybridScheme, folder: str) -> DataFrame:
    """Store each hybrid fragment as its own table; report name, rows and columns."""
    spark = df.sparkSession
    rows = []
    for f in scheme.fragments:
        path = f"{folder}/{f.name}"
        write_table(frag.hybrid_fragment(df, scheme, f.name), path)
        stored = read_snapshot(spark, path)
        rows.append(
            stored.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
                F.lit(f.name).alias("fragment"), "row_count", F.lit(",".join(stored.columns)).alias("columns")
            )
        )
    return reduce(DataFrame.unionByName, rows)


def write_hybrid_fragments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store the three B2 fragments as separate tables with their own columns."""
    out = out or run_folder(spark, "hybrid_fragments")
    return store_hybrid_fragments(_ratings(spark, folder), frag.B2, out)


def fragment_sizes(df: DataFrame) -> DataFrame:
    """``(scheme, fragment, row_count, distinct_rows)`` for B1, B2 and B3.

    Fragments with the same columns are sized together: the rows are collapsed
    to distinct ones on these columns, with their multiplicity, and each
    fragment's range is tested on them.  Rows of one user and movie share a
    partition, and a task holds a limited number of rows however large the
    table is.  Empty fragments report zeros.
    """
    members: dict[tuple[str, ...], list[tuple[str, str, frag.Range]]] = {}
    for scheme in (frag.B1, frag.B3):
        members.setdefault(tuple(COLS), []).extend((scheme.name, name, rows) for name, rows in scheme.fragments)
    for f in frag.B2.fragments:
        members.setdefault(f.columns, []).append(("B2", f.name, f.rows))
    rows = parted(df.select(*COLS), ["userid", "movieid"])
    sized = []
    for columns, fragments in members.items():
        distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_c"))
        aggs, sizes = [], []
        for i, (scheme, name, rng) in enumerate(fragments):
            held = rng.predicate(F.col("rating")) if rng is not None else F.lit(True)
            aggs += [F.coalesce(F.sum(F.when(held, F.col("_c"))), F.lit(0)).alias(f"_r{i}"), F.count(F.when(held, 1)).alias(f"_d{i}")]
            sizes.append(F.struct(F.lit(scheme).alias("scheme"), F.lit(name).alias("fragment"),
                                  F.col(f"_r{i}").alias("row_count"), F.col(f"_d{i}").alias("distinct_rows")))
        sized.append(distinct.agg(*aggs).select(F.inline(F.array(*sizes))))
    return reduce(DataFrame.unionByName, sized)


def rating_fragment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row and distinct-row counts of every fragment of B1, B2 and B3."""
    return fragment_sizes(_ratings(spark, folder).select(*COLS))


# The scheme audits below audit rows split in the same job.  A fragment's
# membership test reads only the row's own rating, and every column group of
# B2 either keeps the rating or has no row range, so whether a row (or its
# projection) is held is a row-local expression.  Each audit is then one
# or two scans and a few aggregations, instead of materialising fragments and
# joining them back to the source.  Audits of fragments as stored use the
# fragment DataFrames instead (:func:`audit_fragment_store`).


def _hits(predicates: list[Column]) -> Column:
    """How many of ``predicates`` hold (NULL counts as not holding)."""
    total = F.lit(0)
    for p in predicates:
        total = total + F.when(p, 1).otherwise(0)
    return total


def _horizontal_hits(scheme: frag.HorizontalScheme) -> Column:
    return _hits([r.predicate(F.col(scheme.column)) for _, r in scheme.fragments])


def _b2_predicate(name: str) -> Column:
    f = next(f for f in frag.B2.fragments if f.name == name)
    return f.rows.predicate(F.col(frag.B2.column))


def _b2_value_held() -> Column:
    """A row's (movieid, rating) is in f1 or f3 (its (userid, movieid) is always in f2)."""
    return _b2_predicate("f1") | _b2_predicate("f3")


def _per_scheme(values: list[tuple[str, Column]], name: str) -> Column:
    """Array of (scheme, value) structs, one per scheme, for ``inline``."""
    return F.array(*[F.struct(F.lit(s).alias("scheme"), v.cast("long").alias(name)) for s, v in values])


def audit_completeness_of(df: DataFrame) -> DataFrame:
    """``(scheme, missing_rows)`` for B1, B2 and B3 over ``df``: one scan, no shuffle of rows."""
    src = df.select(*COLS)
    missing = [
        ("B1", F.sum(F.when(_horizontal_hits(frag.B1) == 0, 1).otherwise(0))),
        ("B2", F.sum(F.when(_b2_value_held(), 0).otherwise(1))),
        ("B3", F.sum(F.when(_horizontal_hits(frag.B3) == 0, 1).otherwise(0))),
    ]
    counted = src.agg(*[F.coalesce(v, F.lit(0)).alias(s) for s, v in missing])
    return counted.select(F.inline(_per_scheme([(s, F.col(s)) for s, _ in missing], "missing_rows")))


def audit_disjointness_of(df: DataFrame) -> DataFrame:
    """``(scheme, overlapping_rows)`` for B1, B2 and B3 over ``df``.

    Only rows held twice are shuffled (to count them as distinct rows).
    """
    src = df.select(*COLS)
    h1, h3 = _horizontal_hits(frag.B1), _horizontal_hits(frag.B3)
    twice = (
        src.where((h1 >= 2) | (h3 >= 2))
        .groupBy(*COLS)
        .agg(F.lit(1).alias("_one"))
        .agg(F.count(F.when(h1 >= 2, 1)).alias("B1"), F.count(F.when(h3 >= 2, 1)).alias("B3"))
    )
    horizontal = twice.select(F.inline(_per_scheme([("B1", F.col("B1")), ("B3", F.col("B3"))], "overlapping_rows")))
    both = _b2_predicate("f1") & _b2_predicate("f3")
    b2 = (
        src.where(both).select("movieid", "rating").distinct()
        .agg(F.count(F.lit(1)).cast("long").alias("overlapping_rows"))
        .select(F.lit("B2").alias("scheme"), "overlapping_rows")
    )
    return horizontal.unionByName(b2)


def _by_movie(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """``rows`` with the rows of a movie in one partition, and with a column ``_share``, the same in all of them.

    Only a movie with more than ``rows_per_task`` rows is dealt to several
    partitions: its users then have different shares.
    """
    counts = materialize(rows.groupBy("movieid").count())
    tasks = max(1, math.ceil((counts.agg(F.sum("count")).first()[0] or 0) / rows_per_task))
    crowded = counts.where(F.col("count") > rows_per_task).select(
        F.col("movieid").alias("_movie"), F.ceil(F.col("count") / rows_per_task).alias("_shares")
    )
    if crowded.isEmpty():
        return rows.withColumn("_share", F.lit(0)).repartition(tasks, "movieid")
    # A table has fewer crowded movies than tasks, so their list stays small.
    dealt = rows.join(F.broadcast(crowded), F.col("movieid").eqNullSafe(F.col("_movie")), "left")
    share = F.coalesce(F.pmod(F.xxhash64("userid"), F.col("_shares")), F.lit(0))
    return dealt.select(*rows.columns, share.alias("_share")).repartition(tasks, "movieid", "_share")


def audit_reconstruction_of(df: DataFrame, *, rows_per_task: int = AUDITED_ROWS_PER_TASK) -> DataFrame:
    """``(scheme, missing_rows, spurious_rows, reconstructs)`` for B1, B2 and B3.

    Works on the distinct rows.  A union rebuild holds exactly the distinct
    rows some fragment holds, so it invents nothing.  The B2 rebuild joins
    (userid, movieid) to (movieid, rating) on movieid: it has ``sum over
    movies of a * b`` rows, with ``a`` the movie's distinct users and ``b``
    its distinct held ratings, and a held distinct row is always among them.

    Rows are moved once, to their movie's partition (:func:`_by_movie`).  There
    each distinct row counts once for its user and once for its rating.
    """
    rows = _by_movie(df.select(*COLS), rows_per_task).distinct()
    halves = F.array(
        F.struct("userid", F.lit(None).alias("rating"), F.lit(False).alias("_rated")),
        F.struct(F.lit(None).alias("userid"), "rating", F.lit(True).alias("_rated")),
    )
    found = (
        rows.select("movieid", "_share", F.inline(halves))
        .groupBy("movieid", "_share", "userid", "rating", "_rated").agg(F.count(F.lit(1)).alias("_rows"))
        .groupBy("movieid", "rating", "_rated").agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_users"))
    )

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(F.col("_rated") & cond, F.col("_rows")).otherwise(0))

    held = F.coalesce(_b2_value_held(), F.lit(False))
    per_movie = found.groupBy("movieid").agg(
        rows_where(_horizontal_hits(frag.B1) == 0).alias("B1"),
        rows_where(_horizontal_hits(frag.B3) == 0).alias("B3"),
        rows_where(~held).alias("B2"),
        rows_where(held).alias("_held"),
        F.sum(F.when(~F.col("_rated"), F.col("_users"))).alias("_a"),
        F.count(F.when(F.col("_rated") & held, 1)).alias("_b"),
    )
    both = per_movie.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("B1", "B3", "B2", "_held")],
        F.coalesce(F.sum(F.when(F.col("movieid").isNotNull(), F.col("_a") * F.col("_b"))), F.lit(0)).alias("_size"),
    )
    per_scheme = F.array(*[
        F.struct(F.lit(s).alias("scheme"), F.col(s).cast("long").alias("missing_rows"), spurious.alias("spurious_rows"))
        for s, spurious in (
            ("B1", F.lit(0).cast("long")),
            ("B2", (F.col("_size") - F.col("_held")).cast("long")),
            ("B3", F.lit(0).cast("long")),
        )
    ])
    return both.select(F.inline(per_scheme)).withColumn(
        "reconstructs", (F.col("missing_rows") == 0) & (F.col("spurious_rows") == 0)
    )


def audit_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows that no fragment holds, per scheme."""
    return audit_completeness_of(_ratings(spark, folder))


def audit_disjointness(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows held by two fragments with the same columns, per scheme."""
    return audit_disjointness_of(_ratings(spark, folder))


def audit_reconstruction(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows lost and invented by each scheme's rebuild."""
    return audit_reconstruction_of(_ratings(spark, folder))


def store_all_fragments(source: DataFrame, folder: str) -> None:
    """Store B1 and B3 (one table each, partitioned by fragment) and the three B2 tables."""
    src = source.select(*COLS)
    for scheme in (frag.B1, frag.B3):
        store_row_fragments(src, scheme, f"{folder}/{scheme.name}")
    store_hybrid_fragments(src, frag.B2, f"{folder}/B2")


def audit_fragment_store(source: DataFrame, folder: str) -> DataFrame:
    """Audit the fragments stored under ``folder`` against ``source``, per scheme.

    Reads what :func:`store_all_fragments` wrote, so a lost partition or a
    faulty write shows here, where audits of freshly split rows cannot see
    it.  Returns ``(scheme, missing_rows, overlapping_rows, lost_rows,
    spurious_rows, reconstructs)``: source rows (repeats counted) no
    fragment holds, distinct rows held twice by fragments of the same
    columns, and distinct rows lost or invented by the scheme's rebuild.
    """
    spark = source.sparkSession
    src = source.select(*COLS)
    tagged = StructType([StructField("fragment", StringType())] + [src.schema[c] for c in COLS])
    schemes = (frag.B1, frag.B3)
    held = {
        f.name: read_snapshot(spark, f"{folder}/B2/{f.name}", schema=StructType([src.schema[c] for c in f.columns]))
        for f in frag.B2.fragments
    }
    # Source rows and all fragments that keep the user meet in one grouping by row.
    marks = ["source", "B1", "B3", "users"]

    def marked(rows: DataFrame, mark: str, value: Column) -> DataFrame:
        return rows.select(*COLS, *[(value if m == mark else F.lit(None)).cast("int").alias(m) for m in marks])

    parts = [marked(src, "source", F.lit(1))]
    for scheme in schemes:
        stored = read_snapshot(spark, f"{folder}/{scheme.name}", schema=tagged)
        place = F.array_position(F.array(*map(F.lit, scheme.names)), F.col("fragment"))
        parts.append(marked(stored, scheme.name, place))
    parts.append(marked(held["f2"].withColumn("rating", F.lit(None).cast(src.schema["rating"].dataType)), "users", F.lit(1)))
    rows = parted(reduce(DataFrame.unionByName, parts), ["userid", "movieid"]).groupBy(*COLS).agg(
        F.count("source").alias("n"), F.max("users").alias("users"),
        *[f(s.name).alias(f"{s.name}_{end}") for s in schemes for end, f in (("low", F.min), ("high", F.max))],
    )
    # Distinct (movieid, rating) pairs; as structs they also match where a part is null.
    values = materialize(
        held["f1"].withColumn("place", F.lit(1)).unionByName(held["f3"].withColumn("place", F.lit(3)))
        .groupBy(F.struct("movieid", "rating").alias("value"))
        .agg((F.min("place") < F.max("place")).alias("twice"))
    )
    rows = sized_join(
        rows.withColumn("value", F.struct("movieid", "rating")), values.select("value", F.lit(True).alias("valued")), ["value"], "left"
    )

    def rows_where(cond: Column) -> Column:
        return F.count(F.when(cond, 1))

    n, valued, counts = F.col("n"), F.coalesce("valued", F.lit(False)), []
    for s in schemes:
        low, high = F.col(f"{s.name}_low"), F.col(f"{s.name}_high")
        counts += [
            F.sum(F.when(low.isNull(), n).otherwise(0)).alias(f"{s.name}_missing"),
            rows_where(low < high).alias(f"{s.name}_twice"),
            rows_where((n > 0) & low.isNull()).alias(f"{s.name}_lost"),
            rows_where((n == 0) & low.isNotNull()).alias(f"{s.name}_spurious"),
        ]
    pairs = rows.groupBy("userid", "movieid").agg(
        *counts,
        F.coalesce(F.max("users"), F.lit(0)).cast("long").alias("user"),
        F.sum(n).alias("all"), F.sum(F.when(valued, n).otherwise(0)).alias("all_valued"),
        rows_where(n > 0).alias("distinct"), rows_where((n > 0) & valued).alias("distinct_valued"),
    )
    # A row is held by B2 if both its projections are.
    own = [f"{s.name}_{c}" for s in schemes for c in ("missing", "twice", "lost", "spurious")]
    movies = pairs.groupBy("movieid").agg(
        *[F.sum(c).alias(c) for c in own],
        F.sum(F.col("all") - F.col("user") * F.col("all_valued")).alias("B2_missing"),
        F.sum(F.col("distinct") - F.col("user") * F.col("distinct_valued")).alias("B2_lost"),
        F.sum(F.col("user") * F.col("distinct_valued")).alias("B2_held"),
        F.sum("user").alias("users"),
    )
    per_movie = values.groupBy(F.col("value.movieid").alias("movieid")).agg(F.count(F.lit(1)).alias("ratings"))
    # The rebuild joins each movie's users to its ratings.
    rebuilt = F.coalesce(F.col("users") * F.col("ratings"), F.lit(0))
    total = movies.join(per_movie, "movieid", "left").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in (*own, "B2_missing", "B2_lost")],
        F.coalesce(F.sum(rebuilt - F.col("B2_held")), F.lit(0)).alias("B2_spurious"),
    )
    twice = values.agg(F.count(F.when(F.col("twice"), 1)).alias("B2_twice"))
    columns = {"missing": "missing_rows", "twice": "overlapping_rows", "lost": "lost_rows", "spurious": "spurious_rows"}
    audits = F.array(*[
        F.struct(F.lit(s).alias("scheme"), *[F.col(f"{s}_{c}").cast("long").alias(name) for c, name in columns.items()])
        for s in ("B1", "B3", "B2")
    ])
    return total.crossJoin(twice).select(F.inline(audits)).withColumn(
        "reconstructs", (F.col("lost_rows") == 0) & (F.col("spurious_rows") == 0)
    )


def audit_stored_fragments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Completeness, disjointness and reconstruction of the stored fragments."""
    out = out or run_folder(spark, "stored_fragment_audit")
    source = _ratings(spark, folder)
    store_all_fragments(source, out)
    return audit_fragment_store(source, out)


def validate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings breaking the half-star scale or missing a value or time."""
    return rt.validate(_ratings(spark, folder))


def recommend_movies(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten movies for each user that the user has not rated, highest estimate first.

    The errors of the model and of guessing the mean, both on held-back
    ratings, are stored in the table ``errors`` under ``out``.
    """
    rows = _ratings(spark, folder)
    errors = recommendations.held_back_errors(materialize(recommendations.usable_ratings(rows)))
    write_table(errors, f"{out or run_folder(spark, 'recommend_movies')}/errors")
    return recommendations.recommend(rows)


def duplicate_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rows occurring more than once, with their number of copies."""
    return rt.duplicates(_ratings(spark, folder))


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_lines").select("line")


def rating_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line that does not parse, unchanged, with a reason."""
    return rt.rejected_lines(rt.parse_lines(_lines(spark, folder)))


def load_ratings(spark: SparkSession, path: str | list[str], table: str, out: str) -> DataFrame:
    """Load ``userid::movieid::rating::time`` text files into the table ``table``, without the times.

    Earlier rows of the table are replaced; its files go to a new folder below
    ``out``.  A malformed line fails the job and leaves the table as it was.
    """
    loaded = read_rating_text(spark, path).select(loaded_line(F.col("line")).alias("row"))
    return store_named(loaded.select(*[f"row.{c}" for c in COLS]), table, out)


def load_rating_lines(lines: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Parse raw lines into a stored ratings table and a stored quarantine.

    The parse runs once: every line with its parse result is staged, then
    split into the two stores.  Only rejected lines keep their raw text in
    the staged table (the quarantine needs it; typed rows do not), so the
    largest column is not written twice for good lines.  Returns both stored
    tables and the counts of good and bad lines.
    """
    spark = lines.sparkSession
    staged = f"{folder}/_parsed"
    parsed_lines = rt.parse_lines(lines)
    write_table(parsed_lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))), staged)
    parsed = read_snapshot(spark, staged)
    write_table(rt.good_ratings(parsed), f"{folder}/ratings")
    write_table(rt.rejected_lines(parsed), f"{folder}/quarantine")
    counts = parsed.agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("good"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad"),
    ).first()
    good = read_snapshot(spark, f"{folder}/ratings")
    bad = read_snapshot(spark, f"{folder}/quarantine")
    return good, bad, {"good": int(counts["good"]), "bad": int(counts["bad"])}


def parse_rating_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed ratings of the raw lines that parse; bad lines go to a quarantine."""
    out = out or run_folder(spark, "rating_lines")
    good, _, _ = load_rating_lines(_lines(spark, folder), out)
    return good


def fragment_study(lines: DataFrame, folder: str) -> DataFrame:
    """The whole ratings study over raw lines, storing every step under ``folder``.

    Load (quarantining bad lines), answer the five lookups on the table,
    store B1 as tables f1..f3 and rebuild it, replace them with B2, replace
    them with B3, rebuild B3 and answer the lookups from the B3 fragments.
    Returns ``(scheme, fragment, row_count)`` of every stored fragment.
    """
    spark = lines.sparkSession
    table, _, _ = load_rating_lines(lines, folder)
    table = table.select(*COLS)
    for name, (equals, above) in LOOKUPS.items():
        write_table(rt.select_rows(table, equals=equals, above=above), f"{folder}/lookups/{name}")
    sizes = []

    def store(scheme_name: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/fragments/{name}"
        write_table(df, path)
        stored = read_snapshot(spark, path)
        n = stored.count()
        sizes.append((scheme_name, name, n))
        return stored

    b1 = [store("B1", n, table.where(r.predicate(F.col("rating")))) for n, r in frag.B1.fragments]
    write_table(reduce(DataFrame.unionByName, b1).distinct(), f"{folder}/rebuilt/B1")
    for f in frag.B2.fragments:
        store("B2", f.name, frag.hybrid_fragment(table, frag.B2, f.name))
    b3 = {n: store("B3", n, table.where(r.predicate(F.col("rating")))) for n, r in frag.B3.fragments}
    write_table(reduce(DataFrame.unionByName, b3.values()).distinct(), f"{folder}/rebuilt/B3")
    tagged = reduce(DataFrame.unionByName, [df.select(F.lit(n).alias("fragment"), *COLS) for n, df in b3.items()])
    for name, (equals, above) in LOOKUPS.items():
        rng = frag.Range(above["rating"], False, None) if "rating" in above else None
        cond = rt.row_condition(equals=equals, above=above)
        answer = frag.query_fragments(tagged, frag.B3, cond, rng)
        write_table(answer, f"{folder}/fragment_lookups/{name}")
    return spark.createDataFrame(sizes, "scheme string, fragment string, row_count bigint")


def ratings_fragment_study(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Run the whole ratings study on the raw lines; report stored fragment sizes."""
    out = out or run_folder(spark, "ratings_study")
    return fragment_study(_lines(spark, folder), out)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_LOOKUP_SQL = "SELECT userid, movieid, rating FROM movie_ratings WHERE {cond}"
RATINGS_BY_USER_SQL = _LOOKUP_SQL.format(cond="userid = 7")
RATINGS_BY_USER_MOVIE_SQL = _LOOKUP_SQL.format(cond="userid = 8 AND movieid = 420")
RATINGS_BY_MOVIE_SQL = _LOOKUP_SQL.format(cond="movieid = 733")
RATINGS_BY_MOVIE_ABOVE_SQL = _LOOKUP_SQL.format(cond="movieid = 442 AND rating > 2.5")
RATINGS_ABOVE_SQL = _LOOKUP_SQL.format(cond="rating > 4")

_FRAGMENTS_SQL = """
SELECT 'f1' AS fragment, userid, movieid, rating FROM movie_ratings WHERE {f1}
UNION ALL SELECT 'f2', userid, movieid, rating FROM movie_ratings WHERE {f2}
UNION ALL SELECT 'f3', userid, movieid, rating FROM movie_ratings WHERE {f3}
"""
FRAGMENT_OVERLAPPING_SQL = _FRAGMENTS_SQL.format(f1="rating > 2 AND rating <= 3.5", f2="rating >= 3", f3="rating <= 3")
FRAGMENT_RANGES_SQL = _FRAGMENTS_SQL.format(f1="rating < 3", f2="rating > 2.5 AND rating <= 4", f3="rating > 4")
FRAGMENT_HYBRID_SQL = """
SELECT 'f1' AS fragment, CAST(NULL AS INTEGER) AS userid, movieid, rating FROM movie_ratings WHERE rating < 3
UNION ALL SELECT 'f2', userid, movieid, CAST(NULL AS FLOAT) FROM movie_ratings
UNION ALL SELECT 'f3', CAST(NULL AS INTEGER), movieid, rating FROM movie_ratings WHERE rating >= 3
"""
RECONSTRUCT_OVERLAPPING_SQL = f"SELECT DISTINCT userid, movieid, rating FROM ({FRAGMENT_OVERLAPPING_SQL})"
RECONSTRUCT_RANGES_SQL = f"SELECT DISTINCT userid, movieid, rating FROM ({FRAGMENT_RANGES_SQL})"
_B2_VALUES_SQL = "SELECT movieid, rating FROM movie_ratings WHERE rating < 3 OR rating >= 3"
RECONSTRUCT_HYBRID_SQL = f"""
SELECT DISTINCT u.userid, u.movieid, v.rating
FROM (SELECT userid, movieid FROM movie_ratings) u JOIN ({_B2_VALUES_SQL}) v ON u.movieid = v.movieid
"""
_FROM_RANGES_SQL = "SELECT DISTINCT userid, movieid, rating FROM (" + FRAGMENT_RANGES_SQL + ") WHERE {cond}"
FRAGMENTS_BY_USER_SQL = _FROM_RANGES_SQL.format(cond="userid = 7")
FRAGMENTS_BY_USER_MOVIE_SQL = _FROM_RANGES_SQL.format(cond="userid = 8 AND movieid = 420")
FRAGMENTS_BY_MOVIE_SQL = _FROM_RANGES_SQL.format(cond="movieid = 733")
FRAGMENTS_BY_MOVIE_ABOVE_SQL = _FROM_RANGES_SQL.format(cond="movieid = 442 AND rating > 2.5")
FRAGMENTS_ABOVE_SQL = _FROM_RANGES_SQL.format(cond="rating > 4")
WRITE_RATING_FRAGMENTS_SQL = FRAGMENT_RANGES_SQL
WRITE_HYBRID_FRAGMENTS_SQL = """
SELECT 'f1' AS fragment, CAST(COUNT(*) FILTER (WHERE rating < 3) AS BIGINT) AS row_count, 'movieid,rating' AS columns
FROM movie_ratings
UNION ALL SELECT 'f2', CAST(COUNT(*) AS BIGINT), 'userid,movieid' FROM movie_ratings
UNION ALL SELECT 'f3', CAST(COUNT(*) FILTER (WHERE rating >= 3) AS BIGINT), 'movieid,rating' FROM movie_ratings
"""
_ALL_FRAGMENTS_SQL = (
    "SELECT 'B1' AS scheme, * FROM (" + FRAGMENT_OVERLAPPING_SQL + ")"
    " UNION ALL SELECT 'B2', * FROM (" + FRAGMENT_HYBRID_SQL + ")"
    " UNION ALL SELECT 'B3', * FROM (" + FRAGMENT_RANGES_SQL + ")"
)
RATING_FRAGMENT_SIZES_SQL = f"""
WITH f AS ({_ALL_FRAGMENTS_SQL}),
names AS (SELECT * FROM (VALUES ('B1','f1'),('B1','f2'),('B1','f3'),('B2','f1'),('B2','f2'),('B2','f3'),
                                ('B3','f1'),('B3','f2'),('B3','f3')) t(scheme, fragment)),
n AS (SELECT scheme, fragment, COUNT(*) AS row_count FROM f GROUP BY scheme, fragment),
d AS (SELECT scheme, fragment, COUNT(*) AS distinct_rows
      FROM (SELECT DISTINCT scheme, fragment, userid, movieid, rating FROM f) GROUP BY scheme, fragment)
SELECT names.scheme, names.fragment, CAST(COALESCE(n.row_count, 0) AS BIGINT) AS row_count,
       CAST(COALESCE(d.distinct_rows, 0) AS BIGINT) AS distinct_rows
FROM names LEFT JOIN n USING (scheme, fragment) LEFT JOIN d USING (scheme, fragment)
"""
AUDIT_COMPLETENESS_SQL = f"""
WITH s AS (SELECT userid, movieid, rating FROM movie_ratings),
v AS ({_B2_VALUES_SQL})
SELECT 'B1' AS scheme, CAST(COUNT(*) AS BIGINT) AS missing_rows FROM s
WHERE NOT EXISTS (SELECT 1 FROM ({FRAGMENT_OVERLAPPING_SQL}) f
                  WHERE f.userid IS NOT DISTINCT FROM s.userid AND f.movieid IS NOT DISTINCT FROM s.movieid
                    AND f.rating IS NOT DISTINCT FROM s.rating)
UNION ALL
SELECT 'B2', CAST(COUNT(*) AS BIGINT) FROM s
WHERE NOT EXISTS (SELECT 1 FROM movie_ratings u WHERE u.userid IS NOT DISTINCT FROM s.userid
                    AND u.movieid IS NOT DISTINCT FROM s.movieid)
   OR NOT EXISTS (SELECT 1 FROM v WHERE v.movieid IS NOT DISTINCT FROM s.movieid
                    AND v.rating IS NOT DISTINCT FROM s.rating)
UNION ALL
SELECT 'B3', CAST(COUNT(*) AS BIGINT) FROM s
WHERE NOT EXISTS (SELECT 1 FROM ({FRAGMENT_RANGES_SQL}) f
                  WHERE f.userid IS NOT DISTINCT FROM s.userid AND f.movieid IS NOT DISTINCT FROM s.movieid
                    AND f.rating IS NOT DISTINCT FROM s.rating)
"""
AUDIT_DISJOINTNESS_SQL = f"""
SELECT 'B1' AS scheme, CAST(COUNT(*) AS BIGINT) AS overlapping_rows FROM (
  SELECT userid, movieid, rating FROM ({FRAGMENT_OVERLAPPING_SQL})
  GROUP BY userid, movieid, rating HAVING COUNT(DISTINCT fragment) > 1)
UNION ALL
SELECT 'B2', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT movieid, rating FROM ({FRAGMENT_HYBRID_SQL}) WHERE fragment IN ('f1', 'f3')
  GROUP BY movieid, rating HAVING COUNT(DISTINCT fragment) > 1)
UNION ALL
SELECT 'B3', CAST(COUNT(*) AS BIGINT) FROM (
  SELECT userid, movieid, rating FROM ({FRAGMENT_RANGES_SQL})
  GROUP BY userid, movieid, rating HAVING COUNT(DISTINCT fragment) > 1)
"""
AUDIT_RECONSTRUCTION_SQL = f"""
WITH s AS (SELECT DISTINCT userid, movieid, rating FROM movie_ratings),
r1 AS ({RECONSTRUCT_OVERLAPPING_SQL}), r2 AS ({RECONSTRUCT_HYBRID_SQL}), r3 AS ({RECONSTRUCT_RANGES_SQL}),
c AS (
  SELECT 'B1' AS scheme, (SELECT COUNT(*) FROM (SELECT * FROM s EXCEPT SELECT * FROM r1)) AS m,
         (SELECT COUNT(*) FROM (SELECT * FROM r1 EXCEPT SELECT * FROM s)) AS sp
  UNION ALL SELECT 'B2', (SELECT COUNT(*) FROM (SELECT * FROM s EXCEPT SELECT * FROM r2)),
         (SELECT COUNT(*) FROM (SELECT * FROM r2 EXCEPT SELECT * FROM s))
  UNION ALL SELECT 'B3', (SELECT COUNT(*) FROM (SELECT * FROM s EXCEPT SELECT * FROM r3)),
         (SELECT COUNT(*) FROM (SELECT * FROM r3 EXCEPT SELECT * FROM s)))
SELECT scheme, CAST(m AS BIGINT) AS missing_rows, CAST(sp AS BIGINT) AS spurious_rows,
       (m = 0 AND sp = 0) AS reconstructs FROM c
"""
AUDIT_STORED_FRAGMENTS_SQL = f"""
SELECT scheme, c.missing_rows, d.overlapping_rows, r.missing_rows AS lost_rows, r.spurious_rows, r.reconstructs
FROM ({AUDIT_COMPLETENESS_SQL}) c JOIN ({AUDIT_DISJOINTNESS_SQL}) d USING (scheme)
     JOIN ({AUDIT_RECONSTRUCTION_SQL}) r USING (scheme)
"""
DUPLICATE_RATINGS_SQL = """
SELECT userid, movieid, rating, rated_ts, CAST(COUNT(*) AS BIGINT) AS copies
FROM movie_ratings GROUP BY userid, movieid, rating, rated_ts HAVING COUNT(*) > 1
"""
VALIDATE_RATINGS_SQL = """
SELECT userid, movieid, rating, rated_ts, 'null_rating' AS problem FROM movie_ratings WHERE rating IS NULL
UNION ALL SELECT userid, movieid, rating, rated_ts, 'out_of_range' FROM movie_ratings
  WHERE rating IS NOT NULL AND (isnan(rating) OR rating < 0.5 OR rating > 5)
UNION ALL SELECT userid, movieid, rating, rated_ts, 'off_grid' FROM movie_ratings
  WHERE NOT isnan(rating) AND rating >= 0.5 AND rating <= 5
    AND CAST(rating AS DOUBLE) * 2 <> floor(CAST(rating AS DOUBLE) * 2)
UNION ALL SELECT userid, movieid, rating, rated_ts, 'null_time' FROM movie_ratings WHERE rated_ts IS NULL
"""
_PARSED_LINES_SQL = r"""
  body AS (SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS b
           FROM rating_lines),
  parts AS (SELECT b, string_split(b, '::') AS p FROM body),
  fields AS (SELECT b, len(p) AS n, trim(p[1], ' ') AS u, trim(p[2], ' ') AS m,
                    trim(p[3], ' ') AS r, trim(p[4], ' ') AS t FROM parts),
  good AS (
    SELECT CAST(u AS INTEGER) AS userid, CAST(m AS INTEGER) AS movieid, CAST(r AS FLOAT) AS rating,
           CAST(t AS INTEGER) AS rated_ts
    FROM fields
    WHERE n = 4 AND trim(b, ' ') <> ''
      AND regexp_full_match(u, '-?[0-9]+') AND TRY_CAST(u AS INTEGER) IS NOT NULL
      AND regexp_full_match(m, '-?[0-9]+') AND TRY_CAST(m AS INTEGER) IS NOT NULL
      AND regexp_full_match(r, '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(t, '-?[0-9]+') AND TRY_CAST(t AS INTEGER) IS NOT NULL)
"""
PARSE_RATING_LINES_SQL = f"WITH {_PARSED_LINES_SQL} SELECT * FROM good"
RATINGS_FRAGMENT_STUDY_SQL = f"""
WITH {_PARSED_LINES_SQL},
names AS (SELECT * FROM (VALUES ('B1','f1'),('B1','f2'),('B1','f3'),('B2','f1'),('B2','f2'),('B2','f3'),
                                ('B3','f1'),('B3','f2'),('B3','f3')) t(scheme, fragment)),
g AS (SELECT * FROM good),
c AS (
  SELECT 'B1' AS scheme, 'f1' AS fragment, COUNT(*) AS n FROM g WHERE rating > 2 AND rating <= 3.5
  UNION ALL SELECT 'B1', 'f2', COUNT(*) FROM g WHERE rating >= 3
  UNION ALL SELECT 'B1', 'f3', COUNT(*) FROM g WHERE rating <= 3
  UNION ALL SELECT 'B2', 'f1', COUNT(*) FROM g WHERE rating < 3
  UNION ALL SELECT 'B2', 'f2', COUNT(*) FROM g
  UNION ALL SELECT 'B2', 'f3', COUNT(*) FROM g WHERE rating >= 3
  UNION ALL SELECT 'B3', 'f1', COUNT(*) FROM g WHERE rating < 3
  UNION ALL SELECT 'B3', 'f2', COUNT(*) FROM g WHERE rating > 2.5 AND rating <= 4
  UNION ALL SELECT 'B3', 'f3', COUNT(*) FROM g WHERE rating > 4)
SELECT scheme, fragment, CAST(n AS BIGINT) AS row_count FROM c
"""
