"""Fragmentation schemes, rebuilds, audits and fragment pruning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import fragments as frag
from tessera.plans import ratings as plans

SCHEMA = "userid int, movieid int, rating float, rated_ts int"


def _df(spark, rows):
    return spark.createDataFrame([r + (0,) for r in rows], SCHEMA)


def test_union_rebuild_removes_source_duplicates(spark):
    df = _df(spark, [(7, 1, 5.0), (7, 1, 5.0)])
    assert plans.rt.select_rows(df, equals={"userid": 7}).count() == 2
    tagged = frag.split_rows(df, frag.B3, plans.COLS)
    assert frag.query_fragments(tagged, frag.B3, tagged.userid == 7).count() == 1


def test_each_range_is_tested_on_its_own(spark):
    df = _df(spark, [(1, 1, 2.75), (1, 2, None), (1, 3, 3.0)])
    b3 = {(r.fragment, r.movieid) for r in frag.split_rows(df, frag.B3, plans.COLS).collect()}
    assert b3 == {("f1", 1), ("f2", 1), ("f1", 3), ("f2", 3)} - {("f1", 3)}
    b1 = sorted(r.fragment for r in frag.split_rows(df, frag.B1, plans.COLS).collect() if r.movieid == 3)
    assert b1 == ["f1", "f2", "f3"]
    assert frag.rebuild_union(frag.split_rows(df, frag.B1, plans.COLS)).where("movieid = 3").count() == 1


def test_audits_report_off_grid_overlap_and_null_loss(spark):
    df = _df(spark, [(1, 1, 2.75), (1, 2, None), (1, 3, 4.0)])
    missing = {r.scheme: r.missing_rows for r in plans.audit_completeness_of(df).collect()}
    overlap = {r.scheme: r.overlapping_rows for r in plans.audit_disjointness_of(df).collect()}
    assert missing == {"B1": 1, "B2": 1, "B3": 1}
    assert overlap["B3"] == 1 and overlap["B2"] == 0


def test_hybrid_rebuild_invents_rows_when_movieid_is_no_key(spark):
    df = _df(spark, [(1, 10, 2.0), (2, 10, 4.0)])
    rebuilt = plans.rebuild_hybrid(df)
    assert rebuilt.count() == 4
    audit = {r.scheme: (r.missing_rows, r.spurious_rows, r.reconstructs)
             for r in plans.audit_reconstruction_of(df).collect()}
    assert audit["B2"] == (0, 2, False)


def test_verdicts_on_half_star_data(spark):
    rows = [(u, m, ((m + u) % 10 + 1) / 2) for u in range(3) for m in range(20)]
    df = _df(spark, rows)
    complete = {r.scheme: r.missing_rows == 0 for r in plans.audit_completeness_of(df).collect()}
    disjoint = {r.scheme: r.overlapping_rows == 0 for r in plans.audit_disjointness_of(df).collect()}
    rebuilt = {r.scheme: r.reconstructs for r in plans.audit_reconstruction_of(df).collect()}
    assert complete == {"B1": True, "B2": True, "B3": True}
    assert disjoint == {"B1": False, "B2": True, "B3": True}
    assert rebuilt == {"B1": True, "B2": False, "B3": True}


def test_declared_ranges_pick_fragments():
    assert frag.B3.fragments_for(frag.Range(4.0, False, None)) == ["f3"]
    assert frag.B3.fragments_for(frag.Range(2.5, False, None)) == ["f1", "f2", "f3"]
    assert frag.B3.fragments_for(frag.Range(None, False, 2.0, True)) == ["f1"]


def test_stored_fragments_prune_partitions(spark, scratch_dir):
    df = _df(spark, [(1, 1, 1.0), (1, 2, 3.5), (1, 3, 4.5), (1, 4, 5.0)])
    stored = plans.store_row_fragments(df, frag.B3, f"{scratch_dir}/store")
    query = frag.query_fragments(stored, frag.B3, stored.rating > 4, frag.Range(4.0, False, None))
    plan = query._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fragment" in plan and "f3" in plan
    assert sorted(r.movieid for r in query.collect()) == [3, 4]
    # A new scheme stored at the same place replaces the old one.
    again = plans.store_row_fragments(df.where("movieid = 1"), frag.B3, f"{scratch_dir}/store")
    assert again.count() == 1


def test_fragment_sizes_include_empty_fragments(spark):
    df = _df(spark, [(1, 1, 1.0), (1, 1, 1.0)])
    sizes = {(r.scheme, r.fragment): (r.row_count, r.distinct_rows) for r in plans.fragment_sizes(
        df.select(*plans.COLS)).collect()}
    assert len(sizes) == 9
    assert sizes[("B3", "f1")] == (2, 1)
    assert sizes[("B3", "f3")] == (0, 0)
    assert sizes[("B2", "f2")] == (2, 1)


def test_stored_audit_sees_a_lost_partition(spark, scratch_dir):
    df = _df(spark, [(1, 1, 1.0), (1, 2, 3.5), (1, 3, 4.5), (2, 3, 4.5), (1, 3, 4.5), (3, 5, None)])
    plans.store_all_fragments(df, f"{scratch_dir}/good")
    good = {r.scheme: r for r in plans.audit_fragment_store(df, f"{scratch_dir}/good").collect()}
    assert good["B3"].missing_rows == 1 and good["B3"].reconstructs is False  # the NULL rating
    plans.store_all_fragments(df, f"{scratch_dir}/bad")
    b3 = spark.read.parquet(f"{scratch_dir}/good/B3").where("fragment <> 'f3'")
    b3.write.mode("overwrite").partitionBy("fragment").parquet(f"{scratch_dir}/bad/B3")
    bad = {r.scheme: r for r in plans.audit_fragment_store(df, f"{scratch_dir}/bad").collect()}
    assert bad["B3"].missing_rows == 1 + 3 and bad["B3"].lost_rows == 1 + 2
    assert bad["B1"] == good["B1"] and bad["B2"] == good["B2"]


def test_stored_audit_of_damaged_fragments_equals_the_general_operators(spark, scratch_dir):
    rows = [(u, m, r) for u in (1, 2, None) for m in (1, 2, None) for r in (1.0, 2.75, 3.0, 4.5, None, float("nan"))]
    df = _df(spark, rows + rows[:20] + [(5, 7, 2.0), (6, 8, 4.5)]).select(*plans.COLS)
    # The store is made from other rows, so that fragments both lack and invent some.
    plans.store_all_fragments(df.where("movieid is null or movieid < 8").unionByName(_df(spark, [(9, 1, 5.0), (9, 9, 2.0)]).select(*plans.COLS)), scratch_dir)
    spark.createDataFrame([(8, 4.5), (1, 1.0)], "movieid int, rating float").write.mode("append").parquet(f"{scratch_dir}/B2/f3")
    audit = plans.audit_fragment_store(df, scratch_dir)
    found = {r.scheme: (r.missing_rows, r.overlapping_rows, (r.lost_rows, r.spurious_rows)) for r in audit.collect()}
    expected = {}
    for name in ("B1", "B3"):
        tagged = spark.read.parquet(f"{scratch_dir}/{name}").select("fragment", *plans.COLS)
        expected[name] = (
            frag.missing_rows(df, {tuple(plans.COLS): tagged.drop("fragment")}).first()[0],
            frag.overlapping_rows(tagged, plans.COLS).first()[0],
            tuple(frag.reconstruction_counts_union(df.distinct(), frag.rebuild_union(tagged)).first()),
        )
    low, users, high = (spark.read.parquet(f"{scratch_dir}/B2/{f}") for f in ("f1", "f2", "f3"))
    values = low.unionByName(high)
    same = low.selectExpr("'f1' AS fragment", "*").unionByName(high.selectExpr("'f3' AS fragment", "*"))
    expected["B2"] = (
        frag.missing_rows(df, {("userid", "movieid"): users, ("movieid", "rating"): values}).first()[0],
        frag.overlapping_rows(same, ["movieid", "rating"]).first()[0],
        tuple(frag.reconstruction_counts_join(df, users, values, ["movieid"]).first()),
    )
    assert found == expected
    # All schemes are audited from one shuffle of the rows; the others move counts.
    assert audit._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4


def _general_audits(src):
    """The three audits computed from fragment DataFrames with the general operators."""
    cols = ["userid", "movieid", "rating"]
    src = src.select(*cols)
    users = frag.hybrid_fragment(src, frag.B2, "f2")
    values = frag.hybrid_fragment(src, frag.B2, "f1").unionByName(frag.hybrid_fragment(src, frag.B2, "f3"))
    out = {}
    for scheme in (frag.B1, frag.B3):
        tagged = frag.split_rows(src, scheme, cols)
        out[scheme.name] = (
            frag.missing_rows(src, {tuple(cols): tagged.drop("fragment")}).first()[0],
            frag.overlapping_rows(tagged, cols).first()[0],
            tuple(frag.reconstruction_counts_union(src.distinct(), frag.rebuild_union(tagged)).first()),
        )
    same = frag.split_hybrid(src, frag.B2).where("fragment in ('f1', 'f3')").select("fragment", "movieid", "rating")
    out["B2"] = (
        frag.missing_rows(src, {("userid", "movieid"): users, ("movieid", "rating"): values}).first()[0],
        frag.overlapping_rows(same, ["movieid", "rating"]).first()[0],
        tuple(frag.reconstruction_counts_join(src, users, values, ["movieid"]).first()),
    )
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(1, 3),
                          st.sampled_from([None, float("nan"), 0.5, 2.0, 2.5, 2.75, 3.0, 3.5, 4.0, 4.5, 5.0])),
                min_size=0, max_size=30))
def test_scheme_audits_equal_the_general_audits(spark, rows):
    df = _df(spark, rows)
    complete = {r.scheme: r.missing_rows for r in plans.audit_completeness_of(df).collect()}
    disjoint = {r.scheme: r.overlapping_rows for r in plans.audit_disjointness_of(df).collect()}
    rebuilt = {r.scheme: (r.missing_rows, r.spurious_rows) for r in plans.audit_reconstruction_of(df).collect()}
    got = {s: (complete[s], disjoint[s], rebuilt[s]) for s in ("B1", "B2", "B3")}
    assert got == _general_audits(df)


def test_reconstruction_audit_of_crowded_movies_equals_the_general_one(spark):
    values = [None, float("nan"), 0.5, 2.75, 3.0, 4.5]
    rows = [(u % 9, u % 2, values[u % 5]) for u in range(60)] + [(u, 7, values[u]) for u in range(6)] * 2
    df = _df(spark, [*rows, (None, 7, 3.0), (None, 7, None), (3, 8, 2.0)])
    expected = {scheme: found[2] for scheme, found in _general_audits(df).items()}
    for rows_per_task in (1, 10, 1000):
        audit = plans.audit_reconstruction_of(df, rows_per_task=rows_per_task).collect()
        assert {r.scheme: (r.missing_rows, r.spurious_rows) for r in audit} == expected


def test_reconstruction_audit_keeps_rows_without_a_movie(spark):
    rows = [(1, None, 2.0), (2, None, 4.0), (2, None, None), (1, 5, 3.0)]
    for rows_per_task in (1, 1000):
        audit = plans.audit_reconstruction_of(_df(spark, rows), rows_per_task=rows_per_task).where("scheme = 'B1'")
        assert [tuple(r) for r in audit.collect()] == [("B1", 1, 0, False)]


def test_reconstruction_audit_moves_rows_once(spark):
    audit = plans.audit_reconstruction_of(_df(spark, [(1, 1, 2.0), (1, 2, 4.0), (2, 2, 4.0)]), rows_per_task=2)
    plan = audit._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
