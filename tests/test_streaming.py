"""Streams split over several files and restarted part-way equal the batch jobs."""

import os
from collections import Counter

import pyarrow.parquet as pq

from conftest import bag, data_dir
from tessera.operators import proximity as px
from tessera.operators import ratings as rt
from tessera.plans import planar, spatial
from tessera.session import read_table
from tessera.streaming import jobs


def _split(table: str, parts: int, source: str) -> list[str]:
    data = pq.read_table(os.path.join(data_dir(), f"{table}.parquet"))
    step = (data.num_rows + parts - 1) // parts
    staged = []
    for i in range(parts):
        # Beside the table, under a similar name, until it is published.
        path = os.path.join(source, f"{table}_{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        staged.append(path)
    return staged


def _publish(paths, table):
    folder = os.path.join(os.path.dirname(paths[0]), f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        os.replace(p, os.path.join(folder, os.path.basename(p)))


def _two_runs(spark, scratch_dir, table, run):
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    staged = _split(table, 3, source)
    _publish(staged[:2], table)
    first = run(jobs.table_stream(spark, source, table)).collect()
    _publish(staged[2:], table)
    second = run(jobs.table_stream(spark, source, table)).collect()
    return first, second


def test_points_per_rectangle_stream_survives_restart(spark, scratch_dir):
    rects = read_table(spark, data_dir(), "geo_rects")
    out = os.path.join(scratch_dir, "out")

    def run(stream):
        return jobs.points_per_rectangle_stream(stream, rects, out, f"{out}/_ck")

    first, second = _two_runs(spark, scratch_dir, "geo_points", run)
    expected = spatial.count_points_in_rectangles(read_table(spark, data_dir(), "geo_points"), rects)
    assert bag(second) == bag(expected.collect())
    assert sum(r.count_points for r in first) <= sum(r.count_points for r in second)


def test_close_pairs_stream_counts_pairs_across_batches(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    envelopes = planar.ingest(read_table(spark, data_dir(), "plane_envelopes"), planar.ENVELOPE_COLS,
                              planar.ENVELOPE_THRESHOLD, f"{out}/envelopes")

    def run(stream):
        return jobs.close_pairs_stream(stream, envelopes, out, f"{out}/_ck")

    _, second = _two_runs(spark, scratch_dir, "plane_points", run)
    points = planar.ingest(read_table(spark, data_dir(), "plane_points"), planar.POINT_COLS,
                           planar.POINT_THRESHOLD, f"{out}/batch_points")
    expected = px.count_close_pairs(px.contained_locations(points, envelopes, per_envelope=True)).first()
    assert second[0].close_pairs == expected.close_pairs
    stored = spark.read.parquet(f"{out}/count").first()
    assert stored.close_pairs == expected.close_pairs


def test_rating_lines_stream_keeps_every_line_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(stream):
        return jobs.rating_lines_stream(stream, out, f"{out}/_ck")

    _, second = _two_runs(spark, scratch_dir, "rating_lines", run)
    parsed = rt.parse_lines(read_table(spark, data_dir(), "rating_lines"))
    assert bag(second) == bag(rt.good_ratings(parsed).collect())
    quarantine = spark.read.parquet(f"{out}/quarantine").select("line", "reason").collect()
    assert Counter(r.line for r in quarantine) == Counter(r.line for r in rt.rejected_lines(parsed).collect())


def test_ingest_stream_appends_each_point_above_the_threshold_once(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def run(stream):
        return jobs.ingest_points_stream(stream, f"{out}/points", f"{out}/_ck")

    first, second = _two_runs(spark, scratch_dir, "plane_points", run)
    points = read_table(spark, data_dir(), "plane_points").select("x", "y")
    assert bag(second) == bag(points.where(px.all_above(["x", "y"], planar.POINT_THRESHOLD)).collect())
    assert 0 < len(first) < len(second)


def test_fragment_stream_equals_batch(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")

    def frags(stream):
        return jobs.ratings_to_fragments_stream(stream.select(*rt.RATING_COLS), f"{out}/f", f"{out}/_ckf")

    _, got = _two_runs(spark, scratch_dir, "movie_ratings", frags)
    from tessera.operators import fragments as frag

    ratings = read_table(spark, data_dir(), "movie_ratings")
    assert bag(got) == bag(frag.split_rows(ratings, frag.B3, list(rt.RATING_COLS)).collect())


def test_close_pairs_stream_finds_pairs_across_tiles_and_batches(spark, scratch_dir):
    import pyarrow as pa

    source = os.path.join(scratch_dir, "source")
    os.makedirs(os.path.join(source, "pts.parquet"))
    # Tiles are 128 units wide at radius 2: x = 639.5 and 640.5 lie in
    # neighbouring tiles, (700, 700) in a far one.
    batches = [
        [(639.5, 600.0), (700.0, 700.0)],
        [(640.5, 600.0), (640.5, 601.0), (639.5, 600.0)],
        [(641.9, 600.0), (700.5, 700.5)],
    ]
    for i, rows in enumerate(batches):
        table = pa.table({"x": [r[0] for r in rows], "y": [r[1] for r in rows]})
        pq.write_table(table, os.path.join(source, "pts.parquet", f"part_{i}.parquet"))
    envelopes = spark.createDataFrame([(501.0, 501.0, 999.0, 999.0)],
                                      "column_1 double, column_2 double, column_3 double, column_4 double")
    out = os.path.join(scratch_dir, "out")
    stream = jobs.table_stream(spark, source, "pts", max_files=1)
    got = jobs.close_pairs_stream(stream, envelopes, out, f"{out}/_ck").first()
    every = [p for rows in batches for p in rows]
    expected = px.count_close_pairs(px.locations(spark.createDataFrame(every, "x double, y double"))).first()
    assert got.close_pairs == expected.close_pairs > 0
    tiles = {r.tile for r in spark.read.parquet(f"{out}/locations").select("tile").distinct().collect()}
    assert {"4_4", "5_4", "5_5"} <= tiles
