"""Streaming jobs over append-only inputs, safe to stop and restart.

Inputs are read with the file stream source (part files added to the folder of
a Parquet table).  Outputs are exactly-once:

* single-output jobs use the file sink, whose commit log under the
  checkpoint makes a replayed batch invisible until committed;
* jobs with several outputs, or whose state lives in stored tables, use
  ``foreachBatch`` and write every batch to its own folder (``batch=<id>``),
  overwriting that folder when a batch is replayed after a stop, so a batch
  is counted once whatever happened before;
* the per-rectangle counts keep their state in Spark's state store and the
  complete result (one row per box) replaces the stored counts table each
  batch.

Each job runs with ``availableNow`` (process what has arrived, then stop)
unless a trigger is given, and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as frag
from tessera.operators import proximity as px
from tessera.operators import ratings as rt
from tessera.operators import search
from tessera.operators import spatial
from tessera.operators.containment import BOX, containment_join, plan_grid, usable_boxes
from tessera.plans import business, planar
from tessera.session import read_table, run_folder
from tessera.sources.writers import read_if_stored, read_snapshot, write_table


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int = 1000, schema=None) -> DataFrame:
    """Stream of the Parquet table ``name`` in ``folder``: one file, or a folder to which part files are added.

    At most ``max_files`` files make up a batch.  Without ``schema`` it is
    taken from the files present when the stream is defined.
    """
    if schema is None:
        schema = read_table(spark, folder, name).schema
    # Spark streams a table that is a single file only if its path is a
    # pattern; this one matches the exact name.
    path = f"{folder.rstrip('/')}/{name}[.]parquet"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(path)


def _run(writer, trigger: dict | None):
    query = writer.trigger(**(trigger or {"availableNow": True})).start()
    query.awaitTermination()
    return query


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


# ------------------------------------------------------------ file sinks


def ingest_points_stream(points: DataFrame, store: str, checkpoint: str, *, threshold: float = planar.POINT_THRESHOLD,
                         trigger: dict | None = None) -> DataFrame:
    """Append ``(x, y)`` rows above the threshold to the stored points table."""
    kept = points.select("x", "y").where(px.all_above(["x", "y"], threshold))
    _run(kept.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", store), trigger)
    return read_snapshot(points.sparkSession, store, schema=kept.schema)


def ratings_to_fragments_stream(rows: DataFrame, store: str, checkpoint: str, *,
                                scheme: frag.HorizontalScheme = frag.B3, trigger: dict | None = None) -> DataFrame:
    """Append each rating to every fragment it satisfies, partitioned by fragment."""
    tagged = frag.split_rows(rows, scheme, list(rt.RATING_COLS))
    writer = (
        tagged.writeStream.format("parquet")
        .partitionBy("fragment")
        .option("checkpointLocation", checkpoint)
        .option("path", store)
    )
    _run(writer, trigger)
    return read_snapshot(rows.sparkSession, store, schema=tagged.schema).select("fragment", *rt.RATING_COLS)


# ------------------------------------------------------- foreachBatch sinks


def business_by_city_stream(records: DataFrame, folder: str, checkpoint: str, *, city: str = business.CITY,
                            min_reviews: int = business.MIN_REVIEWS, trigger: dict | None = None) -> DataFrame:
    """Append city-search lines as text; the same rows are kept as Parquet for reading back.

    A line may contain newlines, so the text output cannot be split back
    into rows; the Parquet copy of each batch can.
    """
    spark = records.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = search.by_city(batch, city, min_reviews).persist()
        lines.write.mode("overwrite").text(_batch_path(f"{folder}/text", batch_id))
        lines.write.mode("overwrite").parquet(_batch_path(f"{folder}/rows", batch_id))
        lines.unpersist()

    _run(records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
    return read_if_stored(spark, f"{folder}/rows", "line string, batch int").select("line")


def rating_lines_stream(lines: DataFrame, folder: str, checkpoint: str, *, trigger: dict | None = None) -> DataFrame:
    """Parse arriving lines into a stored ratings table and a stored quarantine."""
    spark = lines.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = rt.parse_lines(batch.select("line")).persist()
        rt.good_ratings(parsed).write.mode("overwrite").parquet(_batch_path(f"{folder}/ratings", batch_id))
        rt.rejected_lines(parsed).write.mode("overwrite").parquet(_batch_path(f"{folder}/quarantine", batch_id))
        parsed.unpersist()

    _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
    schema = "userid int, movieid int, rating float, rated_ts int, batch int"
    return read_if_stored(spark, f"{folder}/ratings", schema).select(*rt.RATING_ROW)


# Stored locations are partitioned by square tiles this many radii wide, so
# a batch reads only the tiles around its own points.
TILE_RADII = 64
# Above this many tiles to read, a batch scans all earlier locations instead.
MAX_PRUNED_TILES = 10_000


def _tile(x: str, y: str, side: float):
    return F.concat_ws("_", F.floor(F.col(x) / side).cast("string"), F.floor(F.col(y) / side).cast("string"))


def close_pairs_stream(points: DataFrame, envelopes: DataFrame, folder: str, checkpoint: str, *,
                       threshold: float = planar.POINT_THRESHOLD, radius: float = planar.RADIUS,
                       trigger: dict | None = None) -> DataFrame:
    """Keep the close-pair count of contained points current as points arrive.

    Batch ``b`` stores the weighted locations of its contained points and
    the pairs it adds: pairs within the batch plus pairs between the batch
    and all earlier batches (read from their stored folders ``batch < b``).
    A replayed batch recomputes the same values against the same earlier
    batches and overwrites its own folders, so no pair is lost or counted
    twice.  The current count is the sum of the stored per-batch additions.

    Locations are stored partitioned by tiles ``TILE_RADII`` radii wide.  A
    close pair lies in one tile or in two neighbouring ones, so a batch reads
    earlier locations only from its own tiles and their neighbours; the scan
    is pruned by partition and does not grow with the whole history.
    """
    spark = points.sparkSession
    side = radius * TILE_RADII
    loc_schema = "x double, y double, w long, batch int, tile string"
    add_schema = "added long, batch int"

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.select("x", "y").where(px.all_above(["x", "y"], threshold))
        new = px.contained_locations(kept, envelopes, per_envelope=True).select(
            "x", "y", F.col("w").cast("long").alias("w")
        ).persist()
        offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                            for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        around = (
            new.select(F.floor(F.col("x") / side).alias("tx"), F.floor(F.col("y") / side).alias("ty"))
            .distinct()
            .select("tx", "ty", F.inline(offsets))
            .select(F.concat_ws("_", (F.col("tx") + F.col("dx")).cast("string"),
                                (F.col("ty") + F.col("dy")).cast("string")).alias("tile"))
            .distinct()
        )
        earlier = read_if_stored(spark, f"{folder}/locations", loc_schema).where(F.col("batch") < batch_id)
        if around.count() <= MAX_PRUNED_TILES:
            earlier = earlier.where(F.col("tile").isin([r["tile"] for r in around.collect()]))
        earlier = earlier.select("x", "y", "w")
        within = px.count_close_pairs(new, radius=radius).first()["close_pairs"]
        # Earlier batches grow without bound and the new batch is small, so the
        # earlier locations probe and the new batch is the (broadcast) target.
        across_pairs = px.close_location_pairs(earlier, new, radius=radius)
        across = across_pairs.agg(F.sum(F.col("aw") * F.col("bw")).alias("s")).first()["s"] or 0
        tiled = new.withColumn("tile", _tile("x", "y", side))
        tiled.repartition("tile").write.mode("overwrite").partitionBy("tile").parquet(
            _batch_path(f"{folder}/locations", batch_id)
        )
        spark.createDataFrame([(int(within) + int(across),)], "added long").write.mode("overwrite").parquet(
            _batch_path(f"{folder}/added", batch_id)
        )
        total = read_if_stored(spark, f"{folder}/added", add_schema).where(F.col("batch") <= batch_id)
        write_table(total.agg(F.coalesce(F.sum("added"), F.lit(0)).cast("long").alias("close_pairs")),
                    f"{folder}/count")
        new.unpersist()

    _run(points.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), trigger)
    added = read_if_stored(spark, f"{folder}/added", add_schema)
    return added.agg(F.coalesce(F.sum("added"), F.lit(0)).cast("long").alias("close_pairs"))


# ------------------------------------------------------------- stateful


def points_per_rectangle_stream(points: DataFrame, rects: DataFrame, folder: str, checkpoint: str, *,
                                trigger: dict | None = None) -> DataFrame:
    """Keep per-box strict-containment counts current as points arrive.

    The boxes are static and collapsed to one row per geometry with its
    multiplicity; the running sums per box live in the state store.  After
    each batch the complete counts (one row per box) replace the stored
    table.
    """
    spark = points.sparkSession
    boxes = spatial.boxes_from_corners(rects).groupBy(*BOX).agg(F.count(F.lit(1)).alias("_k"))
    plan = plan_grid(usable_boxes(boxes))
    valid = spatial.valid_points(points).select("longitude", "latitude")
    pairs = containment_join(valid, boxes, x="longitude", y="latitude", plan=plan, salt=False)
    counts = pairs.groupBy(*BOX).agg(F.sum("_k").cast("long").alias("count_points"))
    target = f"{folder}/counts"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    _run(writer, trigger)
    schema = "x1 double, y1 double, x2 double, y2 double, count_points long"
    return read_if_stored(spark, target, schema)


# ------------------------------------------------- jobs over a table folder


def stream_points_per_rectangle(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-box counts kept current while ``geo_points`` arrives as a stream."""
    out = out or run_folder(spark, "stream_points_per_rectangle")
    rects = read_table(spark, folder, "geo_rects")
    return points_per_rectangle_stream(table_stream(spark, folder, "geo_points"), rects, out, f"{out}/_checkpoint")


def stream_rating_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw rating lines parsed into stored ratings and a quarantine as they arrive."""
    out = out or run_folder(spark, "stream_rating_lines")
    return rating_lines_stream(table_stream(spark, folder, "rating_lines"), out, f"{out}/_checkpoint")


def stream_ratings_to_fragments(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Arriving ratings routed into the stored B3 fragments."""
    out = out or run_folder(spark, "stream_ratings_to_fragments")
    rows = table_stream(spark, folder, "movie_ratings").select(*rt.RATING_COLS)
    return ratings_to_fragments_stream(rows, f"{out}/fragments", f"{out}/_checkpoint")


def stream_ingest_points(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Arriving planar points above the threshold appended to the stored table."""
    out = out or run_folder(spark, "stream_ingest_points")
    return ingest_points_stream(table_stream(spark, folder, "plane_points"), f"{out}/points", f"{out}/_checkpoint")


def stream_business_by_city(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """City-search lines emitted as business records arrive."""
    out = out or run_folder(spark, "stream_business_by_city")
    return business_by_city_stream(table_stream(spark, folder, "business_records"), out, f"{out}/_checkpoint")


def stream_close_pairs_in_envelopes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Close-pair count of contained points kept current as planar points arrive."""
    out = out or run_folder(spark, "stream_close_pairs")
    envelopes = planar.ingest(read_table(spark, folder, "plane_envelopes"), planar.ENVELOPE_COLS,
                              planar.ENVELOPE_THRESHOLD, f"{out}/envelopes")
    points = table_stream(spark, folder, "plane_points")
    return close_pairs_stream(points, envelopes, out, f"{out}/_checkpoint")


__all__ = [
    "table_stream",
    "ingest_points_stream",
    "ratings_to_fragments_stream",
    "business_by_city_stream",
    "rating_lines_stream",
    "close_pairs_stream",
    "points_per_rectangle_stream",
]
