"""Occupancy: filter detections, assign them to polygon zones and count
people per frame and zone.

The zone test is a spatial theta join: each detection meets only the zones
of its own camera (an equi-join on ``camera_id``), then a bounding-box test
and an exact point-in-polygon test written as array expressions.  The zone
dimension is broadcast after a size check.  Frames and detections meet once,
by a shuffle on ``frame_id``, and every later step (dedupe, zone join,
counting, pivot) reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdline.functions.zones import contains_point, polygon_edges
from crowdline.operators.joins import small_side
from crowdline.schemas import TWELVE_ZONES, zone_number

DETECTION_COLUMNS = ("frame_id", "class_id", "confidence", "x1", "y1", "x2", "y2")
CORNERS = ("x1", "y1", "x2", "y2")
PERSON_CLASS = 0
MIN_CONFIDENCE = 0.5


def filter_detections(dets: DataFrame, class_id: int = PERSON_CLASS,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Keep detections of ``class_id`` with confidence strictly above the
    threshold (a null confidence fails)."""
    return dets.where((F.col("class_id") == class_id) & (F.col("confidence") > min_confidence))


def has_box(prefix: str = "") -> F.Column:
    cond = F.lit(True)
    for c in CORNERS:
        cond = cond & F.col(prefix + c).isNotNull()
    return cond


def zone_shapes(zones: DataFrame) -> DataFrame:
    """Distinct zones with their edges and bounding box, ready to broadcast."""
    z = zones.dropDuplicates(["camera_id", "id_zone"])
    xs = F.transform("polygon", lambda v: v["x"])
    ys = F.transform("polygon", lambda v: v["y"])
    return z.select("camera_id", "id_zone", polygon_edges(F.col("polygon")).alias("_edges"),
                    F.array_min(xs).alias("_minx"), F.array_max(xs).alias("_maxx"),
                    F.array_min(ys).alias("_miny"), F.array_max(ys).alias("_maxy"))


def with_anchor(df: DataFrame) -> DataFrame:
    """Add the bottom-centre anchor ``(_px, _py)``: clipped to the frame of
    the row's camera (``width``, ``height``), then rounded up to pixels."""
    cx = (F.col("x1") + F.col("x2")) / 2
    px = F.ceil(F.least(F.greatest(cx, F.lit(0.0)), F.col("width").cast("double"))).cast("long")
    py = F.ceil(F.least(F.greatest(F.col("y2"), F.lit(0.0)), F.col("height").cast("double"))).cast("long")
    return df.withColumn("_px", px).withColumn("_py", py)


def inside_zone() -> F.Column:
    """The anchor lies in the zone's bounding box and polygon."""
    px, py = F.col("_px"), F.col("_py")
    in_box = px.between(F.col("_minx"), F.col("_maxx")) & py.between(F.col("_miny"), F.col("_maxy"))
    return F.coalesce(in_box & contains_point(F.col("_edges"), px, py), F.lit(False))


def _cameras(cameras: DataFrame) -> DataFrame:
    return small_side(cameras.select("camera_id", "width", "height"))


def assign_zones(dets: DataFrame, frames: DataFrame, zones: DataFrame, cameras: DataFrame) -> DataFrame:
    """Pair each boxed detection of a known frame with every zone of its
    camera that contains its anchor.  Repeated detections stay repeated."""
    d = dets.where(has_box()).join(frames.select("frame_id", "camera_id"), "frame_id")
    d = with_anchor(d.join(_cameras(cameras), "camera_id"))
    z = small_side(zone_shapes(zones))
    pairs = d.join(z, "camera_id").where(inside_zone())
    return pairs.select(*DETECTION_COLUMNS, "camera_id", "id_zone")


def _frame_detections(frames: DataFrame, dets: DataFrame, cameras: DataFrame) -> DataFrame:
    """Each frame with its counted detections (distinct rows), or one row of
    nulls when none counts."""
    counted = filter_detections(dets).where(has_box())
    f = frames.select("frame_id", "camera_id", "time")
    joined = f.join(counted, "frame_id", "left")
    distinct = joined.dropDuplicates(["frame_id", "camera_id", "time", *DETECTION_COLUMNS[1:]])
    return with_anchor(distinct.join(_cameras(cameras), "camera_id", "left"))


def frame_zone_counts(frames: DataFrame, dets: DataFrame, zones: DataFrame, cameras: DataFrame,
                      how: str = "inner") -> DataFrame:
    """Long counts: one row per frame and zone of its camera, 0 when empty.

    With ``how='left'`` a frame whose camera has no zone keeps one row with
    null ``id_zone``.
    """
    fd = _frame_detections(frames, dets, cameras)
    z = small_side(zone_shapes(zones))
    fz = fd.join(z, "camera_id", how)
    counted = F.col("class_id").isNotNull() & inside_zone()
    return (fz.groupBy("frame_id", "camera_id", "time", "id_zone")
              .agg(F.count(F.when(counted, 1)).alias("count")))


def pivot_counts(long_counts: DataFrame, zones=TWELVE_ZONES) -> DataFrame:
    """Wide readings from long counts: ``zone_N`` is null when the frame's
    camera has no zone N."""
    return long_counts.groupBy("frame_id", "camera_id", "time").agg(
        *[F.max(F.when(F.col("id_zone") == zone_number(z), F.col("count"))).alias(z) for z in zones])


def frame_occupancy(frames: DataFrame, dets: DataFrame, zones: DataFrame, cameras: DataFrame,
                    wide_zones=TWELVE_ZONES) -> DataFrame:
    """One wide reading per frame: people counted in each zone of its camera."""
    return pivot_counts(frame_zone_counts(frames, dets, zones, cameras, how="left"), wide_zones)


def people_cells(frames: DataFrame, dets: DataFrame, zones: DataFrame, cameras: DataFrame,
                 cell: int = 120) -> DataFrame:
    """People per square of ``cell`` pixels of each camera's frame, and how many
    of them stand in no zone.

    All zones of a camera meet a person in one row, so someone in several zones
    counts once.
    """
    people = _frame_detections(frames, dets, cameras).where(F.col("class_id").isNotNull() & F.col("width").isNotNull())
    shapes = small_side(zone_shapes(zones).where(F.col("_edges").isNotNull())
                        .groupBy("camera_id").agg(F.collect_list("_edges").alias("_zones")))
    unzoned = ~F.coalesce(F.exists("_zones", lambda edges: contains_point(edges, F.col("_px"), F.col("_py"))),
                          F.lit(False))
    return (people.join(shapes, "camera_id", "left")
            .groupBy("camera_id", F.floor(F.col("_px") / cell).cast("int").alias("cell_x"),
                     F.floor(F.col("_py") / cell).cast("int").alias("cell_y"))
            .agg(F.count("*").alias("n_people"), F.count_if(unzoned).alias("n_unzoned")))


def detection_problems(dets: DataFrame, frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Merged detection rows failing a check, with ``copies`` and the sorted
    list of failed checks."""
    merged = dets.groupBy(*DETECTION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    known = frames.select("frame_id", "camera_id").join(_cameras(cameras), "camera_id", "left")
    m = merged.join(known, "frame_id", "left")
    outside = ((F.col("x1") < 0) | (F.col("y1") < 0) | (F.col("x2") > F.col("width"))
               | (F.col("y2") > F.col("height")))
    checks = [
        F.when(F.col("camera_id").isNull(), F.lit("unknown_frame")),
        F.when(~has_box(), F.lit("no_box")),
        F.when(F.col("camera_id").isNotNull() & has_box() & F.coalesce(outside, F.lit(False)),
               F.lit("outside_frame")),
        F.when(F.col("confidence").isNull(), F.lit("no_confidence")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    ]
    reasons = F.array_sort(F.filter(F.array(*checks), lambda c: c.isNotNull()))
    return (m.select(*DETECTION_COLUMNS, "copies", reasons.alias("reasons"))
             .where(F.size("reasons") > 0))
