"""Object detection on frame pictures.

A detector holds one window of weights per class.  Each window slides over the
picture, and its score at a place is the weighted sum of the pixels under it plus
the class's bias, so flat ground scores far below zero and the shape it was made
for above.  Windows may stick out of the picture by half, for objects cut by its
edge.

Only that sum runs in Python, over Arrow batches of pictures.  Choosing among
overlapping windows, scaling to frame pixels and everything after it are Spark
expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdline.operators import spatial
from crowdline.operators.joins import small_side

# Two windows show the same object when they share this much of the smaller one.
SAME_OBJECT = 0.5

WINDOW = "struct<score: double, class_id: int, x: int, y: int, width: int, height: int>"
SCAN_SCHEMA = ("frame_id long, camera_id long, time timestamp, problem string, picture_width int, "
               f"picture_height int, windows array<{WINDOW}>")
# Windows whose pixels are laid out side by side at the same time.
WINDOWS_AT_ONCE = 50_000
# Pictures that a Python worker holds at the same time.
PICTURES_AT_ONCE = 64

# Binary greyscale pictures: a header, then one byte per pixel.
_HEADER = re.compile(rb"P5\s(\d{1,5})\s(\d{1,5})\s255\s")


def read_picture(data: bytes | None) -> tuple[np.ndarray | None, str | None]:
    """The pixels of a picture, or what is wrong with it."""
    if not data:
        return None, "no picture"
    header = _HEADER.match(data)
    if not header:
        return None, "unknown format"
    width, height = int(header[1]), int(header[2])
    if not width * height or len(data) - header.end() < width * height:
        return None, "cut short"
    pixels = np.frombuffer(data, np.uint8, width * height, header.end())
    return pixels.reshape(height, width), None


def find_windows(pixels: np.ndarray, weights: np.ndarray, bias: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores above zero, with the left and upper edge of their windows."""
    height, width = weights.shape
    up, left = height // 2, width // 2
    padded = np.pad(pixels.astype(np.float32), ((up, up), (left, left)), mode="edge")
    if padded.shape[0] < height or padded.shape[1] < width:
        return np.array([]), np.array([], int), np.array([], int)
    windows = np.lib.stride_tricks.sliding_window_view(padded, weights.shape)
    flat = weights.reshape(-1).astype(np.float32)
    rows = max(WINDOWS_AT_ONCE // windows.shape[1], 1)
    # Whole numbers of this size are exact in single precision.
    scores = np.concatenate([windows[top:top + rows].reshape(-1, weights.size) @ flat
                             for top in range(0, len(windows), rows)]) + np.float32(bias)
    y, x = np.divmod(np.flatnonzero(scores > 0), windows.shape[1])
    return scores[scores > 0], x - left, y - up


@contextmanager
def few_pictures_at_once(spark: SparkSession) -> Iterator[None]:
    """Actions run inside get pictures to their Python workers in small batches.
    By default, Spark hands over thousands of rows at once, however large."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, PICTURES_AT_ONCE)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def scan_pictures(frames: DataFrame, detector: DataFrame) -> DataFrame:
    """Per frame, every window with a score above zero, or the ``problem`` that
    keeps its ``picture`` from being read.

    ``detector`` has a row per class, a table of fixed size that all tasks get.
    Scores are given as multiples of the class's bias, so that classes compare.
    Run the scan under ``few_pictures_at_once``.
    """
    classes = [(row.class_id, np.array(row.weights).reshape(row.height, row.width), row.bias)
               for row in detector.collect()]
    window = pa.struct([("score", pa.float64()), ("class_id", pa.int32()), ("x", pa.int32()), ("y", pa.int32()),
                        ("width", pa.int32()), ("height", pa.int32())])
    added = [("problem", pa.string()), ("picture_width", pa.int32()), ("picture_height", pa.int32()),
             ("windows", pa.list_(window))]

    def scan(picture: bytes | None) -> dict:
        pixels, problem = read_picture(picture)
        if problem:
            return {"problem": problem}
        found = []
        for class_id, weights, bias in classes:
            for score, x, y in zip(*(a.tolist() for a in find_windows(pixels, weights, bias)), strict=True):
                found.append({"score": score / abs(bias or 1), "class_id": class_id, "x": x, "y": y,
                              "width": weights.shape[1], "height": weights.shape[0]})
        return {"picture_width": pixels.shape[1], "picture_height": pixels.shape[0], "windows": found}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["frame_id", "camera_id", "time"]
        for batch in batches:
            for start in range(0, batch.num_rows, PICTURES_AT_ONCE):
                part = batch.slice(start, PICTURES_AT_ONCE)
                rows = [scan(picture.as_py()) for picture in part["picture"]]
                yield pa.RecordBatch.from_arrays(
                    [*(part[name] for name in names), *(pa.array([row.get(name) for row in rows], kind) for name, kind in added)],
                    names=[*names, *(name for name, _ in added)])
        # Workers live on for later tasks; give back what this one's batches took.
        pa.default_memory_pool().release_unused()

    return frames.select("frame_id", "camera_id", "time", "picture").mapInArrow(run, SCAN_SCHEMA)


def _overlap(a: Column, b: Column) -> Column:
    """The share of the smaller window that lies in the other one."""
    across = F.least(a["x"] + a["width"], b["x"] + b["width"]) - F.greatest(a["x"], b["x"])
    down = F.least(a["y"] + a["height"], b["y"] + b["height"]) - F.greatest(a["y"], b["y"])
    smaller = F.least(a["width"] * a["height"], b["width"] * b["height"])
    return F.greatest(across, F.lit(0)) * F.greatest(down, F.lit(0)) / smaller


def best_windows(windows: Column, same_object: float = SAME_OBJECT) -> Column:
    """One window per object: the best one stands, and those that overlap it go."""
    ranked = F.reverse(F.array_sort(windows))
    return F.aggregate(
        ranked, F.array().cast(f"array<{WINDOW}>"),
        lambda kept, window: F.when(F.exists(kept, lambda k: _overlap(k, window) >= same_object), kept)
        .otherwise(F.concat(kept, F.array(window))))


def scanned_detections(scanned: DataFrame, cameras: DataFrame) -> DataFrame:
    """Boxes in frame pixels for scanned pictures, in the form of ``detections``.
    A score of zero is a confidence of a half."""
    sizes = small_side(cameras.select("camera_id", "width", "height"))
    boxes = scanned.where(F.col("problem").isNull()).join(sizes, "camera_id").select(
        "frame_id", (F.col("width") / F.col("picture_width")).alias("across"),
        (F.col("height") / F.col("picture_height")).alias("down"), F.explode(best_windows(F.col("windows"))).alias("b"))
    return boxes.select(
        "frame_id", "b.class_id", (1 / (1 + F.exp(-F.col("b.score")))).alias("confidence"),
        (F.col("b.x") * F.col("across")).alias("x1"), (F.col("b.y") * F.col("down")).alias("y1"),
        ((F.col("b.x") + F.col("b.width")) * F.col("across")).alias("x2"),
        ((F.col("b.y") + F.col("b.height")) * F.col("down")).alias("y2"))


def broken_pictures(scanned: DataFrame) -> DataFrame:
    """Frames whose picture could not be read, with the reason."""
    return scanned.where(F.col("problem").isNotNull()).select("frame_id", "camera_id", "time", "problem")


def picture_readings(scanned: DataFrame, zones: DataFrame, cameras: DataFrame) -> DataFrame:
    """One wide reading per readable picture: people per zone.  A broken picture
    shows neither people nor their absence, so it gives no reading."""
    frames = scanned.where(F.col("problem").isNull()).select("frame_id", "camera_id", "time")
    return spatial.frame_occupancy(frames, scanned_detections(scanned, cameras), zones, cameras)
