"""Detection on pictures that the tests paint, and the jobs from pictures to stores."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from crowdline.operators import inference
from crowdline.plans import video
from crowdline.streaming import jobs
from tests.conftest import data_dir

# Made up for the test: one shape per class, lit where its weights are positive.
SHAPES = {0: np.array([[0, 1, 0], [1, 1, 1], [0, 1, 0], [1, 0, 1]]), 1: np.array([[1, 1, 1, 1, 1], [1, 0, 0, 0, 1]])}
CAMERAS = "camera_id long, code string, width int, height int"
FRAMES = "frame_id long, camera_id long, time timestamp, picture binary"


def weights_of(shape):
    return np.where(shape == 1, (shape == 0).sum(), -(shape == 1).sum())


@pytest.fixture(scope="module")
def detector(spark):
    rows = []
    for class_id, shape in SHAPES.items():
        weights = weights_of(shape)
        # Half of what a shape scores that is 100 brighter than its ground.
        bias = -int(weights[weights > 0].sum() * 50)
        rows.append((class_id, *shape.shape, weights.reshape(-1).tolist(), bias))
    return spark.createDataFrame(rows, "class_id int, height int, width int, weights array<int>, bias long")


def picture(*objects, width=40, height=30, contrast=100):
    """A picture with (class, x, y) objects on uneven ground."""
    pixels = 50 + np.arange(width * height).reshape(height, width) % 3
    for class_id, x, y in objects:
        for row, column in np.argwhere(SHAPES[class_id]):
            if 0 <= y + row < height and 0 <= x + column < width:
                pixels[y + row, x + column] += contrast
    return f"P5\n{width} {height}\n255\n".encode() + pixels.astype(np.uint8).tobytes()


def detected(spark, detector, *pictures):
    frames = spark.createDataFrame([(i, 1, None, p) for i, p in enumerate(pictures)], FRAMES)
    cameras = spark.createDataFrame([(1, "cam-0001", 400, 600)], CAMERAS)
    scanned = inference.scan_pictures(frames, detector).cache()
    boxes = defaultdict(list)
    for r in inference.scanned_detections(scanned, cameras).collect():
        boxes[r.frame_id].append((r.class_id, r.x1, r.y1, r.x2, r.y2))
    return {i: sorted(b) for i, b in boxes.items()}, {r.frame_id: r.problem for r in inference.broken_pictures(scanned).collect()}


def test_planted_objects_are_found_in_frame_pixels(spark, detector):
    boxes, broken = detected(spark, detector, picture((0, 5, 7), (1, 20, 10), (0, 30, 25)), picture(), picture((0, 9, 9), contrast=30))
    # The frame is 10 times as wide and 20 times as high as its picture.
    assert boxes == {0: [(0, 50, 140, 80, 220), (0, 300, 500, 330, 580), (1, 200, 200, 250, 240)]}
    assert not broken


def test_overlapping_and_cut_objects(spark, detector):
    boxes, _ = detected(spark, detector, picture((0, 5, 5), (0, 7, 5)), picture((1, -1, 12)))
    # The legs of both together also look like the other class.
    assert [b for b in boxes[0] if b[0] == 0] == [(0, 50, 100, 80, 180), (0, 70, 100, 100, 180)]
    assert boxes[1] == [(1, -10, 240, 40, 280)]


def test_broken_pictures_give_no_boxes_and_are_reported(spark, detector):
    whole = picture((0, 5, 7))
    boxes, broken = detected(spark, detector, None, b"", whole[:-1], b"GIF89a", b"P5\n0 0\n255\n", whole, picture(width=1, height=1))
    assert broken == {0: "no picture", 1: "no picture", 2: "cut short", 3: "unknown format", 4: "cut short"}
    assert boxes == {5: [(0, 50, 140, 80, 220)]}


def test_large_pictures_are_scanned_in_strips(monkeypatch):
    pixels, problem = inference.read_picture(picture((0, 5, 7), (0, 25, 20)))
    assert problem is None
    weights = weights_of(SHAPES[0])
    whole = inference.find_windows(pixels, weights, -100)
    monkeypatch.setattr(inference, "WINDOWS_AT_ONCE", 100)
    for a, b in zip(whole, inference.find_windows(pixels, weights, -100), strict=True):
        assert a.tolist() == b.tolist()


def test_pictures_are_scanned_a_few_at_a_time(spark, detector, monkeypatch):
    frames = spark.createDataFrame([], FRAMES)
    monkeypatch.setattr(type(frames), "mapInArrow", lambda self, run, schema: run)
    scan, n = inference.scan_pictures(frames, detector), 150
    batch = pa.RecordBatch.from_pydict({"frame_id": list(range(n)), "camera_id": [1] * n, "time": [None] * n,
                                        "picture": [picture((0, 5, 7))] * n})
    parts = list(scan(iter([batch])))
    assert max(part.num_rows for part in parts) <= 64
    assert [i for part in parts for i in part["frame_id"].to_pylist()] == list(range(n))


def batch_sizes(frames, detector):
    """In place of a scan: the number of pictures that came with each one, as its frame id."""
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"frame_id": [batch.num_rows] * batch.num_rows})

    sizes = frames.mapInArrow(run, "frame_id long")
    return sizes.selectExpr("frame_id", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in (
        ("camera_id", "long"), ("time", "timestamp"), ("problem", "string"), ("picture_width", "int"),
        ("picture_height", "int"), ("windows", f"array<{inference.WINDOW}>"))))


@pytest.fixture
def many_pictures(spark, detector, tmp_path):
    rows = [(i, 1, None, picture((0, 5, 7))) for i in range(150)]
    spark.createDataFrame(rows, FRAMES).coalesce(1).write.parquet(f"{tmp_path}/video_frames.parquet")
    detector.write.parquet(f"{tmp_path}/detector.parquet")
    return str(tmp_path)


def test_workers_get_a_few_pictures_at_a_time(spark, many_pictures, monkeypatch):
    monkeypatch.setattr(inference, "scan_pictures", batch_sizes)
    scanned = video._scanned(spark, many_pictures, f"{many_pictures}/out")
    assert scanned.count() == 150
    assert scanned.agg({"frame_id": "max"}).first()[0] <= 64


def test_stream_and_batch_find_the_same_objects(spark):
    root = data_dir("odd")
    batch, stream = video.detect_objects(spark, root), video.stream_detect_objects(spark, root)
    assert batch.columns == stream.columns
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))
    assert batch.count() > 0
