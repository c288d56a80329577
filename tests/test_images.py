"""Image table jobs on small PNG files the test writes (made-up pixel patterns)."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tessera.images import pipeline
from tessera.images.png import decode_png, decode_pngs
from tessera.ml import dense
from tessera.plans import pictures


def _png(rgb: np.ndarray) -> bytes:
    h, w, _ = rgb.shape
    raw = b"".join(b"\x00" + rgb[i].tobytes() for i in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _tree(root):
    # A red image and a blue one for training, one green image for testing, plus a non-image file.
    colours = {("train", "cat", "a.png"): (255, 0, 0), ("train", "dog", "b.png"): (0, 0, 255),
               ("test", "cat", "c.png"): (0, 255, 0)}
    for (split, label, name), c in colours.items():
        folder = root / split / label
        folder.mkdir(parents=True, exist_ok=True)
        img = np.zeros((20, 30, 3), dtype=np.uint8)
        img[:, :] = c
        img[0, 0] = (255, 255, 255)
        (folder / name).write_bytes(_png(img))
    (root / "train" / "cat" / "notes.txt").write_text("not an image")


def test_scan_prepare_augment_extract(spark, tmp_path):
    _tree(tmp_path)
    images = pipeline.scan_labelled_images(spark, str(tmp_path))
    rows = {r.path.rsplit("/", 1)[-1]: r for r in images.collect()}
    assert set(rows) == {"a.png", "b.png", "c.png"}
    assert (rows["a.png"].split, rows["a.png"].label, rows["a.png"].height, rows["a.png"].width) == ("train", "cat", 20, 30)

    prepared = pipeline.prepare_images(images, (15, 10)).collect()
    red = next(r for r in prepared if r.path.endswith("a.png"))
    px = np.array(red.pixels).reshape(15, 10, 3)
    assert red.height == 15 and red.width == 10 and px[5, 5].tolist() == [1.0, 0.0, 0.0]  # RGB order, scaled
    assert px[0, 0].tolist() == [1.0, 1.0, 1.0]

    prep_df = pipeline.prepare_images(images, (15, 10))
    aug1 = pipeline.augment_images(prep_df, copies=3, seed=1).orderBy("path", "copy").collect()
    aug2 = pipeline.augment_images(prep_df.repartition(3), copies=3, seed=1).orderBy("path", "copy").collect()
    assert len(aug1) == 6 and {r.split for r in aug1} == {"train"}
    assert [r.pixels for r in aug1] == [r.pixels for r in aug2]  # seeded per image and copy

    small = pipeline.prepare_images(images, (96, 90))
    feats = pipeline.extract_features(small, pipeline.convolution_model(96, 90), 96 * 90 * 3, pipeline.CONVOLUTION_FEATURES, batch_size=2)
    out = pipeline.store_features(feats, str(tmp_path / "features"))
    back = spark.read.parquet(out)
    assert back.count() == 3 and back.select(F.size("features")).distinct().first()[0] == pipeline.CONVOLUTION_FEATURES
    assert {r.split for r in back.collect()} == {"train", "test"}


def test_picture_jobs_read_the_table(spark, sf001):
    root = sf001
    files = spark.read.parquet(f"{root}/images.parquet")
    scanned = pictures.labelled_images(spark, root)
    assert scanned.count() == files.count()
    assert {r[0] for r in scanned.select("split").distinct().collect()} <= {"train", "validation", "test"}
    assert scanned.where(~F.col("label").isin("fruit", "leaf") | ~F.col("height").between(32, 64)).count() == 0
    prepared = pictures.prepared_images(spark, root).collect()
    assert {(r.height, r.width, r.channels, r["values"]) for r in prepared} == {(150, 150, 3, 67500)}
    assert all(0 < r.pixel_sum < 67500 for r in prepared)
    augmented = pictures.augmented_images(spark, root)
    assert augmented.count() == 2 * scanned.where("split = 'train'").count()
    features = pictures.image_features(spark, root)
    assert features.count() == files.count() and len(features.first().features) == pipeline.CONVOLUTION_FEATURES


def test_table_pictures_equal_the_decoded_files(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/images.parquet").limit(12).collect()
    for r in rows:
        target = tmp_path / r.path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r.content)
    want = {r.path.split("/", 3)[-1][-40:]: bytes(r.data) for r in pipeline.scan_labelled_images(spark, str(tmp_path)).collect()}
    for r in rows:
        pixels = decode_png(r.content)
        colour = pixels[:, :, :3] if pixels.shape[2] >= 3 else pixels[:, :, :1]
        assert any(k.endswith(r.path[-20:]) and v == colour[:, :, ::-1].tobytes() for k, v in want.items())
    assert decode_png(b"no picture") is None and decode_png(None) is None


def test_convolution_equals_a_plain_one():
    rng = np.random.default_rng(1)
    images, filters = rng.normal(size=(2, 9, 8, 3)), rng.normal(size=(3, 3, 3, 4))
    got = pipeline._convolved(images, filters, 2)
    for n, i, j, k in np.ndindex(got.shape):
        assert np.isclose(got[n, i, j, k], max(0, (images[n, 2 * i:2 * i + 3, 2 * j:2 * j + 3] * filters[..., k]).sum()))


def test_every_png_filter(tmp_path):
    """Each line of a made-up picture uses another of the five filters."""
    rng = np.random.default_rng(2)
    pixels = rng.integers(0, 256, (11, 7, 3)).astype(int)
    lines = b""
    for y in range(11):
        line = bytearray([y % 5])
        for x, c in np.ndindex(7, 3):
            left, above = pixels[y, x - 1, c] if x else 0, pixels[y - 1, x, c] if y else 0
            corner = pixels[y - 1, x - 1, c] if x and y else 0
            nearest = min((abs(left + above - corner - v), k, v) for k, v in enumerate((left, above, corner)))[2]
            line.append((pixels[y, x, c] - (0, left, above, (left + above) // 2, nearest)[y % 5]) % 256)
        lines += bytes(line)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    png = b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", 7, 11, 8, 2, 0, 0, 0)) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")
    assert (decode_png(png) == pixels).all()


def test_pictures_are_classified(spark, sf01, tmp_path):
    rows = pictures.picture_classification(spark, sf01, str(tmp_path)).collect()
    files = {r.image_id: r.path.split("/") for r in spark.read.parquet(f"{sf01}/images.parquet").drop("content").collect()}
    assert {r.image_id for r in rows} == {i for i, p in files.items() if p[0] == "test"} and len({r.image_id for r in rows}) == len(rows)
    assert all(r["class"] == files[r.image_id][1] and r.prediction == ("leaf" if r.probability > 0.5 else "fruit") for r in rows)
    report = {r.split: r.accuracy for r in spark.read.parquet(str(tmp_path / "report")).collect()}
    assert report["validation"] > 0.7 and report["train"] > 0.9


def test_copies_come_with_their_pictures(spark, tmp_path):
    _tree(tmp_path)
    pictures = pipeline.prepare_images(pipeline.scan_labelled_images(spark, str(tmp_path)), (15, 10))
    want = pictures.unionByName(pipeline.augment_images(pictures, copies=2))
    got = pipeline.augment_images(pictures, copies=2, keep=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() == 7


def test_network_learns_from_sums_over_blocks(spark):
    """Weights lie as in MLlib's model, the gradient is that of its loss, and the passes lower it."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 5))
    label = (x[:, 0] * x[:, 1] > 0).astype(int)
    train = spark.createDataFrame([(Vectors.dense(row), float(y)) for row, y in zip(x, label)], ["features", "label"])
    model = dense.fit_dense_in_blocks(train, hidden=8, passes=60, seed=1)
    rows, weights = np.column_stack([x, label]), model.weights.toArray()
    chance = np.array([model.predictProbability(Vectors.dense(row)).toArray() for row in x])
    n, loss, *slope = dense.loss_sums(weights, 8, rows)
    assert n == 300 and np.isclose(loss, -np.log(chance[np.arange(300), label]).sum(), rtol=1e-6) and loss / n < 0.3
    for i in range(0, len(weights), 7):
        step = np.eye(len(weights))[i] * 1e-5
        change = dense.loss_sums(weights + step, 8, rows)[1] - dense.loss_sums(weights - step, 8, rows)[1]
        assert np.isclose(slope[i], change / 2e-5, rtol=1e-3, atol=1e-4)


def test_transforms_hold_few_pictures_at_a_time(spark):
    """A batch of Spark's is much larger than what a task unpacks."""
    def sizes(chunk):
        yield pa.record_batch([pa.array([chunk.num_rows], pa.int64())], ["rows"])

    got = [r.rows for r in pipeline.map_chunks(spark.range(0, 1000, 1, 1), sizes, "rows long").collect()]
    assert sum(got) == 1000 and max(got) <= 64


def test_pictures_decoded_together_keep_their_sizes():
    small, wide = (np.arange(h * w * 3, dtype=np.uint8).reshape(h, w, 3) for h, w in ((2, 3), (1, 9)))
    got = decode_pngs([_png(small), None, _png(wide)])
    assert got[1] is None and np.array_equal(got[0], small) and np.array_equal(got[2], wide)
