"""Image tables: scan labelled folders, resize and scale, augment, and extract features.

Images are rows, so every step is a Spark job over a table of images rather
than a loop over files.  Pixel work runs on executors in Arrow batches
(``mapInArrow``), one NumPy array operation per
image; there is no row-at-a-time UDF and nothing is collected to the driver.

Spark's image source decodes files with the JVM's decoders and stores pixels
as bytes in BGR order with shape (height, width, channels).  Prepared images
are RGB float arrays flattened row-major, with their shape in columns.

Transforms work on a few images at a time, whatever the size of the batches that Spark hands over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tessera
from tessera.session import ship_package

# Images that a transform holds unpacked at a time: a prepared 150 x 150 RGB image is about
# 270 KB of floats, so a chunk is near 9 MB.
CHUNK = 32

PREPARED_SCHEMA = ("path string, split string, label string, copy int, height int, width int, channels int, "
                   "pixels array<float>")


def map_chunks(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with at most ``CHUNK`` rows at a time, so that a task's memory doesn't grow with the table."""
    ship_package(df.sparkSession, tessera)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                yield from work(batch.slice(start, CHUNK))

    return df.mapInArrow(run, schema)


def _prepared(chunk: pa.RecordBatch, rows: list[int], copies: list[int], images: list[np.ndarray]) -> pa.RecordBatch:
    """Images of one size with the path, split and label of the given rows."""
    names = chunk.select(["path", "split", "label"]).take(pa.array(rows, pa.int32()))
    height, width, channels = images[0].shape
    ends = np.arange(len(images) + 1, dtype=np.int32) * (height * width * channels)
    pixels = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([i.ravel() for i in images])))
    numbers = [pa.array(np.full(len(images), n, np.int32)) for n in (height, width, channels)]
    return pa.record_batch([*names.columns, pa.array(copies, pa.int32()), *numbers, pixels],
                           ["path", "split", "label", "copy", "height", "width", "channels", "pixels"])


def scan_labelled_images(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<split>/<class>/<file>`` image trees into a labelled table.

    Columns: path, split, label (the class folder), height, width, channels, mode, data (BGR bytes).
    Files that are not decodable images are dropped by the source.
    """
    images = (spark.read.format("image").option("dropInvalid", True).option("recursiveFileLookup", True)
              .load(root))
    origin = F.col("image.origin")
    return images.select(
        origin.alias("path"),
        F.regexp_extract(origin, r"/([^/]+)/[^/]+/[^/]+$", 1).alias("split"),
        F.regexp_extract(origin, r"/([^/]+)/[^/]+$", 1).alias("label"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"), F.col("image.mode").alias("mode"),
        F.col("image.data").alias("data"))


def _rgb(row) -> np.ndarray:
    """Decode one image row's BGR bytes into an RGB uint8 array (h, w, 3)."""
    h, w, c = int(row["height"]), int(row["width"]), int(row["channels"])
    arr = np.frombuffer(row["data"], dtype=np.uint8).reshape(h, w, c)
    if c == 1:
        arr = np.repeat(arr, 3, axis=2)
    return arr[:, :, 2::-1] if c >= 3 else arr


def resize_nearest(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Nearest-neighbour resize of an (h, w, c) array."""
    rows = (np.arange(height) * img.shape[0] / height).astype(int)
    cols = (np.arange(width) * img.shape[1] / width).astype(int)
    return img[rows][:, cols]


def prepare_images(images: DataFrame, size: tuple[int, int] = (150, 150)) -> DataFrame:
    """Resize every image to ``size`` (nearest neighbour) and scale pixels by 1/255, as RGB floats."""
    height, width = size

    def prepare(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = chunk.select(["height", "width", "channels", "data"]).to_pylist()
        images = [resize_nearest(_rgb(row), height, width).astype(np.float32) / np.float32(255) for row in rows]
        yield _prepared(chunk, list(range(len(rows))), [0] * len(rows), images)

    return map_chunks(images, prepare, PREPARED_SCHEMA)


def _affine(img: np.ndarray, shear: float, zoom: float, flip: bool) -> np.ndarray:
    """Shear and zoom about the centre (nearest-neighbour sampling, edges repeated), then flip."""
    h, w = img.shape[:2]
    yy, xx = np.ogrid[0:h, 0:w]
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    y = (yy - cy) / zoom + cy
    x = (xx - cx) / zoom + cx + shear * (yy - cy)
    yi = np.clip(np.rint(y), 0, h - 1).astype(int)
    xi = np.clip(np.rint(x), 0, w - 1).astype(int)
    at = yi * w + xi
    return img.reshape(h * w, -1).take(at[:, ::-1] if flip else at, axis=0)


def augment_images(prepared: DataFrame, copies: int = 2, seed: int = 42, shear: float = 0.2, zoom: float = 0.2,
                   split: str = "train", keep: bool = False) -> DataFrame:
    """Random shear, zoom and horizontal-flip copies of the training images.

    Each (image, copy) draws its parameters from a generator seeded by a hash
    of the seed, the image path and the copy number, so the copies are the
    same on every run and under any partitioning.  Copies are numbered 1..copies.
    With ``keep``, all given images come along unchanged, so that one pass prepares both.
    """
    seeds = F.transform(F.sequence(F.lit(1), F.lit(copies)), lambda copy: F.xxhash64(F.lit(seed), F.col("path"), copy))
    chosen = F.col("split") == split
    rows = (prepared if keep else prepared.where(chosen)).withColumn("_seeds", F.when(chosen, seeds).otherwise(F.array().cast("array<bigint>")))

    def augment(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shapes = zip(*(chunk[name].to_pylist() for name in ("height", "width", "_seeds")))
        for row, (height, width, seeds) in enumerate(shapes):
            image = chunk["pixels"][row].values.to_numpy().reshape(height, width, 3)
            changed = [image] if keep else []
            for number in seeds:
                rng = np.random.default_rng(number & 0xFFFFFFFFFFFF)
                s = rng.uniform(-shear, shear)
                z = rng.uniform(1.0 - zoom, 1.0 + zoom)
                changed.append(_affine(image, s, z, bool(rng.integers(0, 2))))
            yield _prepared(chunk, [row] * len(changed), list(range(0 if keep else 1, len(seeds) + 1)), changed)

    return map_chunks(rows, augment, PREPARED_SCHEMA)


def pooled_projection_model(height: int = 150, width: int = 150, grid: int = 5, features: int = 256,
                            seed: int = 16) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A small frozen network for feature extraction when no pretrained weights are at hand.

    Average-pools each channel over a grid x grid layout, then applies one
    fixed random linear layer with ReLU.  Weights come from ``seed`` and are
    built once per Python worker.
    """
    def make():
        rng = np.random.default_rng(seed)
        weights = rng.normal(0, 1.0 / np.sqrt(grid * grid * 3), size=(grid * grid * 3, features)).astype(np.float32)

        def predict(batch: np.ndarray) -> np.ndarray:
            imgs = batch.reshape(-1, height, width, 3)
            hs, ws = height // grid, width // grid
            pooled = imgs[:, :hs * grid, :ws * grid].reshape(-1, grid, hs, grid, ws, 3).mean(axis=(2, 4))
            return np.maximum(pooled.reshape(len(imgs), -1) @ weights, 0.0)

        return predict

    return make


def _edge_filters(size: int, directions: int) -> np.ndarray:
    """Filters (size, size, 3, n) for edges in so many directions, in brightness and in two colour contrasts."""
    at = np.arange(size) - (size - 1) / 2
    y, x = np.meshgrid(at, at, indexing="ij")
    waves = []
    for turn in range(directions):
        angle = np.pi * turn / directions
        along = x * np.cos(angle) + y * np.sin(angle)
        for phase in (0.0, np.pi / 2):
            wave = np.exp(-(x * x + y * y) / (size / 2) ** 2) * np.cos(2 * np.pi * along / size + phase)
            waves.append(wave - wave.mean())
    colours = np.array([[1, 1, 1], [1, -1, 0], [-0.5, -0.5, 1]]) / np.sqrt(3)
    bank = np.array([wave[:, :, None] * colour for wave in waves for colour in colours])
    return (bank / np.sqrt((bank ** 2).sum(axis=(1, 2, 3), keepdims=True))).transpose(1, 2, 3, 0).astype(np.float32)


def _convolved(images: np.ndarray, filters: np.ndarray, stride: int) -> np.ndarray:
    """Valid convolution of (n, h, w, c) with (size, size, c, k), then only what is above zero."""
    size = filters.shape[0]
    windows = np.lib.stride_tricks.sliding_window_view(images, (size, size), axis=(1, 2))[:, ::stride, ::stride]
    return np.maximum(np.tensordot(windows, filters, axes=([4, 5, 3], [0, 1, 2])), 0.0)


def _pooled(maps: np.ndarray, cells: int) -> np.ndarray:
    """Means over a grid of cells by cells; a rest at the edges is left out."""
    n, h, w, k = maps.shape
    h, w = h // cells, w // cells
    return maps[:, :h * cells, :w * cells].reshape(n, cells, h, cells, w, k).mean(axis=(2, 4))


CONVOLUTION_FEATURES = 3 * 3 * 64 + 24 + 6


def convolution_model(height: int = 150, width: int = 150, seed: int = 16) -> Callable[[], Callable[[np.ndarray], np.ndarray]]:
    """A frozen convolutional network: edges in four directions and three colour contrasts, then combinations of them.

    The first layer's filters follow from a formula, the second layer's from ``seed``; nothing is trained. The output
    holds the second layer's mean activations over 3 by 3 cells, the first layer's over
    the whole picture, and each colour's mean and spread.
    """
    def make():
        first = _edge_filters(7, 4)
        second = np.random.default_rng(seed).normal(0, 1 / np.sqrt(9 * first.shape[3]), (3, 3, first.shape[3], 64)).astype(np.float32)

        def predict(batch: np.ndarray) -> np.ndarray:
            images = batch.reshape(-1, height, width, 3).astype(np.float32)
            edges = _convolved(images, first, 3)
            shapes = _pooled(_convolved(_pooled(edges, 24), second, 1), 3)
            return np.column_stack([shapes.reshape(len(images), -1), edges.mean(axis=(1, 2)), images.mean(axis=(1, 2)), images.std(axis=(1, 2))])

        return predict

    return make


def extract_features(prepared: DataFrame, make_model: Callable[[], Callable[[np.ndarray], np.ndarray]],
                     n_inputs: int, n_features: int, batch_size: int = 16) -> DataFrame:
    """Run a frozen network over batches of ``batch_size`` images; flattened features per image.

    ``make_model`` is called once per task and returns a function
    from a (batch, n_inputs) array to (batch, n_features).
    """
    ship_package(prepared.sparkSession, tessera)
    kept = ["path", "split", "label", "copy"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = make_model()
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                found = np.asarray(predict(chunk["pixels"].flatten().to_numpy().reshape(chunk.num_rows, n_inputs)), np.float32)
                ends = np.arange(chunk.num_rows + 1, dtype=np.int32) * n_features
                features = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(chunk.num_rows * n_features)))
                yield pa.record_batch([*chunk.select(kept).columns, features], [*kept, "features"])

    return prepared.select(*kept, "pixels").mapInArrow(extract, "path string, split string, label string, copy int, features array<float>")


def store_features(features: DataFrame, path: str) -> str:
    """Write the features as Parquet partitioned by split, replacing earlier output."""
    features.write.mode("overwrite").partitionBy("split").parquet(path)
    return path
