"""Decode PNG files held in a table column, where no file exists for Spark's image source to read."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Sequence

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 4: 2, 6: 4}  # by colour type
# Values of pictures that are decoded together, each taken as large as the largest of them.
TOGETHER = 2**20


def decode_pngs(contents: Sequence[bytes | None]) -> list[np.ndarray | None]:
    """``decode_png`` of many files: pictures of similar size are computed together, which is several times as fast."""
    found = {i: lines for i, content in enumerate(contents) if (lines := _lines(content)) is not None}
    out: list[np.ndarray | None] = [None] * len(contents)
    group: list[int] = []
    for i in sorted(found, key=lambda i: found[i][1].size):
        shape = np.max([found[j][1].shape for j in [*group, i]], axis=0)
        if group and shape.prod() * (len(group) + 1) > TOGETHER:
            _fill(out, found, group)
            group = []
        group.append(i)
    _fill(out, found, group)
    return out


def _fill(out: list, found: dict, group: list[int]) -> None:
    for i, pixels in zip(group, _unfiltered([found[i] for i in group]) if group else []):
        out[i] = pixels


def decode_png(content: bytes | None) -> np.ndarray | None:
    """Pixels of an 8-bit, non-interlaced grey or colour PNG as (height, width, channels); None for anything else."""
    return decode_pngs([content])[0]


def _lines(content: bytes | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The filter of each line and the filtered pixels."""
    if not content or not content.startswith(SIGNATURE):
        return None
    at, packed, header = len(SIGNATURE), [], None
    while at + 8 <= len(content):
        size, kind = struct.unpack(">I4s", content[at : at + 8])
        body = content[at + 8 : at + 8 + size]
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            packed.append(body)
        at += size + 12
    if not header or header[2] != 8 or header[3] not in CHANNELS or header[6]:
        return None
    width, height, channels = header[0], header[1], CHANNELS[header[3]]
    try:
        lines = np.frombuffer(zlib.decompress(b"".join(packed)), np.uint8).reshape(height, 1 + width * channels)
    except (zlib.error, ValueError):
        return None
    if lines[:, 0].max(initial=0) > 4:
        return None
    return lines[:, 0], lines[:, 1:].reshape(height, width, channels)


def _unfiltered(pictures: Sequence[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Undo the per-line prediction from the pixel on the left, the one above, their mean or the nearest of three.

    A pixel needs its neighbours on the left, above and in the corner between, so all
    pixels of one diagonal are computed at once, in all pictures. Smaller pictures are
    filled up on the right and below, where nothing depends on it.
    """
    height, width, channels = np.max([pixels.shape for _, pixels in pictures], axis=0)
    filters = np.zeros((height, len(pictures)), np.uint8)
    filtered = np.zeros((height, width, len(pictures), channels), np.int32)
    for i, (kinds, pixels) in enumerate(pictures):
        h, w, c = pixels.shape
        filters[:h, i], filtered[:h, :w, i, :c] = kinds, pixels
    done = np.zeros((height + 1, width + 1, len(pictures), channels), np.int32)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, above, corner = done[y + 1, x], done[y, x + 1], done[y, x]
        to_left, to_above, to_corner = np.abs(above - corner), np.abs(left - corner), np.abs(left + above - 2 * corner)
        nearest = np.where((to_left <= to_above) & (to_left <= to_corner), left, np.where(to_above <= to_corner, above, corner))
        guess = np.choose(filters[y][:, :, None], [0, left, above, (left + above) // 2, nearest])
        done[y + 1, x + 1] = (filtered[y, x] + guess) & 255
    return [done[1 : h + 1, 1 : w + 1, i, :c].astype(np.uint8) for i, (h, w, c) in enumerate(pixels.shape for _, pixels in pictures)]
