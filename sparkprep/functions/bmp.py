"""Pixel statistics of uncompressed BMP files, as a small per-file helper.

Only the plain Windows bitmap layouts are read: 1, 4, 8-bit palette images
and 24 or 32-bit colour, uncompressed. Anything else (text, junk bytes,
other formats, pixel data cut short) is reported as undecodable.
"""

from __future__ import annotations

import struct

import numpy as np


def bmp_rgb(data: bytes | None) -> np.ndarray | None:
    """The image as an (height, width, 3) RGB uint8 array, or None."""
    if data is None or len(data) < 26 or data[:2] != b"BM":
        return None
    offset, dib = struct.unpack_from("<II", data, 10)
    if dib == 12:
        width, height, planes, bpp = struct.unpack_from("<HHHH", data, 18)
        compression, colors, entry = 0, 0, 3
    elif dib >= 40 and len(data) >= 14 + 40:
        width, height, planes, bpp, compression = struct.unpack_from("<iiHHI", data, 18)
        colors = struct.unpack_from("<I", data, 46)[0]
        entry = 4
    else:
        return None
    if width <= 0 or height == 0 or planes != 1 or compression != 0 or bpp not in (1, 4, 8, 24, 32):
        return None
    h = abs(height)
    stride = ((bpp * width + 31) // 32) * 4
    if offset < 14 + dib or len(data) < offset + stride * h:
        return None
    rows = np.frombuffer(data, dtype=np.uint8, count=stride * h, offset=offset).reshape(h, stride)
    if bpp == 24:
        return rows[:, :width * 3].reshape(h, width, 3)[..., ::-1]
    if bpp == 32:
        return rows[:, :width * 4].reshape(h, width, 4)[..., 2::-1]
    n = colors or (1 << bpp)
    pal_start = 14 + dib
    if n > (1 << bpp) or pal_start + entry * n > offset:
        return None
    palette = np.frombuffer(data, dtype=np.uint8, count=entry * n, offset=pal_start).reshape(n, entry)
    palette = palette[:, 2::-1] if entry == 4 else palette[:, ::-1]
    if bpp == 8:
        idx = rows[:, :width]
    else:
        bits = np.unpackbits(rows, axis=1) if bpp == 1 else np.stack(
            [rows >> 4, rows & 0x0F], axis=2).reshape(h, stride * 2)
        idx = bits[:, :width]
    if idx.max(initial=0) >= n:
        return None
    return palette[idx]


def pixel_stats(data: bytes | None) -> tuple[int, int, float, float] | None:
    """(width, height, brightness, contrast) of a decodable bitmap.

    Brightness is the mean of the three channel means; contrast the mean of
    the three channels' population standard deviations.
    """
    px = bmp_rgb(data)
    if px is None or px.size == 0:
        return None
    flat = px.reshape(-1, 3).astype(np.float64)
    return (int(px.shape[1]), int(px.shape[0]),
            float(flat.mean(axis=0).mean()), float(flat.std(axis=0).mean()))
