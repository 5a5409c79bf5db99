"""Pixel helpers run inside Spark tasks: PNG/BMP decoding, gray conversion,
PNG encoding and fast-Hessian keypoint detection, in NumPy.

Decoded images are row-major from the top-left; colour pixels are stored
B, G, R (then A), one byte per channel.  A file is decodable only when it is a
complete, well-formed 8-bit gray, RGB or RGBA PNG, interlaced or not, or an
uncompressed 24-bit BMP; anything else decodes to ``None``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# PNG colour type -> channels, for the 8-bit types accepted here.
PNG_CHANNELS = {0: 1, 2: 3, 6: 4}
# First column and row of each pass of an interlaced PNG, and the steps between its columns and rows.
INTERLACED = [(0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)]
# Pixel-type code per channel count: 0 one channel, 16 three, 24 four.
MODE_BY_CHANNELS = {1: 0, 3: 16, 4: 24}


def _unfilter(raw: np.ndarray, height: int, width: int, bpp: int) -> np.ndarray | None:
    """Pixels (height, width, channel) of filtered rows; ``None`` if a row names an unknown filter."""
    rows = raw.reshape(height, width * bpp + 1)
    kinds, lines = rows[:, 0], rows[:, 1:].reshape(height, width, bpp)
    if kinds.max() > 4:
        return None
    # A border of zeros stands for the pixels left of and above the image.
    out = np.zeros((height + 1, width + 1, bpp), dtype=np.uint8)
    if kinds.max() < 3:
        for y, kind in enumerate(kinds.tolist()):
            out[y + 1, 1:] = np.cumsum(lines[y], axis=0, dtype=np.uint8) if kind == 1 else lines[y] + out[y, 1:] if kind == 2 else lines[y]
        return out[1:, 1:]
    # Averages and Paeth predictions need the pixels to the left and above: one diagonal at a time has them all.
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x, kind = diagonal - y, kinds[y, None]
        left, up, corner = (out[i, j].astype(np.int16) for i, j in ((y + 1, x), (y, x + 1), (y, x)))
        to_left, to_up, to_corner = np.abs(up - corner), np.abs(left - corner), np.abs(left + up - 2 * corner)
        paeth = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.select([kind == 1, kind == 2, kind == 3, kind == 4], [left, up, (left + up) >> 1, paeth], 0)
        out[y + 1, x + 1] = lines[y, x] + guess.astype(np.uint8)
    return out[1:, 1:]


def decode_png(data: bytes) -> tuple[int, int, int, bytes] | None:
    if len(data) < 8 or data[:8] != PNG_SIGNATURE:
        return None
    pos, header, idat, ended = 8, None, [], False
    while pos + 12 <= len(data):
        (length,) = struct.unpack(">I", data[pos:pos + 4])
        ctype = data[pos + 4:pos + 8]
        end = pos + 12 + length
        if end > len(data):
            return None
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            return None
        if ctype == b"IHDR":
            if length != 13:
                return None
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            ended = True
            break
        pos = end
    if header is None or not ended or not idat:
        return None
    width, height, depth, color, comp, filt, interlace = header
    if depth != 8 or color not in PNG_CHANNELS or comp or filt or interlace > 1 or width == 0 or height == 0:
        return None
    bpp = PNG_CHANNELS[color]
    try:
        raw = zlib.decompress(b"".join(idat))
    except zlib.error:
        return None
    # Columns and rows of each pass; one without pixels has no data.
    passes = [(x, y, dx, dy, -(-(width - x) // dx), -(-(height - y) // dy))
              for x, y, dx, dy in (INTERLACED if interlace else [(0, 0, 1, 1)]) if x < width and y < height]
    if len(raw) != sum(rows * (columns * bpp + 1) for *_, columns, rows in passes):
        return None
    pix, at = np.empty((height, width, bpp), dtype=np.uint8), 0
    for x, y, dx, dy, columns, rows in passes:
        size = rows * (columns * bpp + 1)
        part = _unfilter(np.frombuffer(raw, dtype=np.uint8, count=size, offset=at), rows, columns, bpp)
        if part is None:
            return None
        pix[y::dy, x::dx] = part
        at += size
    if bpp >= 3:
        pix[:, :, [0, 2]] = pix[:, :, [2, 0]]
    return width, height, bpp, pix.tobytes()


def decode_bmp(data: bytes) -> tuple[int, int, int, bytes] | None:
    if len(data) < 54 or data[:2] != b"BM":
        return None
    offset, dib = struct.unpack("<II", data[10:18])
    if dib < 40:
        return None
    width, height, planes, bits, compression = struct.unpack("<iiHHI", data[18:34])
    if planes != 1 or bits != 24 or compression != 0 or width <= 0 or height == 0:
        return None
    rows = abs(height)
    stride = (width * 3 + 3) & ~3
    if offset + stride * rows > len(data):
        return None
    buf = np.frombuffer(data, dtype=np.uint8, count=stride * rows, offset=offset).reshape(rows, stride)
    pix = buf[:, :width * 3]
    if height > 0:
        pix = pix[::-1]
    return width, rows, 3, np.ascontiguousarray(pix).tobytes()


def decode(data: bytes | None) -> tuple[int, int, int, bytes] | None:
    """(width, height, channels, BGR[A] bytes) or None when not decodable."""
    if not data:
        return None
    if data[:8] == PNG_SIGNATURE:
        return decode_png(data)
    if data[:2] == b"BM":
        return decode_bmp(data)
    return None


def gray(width: int, height: int, channels: int, data: bytes, swap_rb: bool = False) -> bytes:
    """8-bit gray: (299 R + 587 G + 114 B + 500) div 1000; gray input unchanged.

    ``swap_rb`` applies the red weight to the blue byte and vice versa.
    """
    if channels == 1:
        return data
    px = np.frombuffer(data, dtype=np.uint8).reshape(height * width, channels).astype(np.uint32)
    b, g, r = px[:, 0], px[:, 1], px[:, 2]
    if swap_rb:
        r, b = b, r
    return ((299 * r + 587 * g + 114 * b + 500) // 1000).astype(np.uint8).tobytes()


def encode_png_gray(width: int, height: int, data: bytes) -> bytes:
    """Lossless 8-bit gray PNG (filter 0 on every row)."""
    rows = np.frombuffer(data, dtype=np.uint8).reshape(height, width)
    raw = np.hstack([np.zeros((height, 1), dtype=np.uint8), rows]).tobytes()

    def chunk(kind: bytes, body: bytes) -> bytes:
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, 0, 0, 0, 0)
    return PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw, 6)) + chunk(b"IEND", b"")


# -- fast-Hessian keypoints (Bay, Tuytelaars, Van Gool, ECCV 2006) ---------------

def _box_sum(ii: np.ndarray, ys: np.ndarray, xs: np.ndarray, y0: int, x0: int, y1: int, x1: int) -> np.ndarray:
    """Sums of boxes [y+y0, y+y1) x [x+x0, x+x1) for all grid points via the integral image."""
    a = ii[np.ix_(ys + y0, xs + x0)]
    b = ii[np.ix_(ys + y0, xs + x1)]
    c = ii[np.ix_(ys + y1, xs + x0)]
    d = ii[np.ix_(ys + y1, xs + x1)]
    return d - b - c + a


def _hessian_layer(ii: np.ndarray, height: int, width: int, size: int, step: int):
    """Determinant-of-Hessian map of box-filter size ``size`` on a grid of ``step``."""
    lobe = size // 3
    half = size // 2
    ys = np.arange(half, height - half, step)
    xs = np.arange(half, width - half, step)
    if len(ys) == 0 or len(xs) == 0:
        return None
    # Integral image is padded by one row/column, so box [a, b) -> ii[b] - ii[a].
    oy, ox = ys - half, xs - half
    w = 2 * lobe - 1
    m = (size - w) // 2
    dyy = (_box_sum(ii, oy, ox, 0, m, size, m + w) - 3 * _box_sum(ii, oy, ox, lobe, m, 2 * lobe, m + w))
    dxx = (_box_sum(ii, oy, ox, m, 0, m + w, size) - 3 * _box_sum(ii, oy, ox, m, lobe, m + w, 2 * lobe))
    c = half
    dxy = (_box_sum(ii, oy, ox, c - lobe, c - lobe, c, c) + _box_sum(ii, oy, ox, c + 1, c + 1, c + 1 + lobe, c + 1 + lobe)
           - _box_sum(ii, oy, ox, c - lobe, c + 1, c, c + 1 + lobe) - _box_sum(ii, oy, ox, c + 1, c - lobe, c + 1 + lobe, c))
    # Mean values, not sums, in each box, so that responses do not depend on the filter's size.
    dxx, dyy, dxy = dxx / (lobe * w), dyy / (lobe * w), dxy / (lobe * lobe)
    return ys, xs, dxx * dyy - (0.9 * dxy) ** 2


def fast_hessian(width: int, height: int, gray_bytes: bytes, threshold: float = 400.0, octaves: int = 4,
                 layers: int = 3) -> list[tuple[float, float, float, float, int, int]]:
    """Keypoints (x, y, size, response, octave, layer) of an 8-bit gray image.

    Each octave ``o`` evaluates ``layers + 2`` box-filter sizes ``(9 + 6 l) * 2**o``
    on a grid of step ``2**o``; a point is a keypoint when its determinant
    exceeds ``threshold`` and every neighbour in its 3x3x3 scale-space block.
    """
    img = np.frombuffer(gray_bytes, dtype=np.uint8).reshape(height, width).astype(np.float64)
    ii = np.zeros((height + 1, width + 1), dtype=np.float64)
    ii[1:, 1:] = img.cumsum(0).cumsum(1)
    found = []
    for o in range(octaves):
        step = 1 << o
        sizes = [(9 + 6 * l) << o for l in range(layers + 2)]
        maps = [_hessian_layer(ii, height, width, s, step) for s in sizes]
        for l in range(1, layers + 1):
            lo, mid, hi = maps[l - 1], maps[l], maps[l + 1]
            if lo is None or mid is None or hi is None:
                continue
            # Align the three grids on the largest filter's (innermost) grid.
            ys, xs = hi[0], hi[1]
            stacks = []
            for g in (lo, mid, hi):
                iy = np.searchsorted(g[0], ys)
                ix = np.searchsorted(g[1], xs)
                stacks.append(g[2][np.ix_(iy, ix)])
            cube = np.stack(stacks)
            if cube.shape[1] < 3 or cube.shape[2] < 3:
                continue
            center = cube[1, 1:-1, 1:-1]
            is_max = center > threshold
            for dz in range(3):
                for dy in (-1, 0, 1):
                    for dx in (-1, 0, 1):
                        if dz == 1 and dy == 0 and dx == 0:
                            continue
                        nb = cube[dz, 1 + dy:cube.shape[1] - 1 + dy, 1 + dx:cube.shape[2] - 1 + dx]
                        is_max &= center > nb
            for j, i in zip(*np.nonzero(is_max)):
                size = sizes[l]
                found.append((float(xs[i + 1]), float(ys[j + 1]), round(2.0 * 1.2 * size / 9.0, 3),
                              float(center[j, i]), o, l))
    return found
