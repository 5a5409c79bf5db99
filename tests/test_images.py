from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from tidepool.functions import pixels
from tidepool.plans import images as im


def _png(rgb: np.ndarray, color: int = 2, filt: int = 0) -> bytes:
    """Independent tiny PNG encoder for fixtures (rows of RGB/gray/RGBA bytes)."""
    h, w = rgb.shape[:2]
    rows = rgb.reshape(h, -1).astype(np.uint8)
    raw = b""
    prev = np.zeros(rows.shape[1], dtype=np.int32)
    for r in rows:
        if filt == 2:
            raw += b"\x02" + ((r.astype(np.int32) - prev) & 0xFF).astype(np.uint8).tobytes()
        else:
            raw += b"\x00" + r.tobytes()
        prev = r.astype(np.int32)

    def chunk(k, b):
        return struct.pack(">I", len(b)) + k + b + struct.pack(">I", zlib.crc32(k + b) & 0xFFFFFFFF)

    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _bmp(rgb: np.ndarray) -> bytes:
    h, w = rgb.shape[:2]
    stride = (w * 3 + 3) & ~3
    body = b""
    for r in rgb[::-1]:
        row = r[:, ::-1].astype(np.uint8).tobytes()
        body += row + b"\x00" * (stride - len(row))
    header = b"BM" + struct.pack("<IHHI", 54 + len(body), 0, 0, 54)
    dib = struct.pack("<IiiHHIIiiII", 40, w, h, 1, 24, 0, len(body), 2835, 2835, 0, 0)
    return header + dib + body


def _files(spark, items):
    return spark.createDataFrame([(p, c) for p, c in items], "path string, content binary")


def test_gray_weights_and_corrupt_files(spark):
    # Paths and deliberately corrupted file bytes are made up for the test.
    rgb = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255]]], dtype=np.uint8)
    png = _png(rgb)
    files = _files(spark, [("file:/d/a.b.png", png), ("file:/d/raw", _bmp(rgb)),
                           ("file:/d/bad.png", png[:-7]), ("file:/d/empty.bmp", b""),
                           ("file:/d/rand.PNG", bytes(range(200)))])
    rows = {r.path: r for r in im.gray_images(files).collect()}
    assert set(rows) == {"file:/d/a.b.png", "file:/d/raw"}
    assert list(rows["file:/d/a.b.png"].data) == [76, 150, 29]
    assert list(rows["file:/d/raw"].data) == [76, 150, 29]
    assert (rows["file:/d/a.b.png"].name, rows["file:/d/a.b.png"].format) == ("a.b", "png")
    assert (rows["file:/d/raw"].name, rows["file:/d/raw"].format) == ("raw", None)


def test_gray_3ch_swaps_and_passes_others(spark):
    rgb = np.array([[[255, 0, 0], [0, 255, 0], [0, 0, 255]]], dtype=np.uint8)
    gray1 = np.array([[7, 8, 9]], dtype=np.uint8)
    files = _files(spark, [("p/rgb.png", _png(rgb, filt=2)), ("p/g.png", _png(gray1, color=0))])
    out = {r.path: r for r in im.decode_images(files, convert="gray3").collect()}
    assert list(out["p/rgb.png"].data) == [29, 150, 76] and out["p/rgb.png"].mode == 0
    assert list(out["p/g.png"].data) == [7, 8, 9] and out["p/g.png"].channels == 1


def test_png_filters_round_trip():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 255, size=(9, 7), dtype=np.uint8)
    w, h, ch, data = pixels.decode(pixels.encode_png_gray(7, 9, img.tobytes()))
    assert (w, h, ch) == (7, 9, 1) and data == img.tobytes()
    rgba = rng.integers(0, 255, size=(5, 4, 4), dtype=np.uint8)
    w, h, ch, data = pixels.decode(_png(rgba, color=6, filt=2))
    got = np.frombuffer(data, dtype=np.uint8).reshape(5, 4, 4)
    assert ch == 4 and (got[:, :, [2, 1, 0, 3]] == rgba).all()


def _filtered(image: np.ndarray, kinds: list[int]) -> bytes:
    """Rows of an image under the given filters, byte by byte as the format defines them."""
    out, (h, w, n) = bytearray(), image.shape
    for y in range(h):
        kind = kinds[y % len(kinds)]
        out.append(kind)
        for x in range(w):
            for c in range(n):
                a, b, d = (int(image[j, i, c]) if i >= 0 and j >= 0 else 0 for j, i in ((y, x - 1), (y - 1, x), (y - 1, x - 1)))
                nearest = min((a, b, d), key=lambda v: abs(a + b - d - v))
                out.append((int(image[y, x, c]) - (0, a, b, (a + b) // 2, nearest)[kind]) % 256)
    return bytes(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (3, 2, 3), (5, 9, 4), (17, 12, 3)])
@pytest.mark.parametrize("interlaced", [0, 1])
@pytest.mark.parametrize("kinds", [[0], [1], [2], [3], [4], [0, 1, 2], [4, 3, 1, 2, 0]])
def test_all_filters_and_interlaced_files(shape, interlaced, kinds):
    image = np.random.default_rng(7).integers(0, 256, shape, dtype=np.uint8)
    # The pass of each pixel in a tile of eight by eight, as the format draws it.
    tile = ["16462646", "77777777", "56565656", "77777777", "36463646", "77777777", "56565656", "77777777"]
    passes = [image]
    if interlaced:
        passes = []
        for number in "1234567":
            rows = [[image[y, x] for x in range(shape[1]) if tile[y % 8][x % 8] == number] for y in range(shape[0])]
            if any(rows):
                passes.append(np.array([r for r in rows if r]))
    raw = b"".join(_filtered(p, kinds) for p in passes)

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))

    header = struct.pack(">IIBBBBB", shape[1], shape[0], 8, {1: 0, 3: 2, 4: 6}[shape[2]], 0, 0, interlaced)
    data = pixels.PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b"")
    stored = image if shape[2] == 1 else image[:, :, [2, 1, 0, 3][:shape[2]]]
    assert pixels.decode_png(data) == (shape[1], shape[0], shape[2], stored.tobytes())


def test_keypoints_flat_and_blob():
    flat = np.full((64, 64), 90, dtype=np.uint8)
    assert pixels.fast_hessian(64, 64, flat.tobytes()) == []
    yy, xx = np.mgrid[0:64, 0:64]
    blob = (40 + 200 * np.exp(-((xx - 30) ** 2 + (yy - 34) ** 2) / (2 * 3.0 ** 2))).astype(np.uint8)
    kps = pixels.fast_hessian(64, 64, blob.tobytes())
    assert kps
    best = max(kps, key=lambda k: k[3])
    assert abs(best[0] - 30) <= 2 and abs(best[1] - 34) <= 2


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_image_jobs_on_tables(spark, request, folder):
    data = request.getfixturevalue(folder)
    cat = im.image_catalog(spark, data).collect()
    n_files = spark.read.parquet(f"{data}/image_files.parquet").count()
    assert len(cat) == n_files
    good = [r for r in cat if r.decodable]
    assert good and all(r.mode == {1: 0, 3: 16, 4: 24}[r.channels] for r in good)
    gray = im.image_grayscale(spark, data).collect()
    assert len(gray) == len(good) and all(len(r.data) == r.width * r.height for r in gray)
    three = im.image_grayscale_3ch(spark, data).collect()
    assert len(three) == len(good)
    kps = im.image_keypoints(spark, data).collect()
    assert all(r.response > 400 for r in kps)
    assert kps


def test_png_with_a_short_header_is_not_decodable():
    body = b"IHDR" + b"\0" * 4
    data = b"\x89PNG\r\n\x1a\n" + struct.pack(">I", 4) + body + struct.pack(">I", zlib.crc32(body))
    assert pixels.decode(data) is None


def test_export_round_trip(spark, odd, scratch):
    gray = {r.path.rsplit("/", 1)[-1]: r for r in im.image_grayscale(spark, odd).collect()}
    back = {r.file_name: r for r in im.image_export(spark, odd, target_dir=f"file:{scratch}/out").collect()}
    assert set(back) == set(gray)
    for name, r in back.items():
        assert (r.width, r.height, r.data) == (gray[name].width, gray[name].height, gray[name].data)


def test_export_returns_every_written_name(spark, scratch):
    gray = np.array([[7, 8, 9]], dtype=np.uint8)
    names = ["_a.png", ".b.png", "c", "d.png"]
    _files(spark, [(f"in/{n}", _png(gray, color=0)) for n in names]).write.parquet(f"{scratch}/image_files.parquet")
    back = im.image_export(spark, scratch, target_dir=f"{scratch}/out").collect()
    assert sorted((r.file_name, list(r.data)) for r in back) == sorted((n, [7, 8, 9]) for n in names)


def test_export_fails_on_a_name_clash_of_images_only(spark, scratch):
    png = _png(np.array([[7]], dtype=np.uint8), color=0)
    _files(spark, [("x/a.png", png), ("y/a.png", b"no image")]).write.parquet(f"{scratch}/one/image_files.parquet")
    assert im.image_export(spark, f"{scratch}/one").count() == 1
    _files(spark, [("x/a.png", png), ("y/a.png", png)]).write.parquet(f"{scratch}/two/image_files.parquet")
    with pytest.raises(ValueError, match="clash"):
        im.image_export(spark, f"{scratch}/two")
