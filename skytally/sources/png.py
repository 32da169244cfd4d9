"""Render pixel tables as PNG files. Large images are tiled so that a task holds only one tile at a time."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.energy import COLOURS
from skytally.sources.task_files import write_files

DEFAULT_TILE_SIDE = 512
TILE_SCHEMA = "tile_x int, tile_y int, n_painted bigint, png binary"

# From the PNG specification: the file signature, and the header of an 8-bit RGBA image without interlacing.
SIGNATURE = b"\x89PNG\r\n\x1a\n"
RGBA_FORMAT = bytes([8, 6, 0, 0, 0])
OPAQUE = 255


def png_tiles(
    pixels: DataFrame, x_extent: int, y_extent: int, tile_size: int = DEFAULT_TILE_SIDE
) -> DataFrame:
    """Render one ``png`` per non-empty tile on a black background. ``x`` is the pixel row and ``y`` the column."""

    def render_tile(key: tuple[pa.Scalar, pa.Scalar], tile: pa.Table) -> pa.Table:
        top, left = (index.as_py() * tile_size for index in key)
        image = np.zeros(
            (min(tile_size, x_extent - top), min(tile_size, y_extent - left), 4),
            np.uint8,
        )
        image[..., 3] = OPAQUE
        channels = np.column_stack([tile[colour].to_numpy() for colour in COLOURS])
        image[tile["x"].to_numpy() - top, tile["y"].to_numpy() - left, :3] = channels
        return pa.table(
            {
                "tile_x": [key[0]],
                "tile_y": [key[1]],
                "n_painted": [len(tile)],
                "png": [_encode(image)],
            }
        )

    tile_keys = [
        F.expr(f"int({axis} div {tile_size}) AS tile_{axis}") for axis in ("x", "y")
    ]
    return (
        pixels.select(*tile_keys, "x", "y", *COLOURS)
        .groupBy("tile_x", "tile_y")
        .applyInArrow(render_tile, TILE_SCHEMA)
    )


def write_tiles(tiles: DataFrame, folder: str) -> None:
    """Write each tile as ``tile_<tile_x>_<tile_y>.png``."""
    name = F.format_string("tile_%d_%d.png", "tile_x", "tile_y")
    write_files(tiles.select(name.alias("name"), F.col("png").alias("content")), folder)


def _encode(image: np.ndarray) -> bytes:
    height, width, _ = image.shape
    scanlines = np.insert(image.reshape(height, -1), 0, 0, axis=1)
    chunks = (
        b"IHDR" + struct.pack(">II", width, height) + RGBA_FORMAT,
        b"IDAT" + zlib.compress(scanlines.tobytes()),
        b"IEND",
    )
    framed_chunks = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return SIGNATURE + b"".join(framed_chunks)
