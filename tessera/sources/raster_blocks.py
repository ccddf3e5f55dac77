"""Archives of large GeoTIFF files as small blocks of pixels.

A satellite band can be larger than a task's memory, so no file is read whole.  First
only headers are read.  Then the strips and tiles of all files are dealt over the
cluster; each is decoded a few rows at a time and cut along the blocks.  Spark puts the
pieces of each block together, whose size is fixed.  How a file is stored makes no
difference to its blocks.

Files are read by byte ranges through Arrow's file systems, so they may lie in an object
store or on a mount.  A file that can't be read to its end gives no blocks and is listed
with the reason.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_folder
from tessera.sources import geotiff
from tessera.sources.rasters import file_name, local_path

#: Rows and columns of a block.
BLOCK = 256
#: Bytes of files for each task, and of samples held decoded at a time.
TASK_BYTES, PART_BYTES = 32 << 20, 16 << 20

_CHUNKS = pa.schema([("path", pa.string()), ("chunk", pa.int32()), ("error", pa.string())])
_PIECES = pa.schema([
    ("path", pa.string()), ("band_index", pa.int32()), ("by", pa.int32()), ("bx", pa.int32()), ("row", pa.int32()),
    ("column", pa.int32()), ("values", pa.list_(pa.float64())), ("band_name", pa.string()), ("proj_epsg", pa.int32()),
    ("left", pa.float64()), ("top", pa.float64()), ("res", pa.float64()), ("res_y", pa.float64()),
    ("file_width", pa.int32()), ("file_height", pa.int32()), ("error", pa.string())])


class ByteRanges:
    """A file whose slices are read when they are asked for."""

    def __init__(self, path: str):
        if path.startswith("file:") or "://" not in path:
            store, name = fs.LocalFileSystem(), local_path(path)
        else:
            store, name = fs.FileSystem.from_uri(quote(path, safe=":/@"))
        self.file = store.open_input_file(name)
        self.size = self.file.size()

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, part: slice) -> bytes:
        start, stop, _ = part.indices(self.size)
        return self.file.read_at(max(0, stop - start), start)

    def __enter__(self) -> ByteRanges:
        return self

    def __exit__(self, *_) -> None:
        self.file.close()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each strip or tile of each file, or one with the reason why there is none."""
    for batch in batches:
        for path in batch["path"].to_pylist():
            error, count = None, 1
            try:
                with ByteRanges(path) as data:
                    head = geotiff.layout(data)
                    count = len(head.offsets)
                    if max(map(sum, zip(head.offsets, head.sizes, strict=True))) > len(data):
                        raise geotiff.TiffError("truncated image data")
            except (OSError, ValueError) as e:
                error, count = f"{type(e).__name__}: {e}", 1
            yield pa.RecordBatch.from_pydict({"path": [path] * count, "chunk": range(count), "error": [error] * count}, _CHUNKS)


def _cut(part: np.ndarray, row: int, column: int) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """bx, row, column and samples of each piece of a part that lies in one row of blocks."""
    width = part.shape[1]
    for bx in range(column // BLOCK, (column + width - 1) // BLOCK + 1):
        left, right = max(bx * BLOCK, column), min((bx + 1) * BLOCK, column + width)
        yield bx, row, left, part[:, left - column : right - column]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The samples of strips and tiles, cut along the blocks; nodata is null."""
    for batch in batches:
        for path, chunk, error in zip(*(batch[c].to_pylist() for c in _CHUNKS.names), strict=True):
            try:
                if error is None:
                    with ByteRanges(path) as data:
                        yield from _pieces_of(path, data, chunk)
            except (OSError, ValueError) as e:
                error = f"{type(e).__name__}: {e}"
            if error is not None:
                yield pa.RecordBatch.from_pylist([{"path": path, "error": error}], _PIECES)


def _pieces_of(path: str, data: ByteRanges, chunk: int) -> Iterator[pa.RecordBatch]:
    head = geotiff.layout(data)
    most = max(1, PART_BYTES // (head.chunk_width * head.count * head.dtype.itemsize))
    for first, row, column, part in head.chunk_rows(data, chunk, lambda at: min((at // BLOCK + 1) * BLOCK, at + most)):
        for offset, samples in enumerate(part):
            band, rows = first + offset, []
            # Sorted by row and column, the pieces of a block must hold its samples in row-major
            # order, so a piece has several rows only where it is as wide as the block.
            for bx, top, left, piece in _cut(samples, row, column):
                whole = piece.shape[1] == min(BLOCK, head.width - bx * BLOCK)
                rows += [(bx, top, left, piece)] if whole else [(bx, top + i, left, line) for i, line in enumerate(piece)]
            values = np.concatenate([piece.ravel() for *_, piece in rows]).astype(np.float64)
            empty = np.isnan(values) | (values == head.nodata if head.nodata is not None else False)
            ends = np.cumsum([0, *(piece.size for *_, piece in rows)]).astype(np.int32)
            same = {"path": path, "band_index": band, "by": row // BLOCK, "band_name": head.band_names[band], "proj_epsg": head.epsg,
                    "left": head.x0, "top": head.y0, "res": head.res_x, "res_y": head.res_y, "file_width": head.width,
                    "file_height": head.height, "error": None}
            own = {"bx": [r[0] for r in rows], "row": [r[1] for r in rows], "column": [r[2] for r in rows],
                   "values": pa.ListArray.from_arrays(pa.array(ends), pa.array(values, mask=empty))}
            yield pa.RecordBatch.from_arrays(
                [own[f.name] if f.name == "values" else pa.array(own.get(f.name, [same.get(f.name)] * len(rows)), f.type) for f in _PIECES], schema=_PIECES)


def _ddl(schema: pa.Schema) -> str:
    names = {pa.string(): "string", pa.int32(): "int", pa.float64(): "double"}
    return ", ".join(f"`{f.name}` {names.get(f.type, 'array<double>')}" for f in schema)


def read_blocks(spark: SparkSession, folder: str, glob: str = "*.tif") -> tuple[DataFrame, DataFrame]:
    """``(blocks, quarantine)`` from the GeoTIFF files under ``folder``, its subfolders included.

    blocks: path, band_index, band_name, proj_epsg, res, res_y, bx, by (the block's place,
    rightwards and downwards from the file's top-left), x0, y0 (its top-left corner), width,
    height and values (row-major, null for nodata).  quarantine: path and reason, for each
    file that can't be read whole.  Files of no bytes are in neither, since Spark's scans skip
    them.  NaN is null too.  Blocks are written once, to the checkpoint folder.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
             .load(folder).select("path", "length"))
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    # Rows that name a chunk are tiny, the work behind them isn't: the number of tasks is set.
    chunks = files.select("path").repartition(min(tasks, 1000), "path").mapInArrow(_chunks, _ddl(_CHUNKS)).repartition(tasks, "path", "chunk")
    pieces = chunks.mapInArrow(_pieces, _ddl(_PIECES))
    same = ["band_name", "proj_epsg", "left", "top", "res", "res_y", "file_width", "file_height"]
    joined = pieces.groupBy("path", "band_index", "by", "bx").agg(
        *[F.first(c).alias(c) for c in same], F.min("error").alias("error"),
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("row", "column", "values"))), lambda p: p["values"])).alias("values"))
    target = scratch_folder(spark, "raster-blocks")
    # A scan decodes up to 4,096 rows of a row group at once, far too many blocks for a task.
    joined.write.option("parquet.block.row.count.limit", 32).parquet(target)
    written = spark.read.parquet(target)
    bad = written.filter("error is not null").groupBy("path").agg(F.min("error").alias("reason"))
    size = F.lit(BLOCK)
    blocks = written.filter("error is null").join(bad, "path", "left_anti").select(
        "path", "band_index", "band_name", "proj_epsg", "res", "res_y", "bx", "by",
        (F.col("left") + F.col("bx") * size * F.col("res")).alias("x0"), (F.col("top") - F.col("by") * size * F.col("res_y")).alias("y0"),
        F.least(size, F.col("file_width") - F.col("bx") * size).alias("width"),
        F.least(size, F.col("file_height") - F.col("by") * size).alias("height"), "values")
    return blocks, bad


def ingest(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """The blocks of an archive whose file names begin with the grid square, as in ``32TPT_B02.tif``.

    Files that can't be read are written as a table to ``quarantine``.
    """
    blocks, bad = read_blocks(spark, folder)
    bad.write.parquet(quarantine)
    return blocks.select(F.regexp_extract(file_name("path"), "^([^_]+)_", 1).alias("grid_code"), "proj_epsg", F.col("band_name").alias("band"),
                         "res", "bx", "by", "x0", "y0", "width", "height", "values")
