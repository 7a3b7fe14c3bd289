"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

The nearest entry is found by slicing and intersecting.  For every dimension of a part the
entries' coordinates are sorted, with a mask of the entries before each place.  A vector's
distance to one guessed entry is its first radius: nothing nearer lies outside that radius in
any dimension.  Two binary searches and an XOR of two masks give the entries within it in one
dimension, the AND over all dimensions those that are measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeward.workspace import Scratch

#: A component of 1.0 has this integer value.
SCALE = 4096
#: Scaled components are held within this, so that distances of 512 dimensions fit 64 bits.
LARGEST = 1 << 26
#: Components that a task works on at once.
SLICE = 1 << 20


def _cells(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``dims`` finite components, and those components as integers."""
    rows = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == dims)
    found = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    finite = np.isfinite(found).all(axis=1)
    return rows[finite], np.clip(np.floor(found[finite] * SCALE), -LARGEST, LARGEST).astype(np.int32)


def _scaled(dims: int):
    def run(batches):
        for batch in batches:
            rows, cells = _cells(batch.column("vector"), dims)
            rest = batch.drop_columns(["vector"]).take(pa.array(rows))
            yield rest.append_column("cells", pa.array([row.tobytes() for row in cells], pa.binary()))

    return run


def nearest(cells: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``cells`` the nearest row of ``book`` (at most 64; ties to the first) and
    its squared distance."""
    order = np.argsort(book, axis=0, kind="stable")
    sorted_book = np.take_along_axis(book, order, 0)
    before = np.zeros((len(book) + 1, book.shape[1]), np.uint64)
    before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)

    widest = int(np.argmax(sorted_book[-1] - sorted_book[0]))
    place = np.minimum(np.searchsorted(sorted_book[:, widest], cells[:, widest]), len(book) - 1)
    guess = book[order[place, widest]]
    radius = np.sqrt(((cells - guess) ** 2).sum(axis=1)).astype(np.int64) + 1
    inside = np.full(len(cells), np.uint64(2**64 - 1))
    for d in range(book.shape[1]):
        low = np.searchsorted(sorted_book[:, d], cells[:, d] - radius, side="left")
        high = np.searchsorted(sorted_book[:, d], cells[:, d] + radius, side="right")
        inside &= before[high, d] ^ before[low, d]

    index, least = np.zeros(len(cells), np.int64), np.full(len(cells), np.iinfo(np.int64).max)
    for entry in range(len(book)):
        rows = np.flatnonzero(inside >> np.uint64(entry) & np.uint64(1))
        distance = ((cells[rows] - book[entry]) ** 2).sum(axis=1)
        nearer = distance < least[rows]
        index[rows[nearer]], least[rows[nearer]] = entry, distance[nearer]
    return index, least


def _slices(batch: pa.RecordBatch, books: np.ndarray):
    """Parts of a batch with their components as ``(rows, parts, width)``."""
    parts, _, width = books.shape
    step = max(SLICE // (parts * width), 1)
    for first in range(0, len(batch), step):
        piece = batch.slice(first, step)
        joined = b"".join(piece.column("cells").to_pylist())
        yield piece, np.frombuffer(joined, np.int32).astype(np.int64).reshape(-1, parts, width)


def _totals(books: np.ndarray):
    """Per task, the sum of the parts assigned to each entry and, last, their number."""
    def run(batches):
        totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            for _, cells in _slices(batch, books):
                for part, book in enumerate(books):
                    index, _ = nearest(cells[:, part], book)
                    np.add.at(totals[part], index, np.insert(cells[:, part], books.shape[2], 1, axis=1))
        yield pa.record_batch({"place": np.arange(totals.size), "total": totals.ravel()})

    return run


def _codes(books: np.ndarray):
    def run(batches):
        for batch in batches:
            for piece, cells in _slices(batch, books):
                found = [nearest(cells[:, part], book) for part, book in enumerate(books)]
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                out = piece.drop_columns(["cells"])
                out = out.append_column("code", pa.array([row.tobytes().hex() for row in codes], pa.string()))
                yield out.append_column("error", pa.array(sum(distance for _, distance in found), pa.int64()))

    return run


def compress_vectors(vectors: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("label",), parts: int = 8,
                     entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes for ``vectors`` (``vec_id``, the vector column and those to ``keep``), and the codebooks.

    The first result is ``(vec_id, *keep, code, error)``: two hex digits for each of the equal
    ``parts`` and the squared distance to what the code stands for, in steps of 1/4096.  The
    second has the entries as ``[part, entry, dimension]``.  Each part's codebook starts with
    the vectors of the smallest ids and becomes the mean of what is assigned to it in every round.

    Left out are vectors that are null, hold a null, infinite or NaN component, or have another
    length than most.  Components beyond 16,384 count as 16,384.  Fewer ids than ``entries``
    give smaller codebooks; an empty table gives no rows.  Null ids never start a codebook, and of
    rows that repeat an id the smallest vector does.
    """
    if not 1 <= entries <= 64:
        raise ValueError("a codebook has 1 to 64 entries")
    scratch = Scratch(vectors.sparkSession, "vector-codes")
    rows = vectors.select("vec_id", *keep, F.col(vector).alias("vector"))
    lengths = rows.where("size(vector) > 0").groupBy(F.size("vector").alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), "dims").first()
    dims = common.dims if common else parts
    if dims % parts:
        raise ValueError(f"vectors of {dims} components have no {parts} equal parts")
    schema = T.StructType([f for f in rows.schema.fields if f.name != "vector"])
    cells = scratch.write("cells", rows.mapInArrow(_scaled(dims), T.StructType([*schema.fields, T.StructField("cells", T.BinaryType())])))

    first = cells.where("vec_id is not null").select("vec_id").distinct().orderBy("vec_id").limit(entries)
    started = cells.join(F.broadcast(first), "vec_id").groupBy("vec_id").agg(F.min("cells").alias("cells")).orderBy("vec_id").collect()
    joined = b"".join(bytes(row.cells) for row in started)
    books = np.frombuffer(joined, np.int32).astype(np.int64).reshape(len(started), parts, dims // parts).transpose(1, 0, 2)
    if started:
        for _ in range(rounds):
            found = cells.select("cells").mapInArrow(_totals(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
            # as many numbers as the codebooks have, whatever the number of vectors
            totals = np.zeros(books[..., 0].size * (books.shape[2] + 1), np.int64)
            for place, total in found.collect():
                totals[place] = total
            totals = totals.reshape(*books.shape[:2], -1)
            used = totals[..., -1:]
            books = np.where(used > 0, totals[..., :-1] // np.maximum(used, 1), books)
    else:
        cells = cells.where(F.lit(False))
    schema = T.StructType([*schema.fields, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return scratch.write("codes", cells.mapInArrow(_codes(books), schema)), books
