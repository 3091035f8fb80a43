"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

The codebooks are learned by exact k-means on whole numbers. Every task sorts its vectors'
parts along a Hilbert curve and cuts them into flat blocks, which keep the smallest and largest
value of each component and their sum. In each round, a block first drops the entries that are
farther from its whole box than another entry is. What remains is compared point by point; if
one entry remains, the block's stored sum is all that it takes. Vectors are never shuffled;
only one sum per entry leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from corpusflow.llm.whole_vectors import whole_vectors
from corpusflow.operators.partitioning import broadcast_if_small
from corpusflow.session import materialize, table

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4

#: Points of a block, and vectors that are sorted together.
BLOCK = 128
CHUNK = 32_768


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` on a Hilbert curve; cells have ``bits`` bits in each of at most 64 / ``bits`` dimensions."""
    x = np.ascontiguousarray(cells.T).astype(np.uint64)
    top = [np.uint64(1 << b) for b in range(bits - 1, 0, -1)]
    for q in top:
        p = q - np.uint64(1)
        for axis in x:
            swap = np.where(axis & q, np.uint64(0), (x[0] ^ axis) & p)
            x[0] ^= np.where(axis & q, p, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros(x.shape[1], np.uint64)
    for q in top:
        flips ^= np.where(x[-1] & q, q - np.uint64(1), np.uint64(0))
    x ^= flips
    keys = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << np.uint64(1)) | ((axis >> np.uint64(b)) & np.uint64(1))
    return keys


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """An order in which neighbours are close in space: points along a Hilbert curve over the quantiles of each component."""
    points = points[:, :64]
    bits = min(8, 64 // points.shape[1])
    borders = np.quantile(points, np.arange(1, 1 << bits) / (1 << bits), axis=0)
    cells = np.stack([np.searchsorted(b, column, "right") for b, column in zip(borders.T, points.T, strict=True)], axis=1)
    return np.argsort(hilbert_keys(cells, bits), kind="stable")


class Blocks:
    """The points of one part in Hilbert order, with the box and the sum of every block."""

    def __init__(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray) -> None:
        self.points, self.low, self.high, self.sums = points, low, high, sums

    @classmethod
    def of(cls, points: np.ndarray) -> Blocks:
        starts = np.arange(0, len(points), BLOCK)
        low, high = np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts)
        return cls(points, low, high, np.add.reduceat(points, starts, dtype=np.int64))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """Per block, which entries can be nearest to a point of its box, ties included.

        An entry is compared with the one nearest to the box's centre. The difference of their
        squared distances is linear over the box, so its smallest value follows from the corners.
        """
        low, high, entries = (a.astype(np.int64) for a in (self.low, self.high, entries))
        norms = (entries**2).sum(1)
        kept = np.empty((len(low), len(entries)), bool)
        rivals = (norms - (low + high) @ entries.T).argmin(1)
        for i, rival in enumerate(rivals):
            apart = entries - entries[rival]
            most = np.maximum(apart * low[i], apart * high[i]).sum(1)
            kept[i] = norms - norms[rival] <= 2 * most
        return kept

    def nearest(self, entries: np.ndarray, which: list[np.ndarray | None]) -> tuple[np.ndarray, np.ndarray]:
        """Each point's nearest entry, the lower one on a tie, and its squared distance.

        ``which`` holds the shortlist of each block, or None for a block to leave out (entry -1).
        """
        found, errors = np.full(len(self.points), -1), np.zeros(len(self.points), np.int64)
        largest = max(int(np.abs(a).max(initial=0)) for a in (self.points, entries))
        exact = np.float64 if 4 * entries.shape[1] * largest**2 < 2**53 else np.int64
        points, entries = self.points.astype(exact), entries.astype(exact)
        norms, lengths = (entries**2).sum(1), (points**2).sum(1)
        for i, near in enumerate(which):
            if near is not None:
                rows = slice(i * BLOCK, (i + 1) * BLOCK)
                apart = norms[near] - 2 * (points[rows] @ entries[near].T)
                best = apart.argmin(1)
                found[rows] = near[best]
                errors[rows] = apart[np.arange(len(best)), best] + lengths[rows]
        return found, errors


def entry_sums(blocks: Blocks, entries: np.ndarray) -> np.ndarray:
    """Per entry, the number of points nearest to it and their sums, as one row."""
    lists = [np.flatnonzero(row) for row in blocks.shortlists(entries)]
    whole = np.array([len(near) == 1 for near in lists])
    found, _ = blocks.nearest(entries, [None if one else near for one, near in zip(whole, lists, strict=True)])
    out = np.zeros((len(entries), 1 + entries.shape[1]), np.int64)
    single = found >= 0
    out[:, 0] = np.bincount(found[single], minlength=len(entries))
    for j in range(entries.shape[1]):
        out[:, 1 + j] = np.bincount(found[single], blocks.points[single, j], len(entries))
    sizes = np.minimum(BLOCK, len(blocks.points) - np.arange(len(lists)) * BLOCK)
    for i in np.flatnonzero(whole):
        out[lists[i][0]] += np.concatenate([[sizes[i]], blocks.sums[i]])
    return out


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        while batch.num_rows:
            part = batch.slice(0, CHUNK - rows)
            held.append(part)
            rows += part.num_rows
            batch = batch.slice(part.num_rows)
            if rows == CHUNK:
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


ARRAYS = ["points", "low", "high", "sums", "order"]


def flat_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """One row per chunk of vectors: its other columns as ``rows``, and the blocks of every part as bytes."""
    others = [f for f in vectors.schema.fields if f.name != "vector"]
    schema = StructType([StructField("rows", ArrayType(StructType(others))), *[StructField(n, BinaryType()) for n in ARRAYS]])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            whole = chunk.column("vector").chunk(0).flatten().to_numpy().reshape(-1, PARTS, width // PARTS)
            orders = [hilbert_order(whole[:, p]) for p in range(PARTS)]
            parts = [Blocks.of(whole[order, p]) for p, order in enumerate(orders)]
            kept = pa.StructArray.from_arrays([chunk.column(f.name).chunk(0) for f in others], [f.name for f in others])
            data = [np.stack([getattr(b, name) for b in parts]) for name in ARRAYS[:-1]] + [np.stack(orders)]
            columns = [pa.ListArray.from_arrays([0, len(kept)], kept), *[pa.array([a.tobytes()], pa.binary()) for a in data]]
            yield pa.RecordBatch.from_arrays(columns, ["rows", *ARRAYS])

    return vectors.mapInArrow(build, schema)


def _stored_parts(row: dict, width: int) -> Iterator[tuple[Blocks, np.ndarray]]:
    shape = (PARTS, -1, width // PARTS)
    points, low, high = (np.frombuffer(row[n], np.int32).reshape(shape) for n in ARRAYS[:3])
    sums, orders = np.frombuffer(row["sums"], np.int64).reshape(shape), np.frombuffer(row["order"], np.int64).reshape(PARTS, -1)
    for p in range(PARTS):
        yield Blocks(points[p], low[p], high[p], sums[p]), orders[p]


def learn(blocks: DataFrame, books: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """The codebooks after ``rounds`` rounds; ``books`` holds the first ones as (part, entry, component).

    An entry without points stays as it is.
    """
    width = PARTS * books.shape[2]
    sums = [F.sum(F.col("sums")[j]).alias(f"s{j}") for j in range(1 + books.shape[2])]
    for _ in range(rounds):
        current = books

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals = np.zeros((*current.shape[:2], 1 + current.shape[2]), np.int64)
            for batch in batches:
                for row in batch.to_pylist():
                    for p, (part, _) in enumerate(_stored_parts(row, width)):
                        totals[p] += entry_sums(part, current[p])
            at, entry = np.nonzero(totals[:, :, 0])
            yield pa.RecordBatch.from_pydict({"part": at, "entry": entry, "sums": list(totals[at, entry])})

        found = blocks.select(*ARRAYS).mapInArrow(assign, "part long, entry long, sums array<long>").groupBy("part", "entry").agg(*sums)
        books = current.copy()
        for row in found.collect():  # at most one row per codebook entry
            books[row["part"], row["entry"]] = np.array(row[3:], np.int64) // row["s0"]
    return books


def encode(vectors: DataFrame, column: str = "embedding", order_by: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of ``column``, and the codebooks (part, entry, component).

    ``code`` has two hex digits per part; ``error`` is the squared distance to what the code
    stands for. The codebooks start as the parts of the first vectors in order of ``order_by``.
    Rows without a usable vector are left out, see ``whole_vectors``; repeated rows each get a
    row. Other columns are kept, but for one named ``code`` or ``error``.
    """
    whole, width = whole_vectors(vectors.drop("code", "error"), column, SCALE)
    fill = -width % PARTS or PARTS * (width == 0)
    width += fill
    whole = whole.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), fill)))
    first = whole.select(order_by, "vector").orderBy(order_by, "vector").limit(ENTRIES).collect()
    books = np.array([r["vector"] for r in first], np.int64).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2)
    blocks = materialize(flat_blocks(whole, width))
    books = learn(blocks, books) if first else books

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.array([f"{i:02x}" for i in range(ENTRIES)], object)
        for batch in batches:
            for i, row in enumerate(batch.select(ARRAYS).to_pylist()):
                kept = batch.column("rows").slice(i, 1).flatten()
                codes, errors = np.full(len(kept), "", object), np.zeros(len(kept), np.int64)
                for p, (part, order) in enumerate(_stored_parts(row, width)):
                    lists = [np.flatnonzero(near) for near in part.shortlists(books[p])]
                    found, apart = part.nearest(books[p], lists)
                    back = np.argsort(order)
                    codes, errors = codes + digits[found[back]], errors + apart[back]
                yield pa.RecordBatch.from_arrays([*kept.flatten(), pa.array(codes, pa.string()), pa.array(errors)], names)

    others = blocks.schema["rows"].dataType.elementType
    coded = StructType(others.fields).add("code", "string").add("error", "long")
    names = coded.names
    return blocks.mapInArrow(code, coded), books


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """The stored vectors' codes, with the error summed over each label and a checksum of the codebooks."""
    coded, books = encode(table(spark, base, "embeddings").select("vec_id", "label", "embedding"))
    coded = materialize(coded)
    totals, _ = broadcast_if_small(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
