"""Compression of vectors to short codes: each part of a vector becomes the number of the nearest
entry in a codebook of its own (product quantization), in exact integer arithmetic.

The table is turned once into blocks. Within a chunk of vectors, the points of each part are sorted
along a Hilbert curve and cut into runs of neighbours, which keep their bounding box and their sum.
In every round the distances between a box and the entries leave a short list: an entry
farther away than another one's farthest corner is nearest to no point of the box. Only the listed
entries are compared with the points, and a block with one listed entry adds its sum as it is.

Codebooks are small (parts x entries) and travel with the tasks; sums come back added up."""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.steps import written
from cellscope.session import checkpoint_dir

SCALE = 256
#: Components beyond this would not fit exact sums of squares.
LARGEST = 1 << 20
BLOCK = 32
CHUNK_BYTES = 4 << 20
BINARIES = ("sequence", "points", "low", "high", "sums")


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point of a grid with ``2 ** bits`` steps a side on a Hilbert curve through it.

    From the coarsest bit on, each axis whose bit is set mirrors the first axis below that bit,
    and each other one trades places with it; the Gray code of the result is the place."""
    axes = [points[:, i].astype(np.uint64) for i in range(points.shape[1])]
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        below = (one << np.uint64(bit)) - one
        for i, axis in enumerate(axes):
            is_set = (axis >> np.uint64(bit)) & one == 1
            trade = np.where(is_set, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(is_set, below, trade)
            if i:
                axes[i] = axis ^ trade
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= ((axes[-1] >> np.uint64(bit)) & one) * ((one << np.uint64(bit)) - one)
    place = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = (place << one) | (((axis ^ turn) >> np.uint64(bit)) & one)
    return place


def _along_curve(points: np.ndarray) -> np.ndarray:
    """Order of the points along a Hilbert curve through their bounding box."""
    axes = points[:, :64].astype(np.int64)
    bits = min(64 // axes.shape[1], 12)
    low, high = axes.min(0), axes.max(0)
    return np.argsort(hilbert_index((axes - low) * ((1 << bits) - 1) // np.maximum(high - low, 1), bits), kind="stable")


def _chunk(vectors: np.ndarray, parts: int) -> dict[str, bytes]:
    """The blocks of some vectors of whole numbers, as flat arrays: parts x rows x components."""
    points = np.ascontiguousarray(vectors.reshape(len(vectors), parts, -1).transpose(1, 0, 2))
    sequence = np.stack([_along_curve(part) for part in points]).astype(np.int32)
    points = np.take_along_axis(points, sequence[:, :, None], 1)
    starts = np.arange(0, len(vectors), BLOCK)
    return {"sequence": sequence.tobytes(), "points": points.tobytes(), "low": np.minimum.reduceat(points, starts, 1).tobytes(),
            "high": np.maximum.reduceat(points, starts, 1).tobytes(), "sums": np.add.reduceat(points.astype(np.int64), starts, 1).tobytes()}


def _build(parts: int, width: int):
    """Function from vectors to chunks; vectors get zeros at their end up to ``width`` components."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(CHUNK_BYTES // (4 * width), 1)
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                values = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows.num_rows, -1)
                whole = np.zeros((rows.num_rows, width), np.int32)
                whole[:, :values.shape[1]] = np.floor(values * SCALE)
                lists = {name: pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), rows.column(name)) for name in ("vec_id", "label")}
                yield pa.RecordBatch.from_pydict({**lists, **{name: [value] for name, value in _chunk(whole, parts).items()}})
    return build


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries can be nearest to a point in it."""
    below, above = low[:, None] - entries, entries - high[:, None]
    least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(2)
    most = (np.maximum(-below, -above) ** 2).sum(2)
    return least <= most.min(1, keepdims=True)


def _nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest entry, the first of equally near ones, and the squared distance."""
    distances = ((points[:, None] - entries) ** 2).sum(2)
    nearest = distances.argmin(1)
    return nearest, distances[np.arange(len(points)), nearest]


def _arrays(row: dict, books: np.ndarray) -> dict[str, np.ndarray]:
    parts, _, width = books.shape
    kinds = {"sums": np.int64}
    shapes = {"sequence": (parts, -1)}
    return {name: np.frombuffer(row[name], kinds.get(name, np.int32)).reshape(shapes.get(name, (parts, -1, width))).astype(np.int64)
            for name in BINARIES}


def _round(books: np.ndarray):
    """Function from chunks to the count and sum of the points nearest to each entry."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for row in (row for batch in batches for row in batch.to_pylist()):
            chunk = _arrays(row, books)
            for part, entries in enumerate(books):
                listed = short_lists(chunk["low"][part], chunk["high"][part], entries)
                for block, choice in enumerate(listed):
                    points, choice = chunk["points"][part, block * BLOCK:(block + 1) * BLOCK], np.flatnonzero(choice)
                    if len(choice) == 1:
                        counts[part, choice[0]] += len(points)
                        totals[part, choice[0]] += chunk["sums"][part, block]
                    else:
                        nearest = choice[_nearest(points, entries[choice])[0]]
                        np.add.at(counts[part], nearest, 1)
                        np.add.at(totals[part], nearest, points)
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32), "n": counts[part, entry],
                                          "sums": pa.array(list(totals[part, entry]), pa.list_(pa.int64()))})
    return sums


def _codes(books: np.ndarray):
    """Function from chunks to the code and error of each vector."""
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, row in enumerate(batch.select(BINARIES).to_pylist()):
                chunk = _arrays(row, books)
                number = chunk["sequence"].shape[1]
                found, errors = np.zeros((number, len(books)), np.uint8), np.zeros(number, np.int64)
                for part, entries in enumerate(books):
                    listed = short_lists(chunk["low"][part], chunk["high"][part], entries)
                    for block, choice in enumerate(listed):
                        place, choice = slice(block * BLOCK, (block + 1) * BLOCK), np.flatnonzero(choice)
                        nearest, distance = _nearest(chunk["points"][part, place], entries[choice])
                        found[chunk["sequence"][part, place], part] = choice[nearest]
                        errors[chunk["sequence"][part, place]] += distance
                text, size = found.tobytes().hex(), 2 * len(books)
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id")[i].values, "label": batch.column("label")[i].values,
                                                  "code": [text[at:at + size] for at in range(0, len(text), size)], "error": errors})
    return codes


def improved(chunks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the rounded-down means of the points nearest to them; entries
    without points stay. Spark adds up the tasks' sums, one row for each entry."""
    sums = chunks.mapInArrow(_round(books), "part int, entry int, n long, sums array<long>")
    books = books.copy()
    totals = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(books.shape[2])]
    for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *totals).collect():
        books[part, entry] = [value // n for value in total]
    return books


def _smallest(vectors: DataFrame, number: int) -> list[list[float]]:
    return [row["vector"] for row in vectors.orderBy(F.asc_nulls_first("vec_id"), "vector").limit(number).collect()]


def compress(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of ``vec_id, embedding, label``.

    Components become whole 256ths, rounded down. Each of the ``parts`` has a codebook of up to 256
    ``entries`` that starts with the vectors of the smallest ids and is improved in ``rounds``.
    ``code`` gives the nearest entries, the first of equally near ones, in two hex digits each;
    ``error`` is the sum of squared distances to them, ``label_error`` its sum over all vectors of the
    label (nulls are one label), and ``codebooks_sha256`` the hash of all final entries.

    Left out are null vectors, those with a null, infinite or NaN component or one beyond a million,
    and those of another length than the first. A length that the parts don't divide is
    filled up with zeros. Equal ids are rows of their own, null ids come first, and a table without
    usable vectors gives no rows. Other columns are not read."""
    checkpoint_dir(embeddings.sparkSession)
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    kept = embeddings.where(usable & (F.size("embedding") > 0)).select("vec_id", "label", F.col("embedding").alias("vector"))
    first = _smallest(kept, entries)
    length = len(first[0]) if first else 1
    kept = kept.where(F.size("vector") == length)
    if any(len(vector) != length for vector in first):
        first = _smallest(kept, entries)
    width = -(-length // parts) * parts
    start = np.zeros((len(first), width), np.int64)
    start[:, :length] = np.floor(np.array(first, float).reshape(-1, length) * SCALE)
    books = start.reshape(len(first), parts, width // parts).transpose(1, 0, 2)
    kinds = {name: kept.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    chunks = (kept.mapInArrow(_build(parts, width), ", ".join([f"{name} array<{kind}>" for name, kind in kinds.items()] + [f"{name} binary" for name in BINARIES]))
              .checkpoint())
    for _ in range(rounds):
        books = improved(chunks, books)
    coded = written(chunks.mapInArrow(_codes(books), f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1))).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
