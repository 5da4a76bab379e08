"""Reproducible shuffle of a table into shards by a Feistel permutation.

Rows are numbered in the order of a key over the whole cluster. A keyed permutation of
``0 .. n - 1`` gives each row its place in the shuffle, and the place gives shard and slot, so
shards differ by one row at most. The permutation needs no table: ``places`` computes where a row
goes, and ``numbers`` which row lies at a place, so that a reader can find any row of any shard.

A Feistel network permutes all numbers of some bits. A result outside the table is permuted
again until it falls inside (cycle walking), which keeps the whole a permutation; less than
two walks are needed on average, as at least half of the numbers lie inside."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.steps import written
from cellscope.llm.words import mix
from cellscope.session import checkpoint_dir

ROUNDS = 8
#: A row's number holds its task above these bits and its place within the task below.
TASK_BITS = 33


def _round_keys(seed: int) -> list[np.uint64]:
    return [np.uint64(key) for key in np.random.default_rng(seed).integers(0, 1 << 63, ROUNDS)]


def _widths(n: int) -> tuple[np.uint64, np.uint64]:
    """Bits of both halves, which together hold every number below ``n``."""
    bits = max((n - 1).bit_length(), 2)
    return np.uint64(bits // 2), np.uint64(bits - bits // 2)


def _mask(width: np.uint64) -> np.uint64:
    return (np.uint64(1) << width) - np.uint64(1)


def _encrypt(values: np.ndarray, n: int, keys: list[np.uint64]) -> np.ndarray:
    upper, lower = _widths(n)
    for key in keys:
        left, right = values >> lower, values & _mask(lower)
        values = (right << upper) | (left ^ (mix(right + key) & _mask(upper)))
        upper, lower = lower, upper
    return values


def _decrypt(values: np.ndarray, n: int, keys: list[np.uint64]) -> np.ndarray:
    upper, lower = _widths(n)  # the number of rounds is even, so the halves are as at the start
    for key in reversed(keys):
        upper, lower = lower, upper
        right, left = values >> upper, values & _mask(upper)
        values = ((left ^ (mix(right + key) & _mask(upper))) << lower) | right
    return values


def _walk(step, values: np.ndarray, n: int, seed: int) -> np.ndarray:
    keys, out = _round_keys(seed), step(np.asarray(values).astype(np.uint64), n, _round_keys(seed))
    while (outside := np.flatnonzero(out >= n)).size:
        out[outside] = step(out[outside], n, keys)
    return out.astype(np.int64)


def places(numbers: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """Place in the shuffle of each of the row numbers ``0 .. n - 1``."""
    return _walk(_encrypt, numbers, n, seed)


def numbers(places: np.ndarray, n: int, seed: int = 0) -> np.ndarray:
    """The row number at each place; the inverse of ``places``."""
    return _walk(_decrypt, places, n, seed)


def numbered(rows: DataFrame, keys: list[str]) -> tuple[DataFrame, int]:
    """The rows with their number ``row`` from 0 on in the order of ``keys``, nulls first, and their
    count. Rows that agree in all keys are numbered in any order."""
    checkpoint_dir(rows.sparkSession)
    order = [*keys, "_tie"]  # a key that very many rows share is still parted among tasks
    placed = written(rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*order)
                     .sortWithinPartitions(*order).drop("_tie").withColumn("_at", F.monotonically_increasing_id()))
    task = F.shiftright("_at", TASK_BITS)
    tasks = placed.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row for each task of the sort, so the running sum is small.
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = tasks.select("_task", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    number = F.col("_start") + F.col("_at").bitwiseAND((1 << TASK_BITS) - 1)
    found = (placed.withColumn("_task", task).join(F.broadcast(starts), "_task")
             .select(*rows.columns, number.alias("row")))
    return found, placed.count()


def assign(rows: DataFrame, keys: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """The rows with ``row``, their number in the order of ``keys``, and their ``shard`` and ``slot``.

    Shard sizes differ by one row at most and slots count from 0 without gaps. The same rows, keys
    and seed give the same result however the table is stored. Nulls in keys come first,
    repeated rows get slots of their own, and an empty table gives no rows. The rows must have
    no columns ``row``, ``shard`` or ``slot``."""
    found, n = numbered(rows, keys)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(places(batch.to_numpy(), n, seed))
    at = found.withColumn("_place", place("row"))
    return at.select(*found.columns, (F.col("_place") % shards).cast("int").alias("shard"),
                     F.floor(F.col("_place") / shards).cast("long").alias("slot"))


def write(assigned: DataFrame, path: str) -> None:
    """One folder ``shard=N`` for each shard, its rows in the order of their slots. Files are cut by
    slots, so a large shard is written by many tasks."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def document_shards(documents: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard``: the place of every document.

    ``size`` counts the bytes of the text and one more, ``text_crc32`` is its checksum; a null text
    counts as empty. ``law`` says that shards are even in ``rows``; more shards would move most
    rows, so ``grown_shard`` is null. Documents are numbered by id, then checksum and size, and
    texts are read but not moved."""
    text = F.coalesce("text", F.lit(""))
    narrow = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(F.encode(text, "UTF-8")).cast("long").alias("text_crc32"))
    return assign(narrow, ["doc_id", "text_crc32", "size"], shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
