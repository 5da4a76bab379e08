"""Benchmark decontamination by greedy string tiling.

A document and a test item that share a seed, a run of words, are tiled: the longest common
run of unmarked words is marked in both, again and again, until none of the least length is
left. Rolling Karp-Rabin sums find the common runs. The share of the item's words under tiles
also catches passages whose sentences were put in another order."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import PLACES, mix, text_blocks, word_hashes

#: Test items go to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
FILTER_BITS = 22
#: Odd, so that its powers modulo 2 ** 64 never vanish.
BASE = np.uint64(0x9E3779B97F4A7C15)
TILING = "doc_id long, item_id long, item_words int, covered int, tiles int, longest int"


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of the ``size`` words from each word on."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        out += words[i:i + len(out)] * PLACES[i]
    return mix(out)


class _Rolling:
    """Rolling Karp-Rabin sums of a text, for runs of any length, and which words are marked."""

    def __init__(self, words: np.ndarray, powers: np.ndarray):
        self.powers, self.marked = powers, np.zeros(len(words), bool)
        self.sums = np.r_[np.uint64(0), np.cumsum(words * powers[:len(words)], dtype=np.uint64)]

    def free(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the runs of ``size`` words without a marked one."""
        used = np.r_[0, np.cumsum(self.marked)]
        at = np.flatnonzero(used[size:] == used[:-size])
        return at, (self.sums[at + size] - self.sums[at]) * self.powers[len(self.powers) - 1 - at]


def _common(item: _Rolling, text: _Rolling, size: int) -> tuple[np.ndarray, ...] | None:
    """Places and hashes of the item's free runs of ``size`` words, and of those runs of the
    text that are among them, if there are any."""
    own_at, own = item.free(size)
    at, other = text.free(size)
    if not len(own) or not len(other):
        return None
    known = np.sort(own)
    hit = known[np.minimum(np.searchsorted(known, other), len(known) - 1)] == other
    return (own_at, own, at[hit], other[hit]) if hit.any() else None


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in item, place in text, length), longest first; of equally long ones
    the first in the item, then in the text.

    A common run of some length implies shorter ones, so the greatest length is found by
    bisection, with one pass over both texts for each length tried. All tiles of that length
    are then marked in one more pass, so texts that repeat themselves cost no more than others."""
    powers = np.cumprod(np.r_[np.uint64(1), np.full(max(len(item), len(text)), BASE)], dtype=np.uint64)
    own, other = _Rolling(item, powers), _Rolling(text, powers)
    tiles, most = [], min(len(item), len(text))
    while most >= least:
        found, low, high, step = None, least, most, 0
        while low <= high:
            # Most common runs are short, so lengths are tried from the least on in doubling steps.
            size = min(low + step, high) if step < high - low else (low + high) // 2
            runs = _common(own, other, size)
            if runs:
                found, longest, low, step = runs, size, size + 1, 2 * step + 1
            else:
                high, step = size - 1, high
        if found is None:
            break
        places: dict[int, list[int]] = {}
        for at, run in zip(found[2][::-1].tolist(), found[3][::-1].tolist()):
            places.setdefault(run, []).append(at)
        for at, run in zip(found[0].tolist(), found[1].tolist()):
            # Runs of one length overlap only if one holds an end of the other.
            if own.marked[at] or own.marked[at + longest - 1]:
                continue
            left = places.get(run)
            while left and (other.marked[left[-1]] or other.marked[left[-1] + longest - 1]):
                left.pop()
            if left:
                tiles.append((at, left[-1], longest))
                own.marked[at:at + longest] = other.marked[left[-1]:left[-1] + longest] = True
        most = longest - 1
    return tiles


def _tiler(items: list[tuple[int, np.ndarray]], least: int):
    """Function that tiles batches of ``doc_id, text`` with every item that shares a seed."""
    by_size: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    for i, (_, words) in enumerate(items):
        if len(words):
            seeds = np.unique(_runs(words, min(least, len(words))))
            by_size.setdefault(min(least, len(words)), []).append((seeds, np.full(len(seeds), i)))
    tables = {}
    for size, parts in by_size.items():
        seeds, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(seeds, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[seeds >> np.uint64(64 - FILTER_BITS)] = True
        tables[size] = seeds[order], owner[order], present

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for rows, data, offsets in text_blocks(batch):
                words, bounds = word_hashes(data, offsets)
                found = []
                for size, (seeds, owner, present) in tables.items():
                    runs = _runs(words, size)
                    at = np.flatnonzero(present[runs >> np.uint64(64 - FILTER_BITS)])
                    low, high = np.searchsorted(seeds, runs[at], "left"), np.searchsorted(seeds, runs[at], "right")
                    text = np.searchsorted(bounds, at, "right") - 1
                    low, high = (np.where(at + size <= bounds[text + 1], x, 0) for x in (low, high))
                    nth = np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                    pair = np.stack([np.repeat(text, high - low), owner[np.repeat(low, high - low) + nth]], 1)
                    for text, i in np.unique(pair, axis=0):
                        tiles = tile(items[i][1], words[bounds[text]:bounds[text + 1]], size)
                        if tiles:
                            found.append((ids[rows.start + int(text)].as_py(), items[i][0], len(items[i][1]),
                                          sum(x[2] for x in tiles), len(tiles), tiles[0][2]))
                if found:
                    types = [pa.int64()] * 2 + [pa.int32()] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), types)],
                                                     ["doc_id", "item_id", "item_words", "covered", "tiles", "longest"])
    return tiled


def tilings(documents: DataFrame, benchmark: DataFrame, least: int = 5) -> DataFrame:
    """``doc_id, item_id, item_words, covered, tiles, longest`` for every document and item with
    a common run of ``least`` words (an item with fewer words has to occur whole).

    All documents meet the items in blocks of bounded size, so a benchmark of any size can be
    used. Items with a null or wordless text match nothing."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = None
    for i in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow().combine_chunks()
        hashed = []
        for batch in own.to_batches():
            for rows, data, offsets in text_blocks(batch):
                words, bounds = word_hashes(data, offsets)
                names = batch.column("item_id").slice(rows.start, rows.stop - rows.start).to_pylist()
                hashed += [(name, words[a:b]) for name, a, b in zip(names, bounds[:-1], bounds[1:])]
        part = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(_tiler(hashed, least), TILING)
        found = part if found is None else found.unionByName(part)
    return found


def contamination(documents: DataFrame, benchmark: DataFrame, least: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id, contaminated, item_id, coverage, tiles, longest``, one row per input row.

    A document is contaminated when tiles of ``least`` or more words cover ``share`` of an
    item's words; ``item_id`` is the item covered best (of equals the smallest id), null with
    coverage 0 where no item shares a run. Rows with the same id are one document; those with
    a null id are never contaminated. Only ``doc_id`` and ``text`` are read of documents,
    ``item_id`` and ``text`` of the benchmark; an empty benchmark leaves all documents clean."""
    best = (tilings(documents, benchmark, least).withColumn("coverage", F.col("covered") / F.col("item_words")).groupBy("doc_id")
            .agg(F.max_by(F.struct("item_id", "coverage", "tiles", "longest"), F.struct("coverage", -F.coalesce("item_id", F.lit(0)))).alias("best")))
    return (documents.select(F.col("doc_id").cast("long")).join(best, "doc_id", "left")
            .select("doc_id", F.coalesce(F.col("best.coverage") >= share, F.lit(False)).alias("contaminated"), "best.item_id",
                    F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"), F.coalesce("best.tiles", F.lit(0)).alias("tiles"),
                    F.coalesce("best.longest", F.lit(0)).alias("longest")))
