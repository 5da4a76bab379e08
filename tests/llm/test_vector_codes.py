"""Vector codes against plain loops over Python's whole numbers."""

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from cellscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain_codes(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v, p: min(range(len(books[p])), key=lambda e: (distance(cut(v)[p], books[p][e]), e))
    for _ in range(rounds):
        groups = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p in range(parts):
                groups[p][nearest(v, p)].append(cut(v)[p])
        books = [[[sum(c) // len(group) for c in zip(*group)] if group else entry for entry, group in zip(book, own)]
                 for book, own in zip(books, groups)]
    found = {}
    for i, v, label in kept:
        code = [nearest(v, p) for p in range(parts)]
        found[i] = "".join(f"{e:02x}" for e in code), sum(distance(cut(v)[p], books[p][e]) for p, e in enumerate(code)), label
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    return {i: (code, error, sum(e for _, e, other in found.values() if other == label), digest) for i, (code, error, label) in found.items()}


@pytest.mark.parametrize("parts,entries,length,rounds", [(16, 64, 64, 2), (4, 5, 12, 3), (2, 8, 2, 1)])
def test_codes_match_plain_loops(spark, parts, entries, length, rounds):
    # Made-up vectors around a few centres, with repeated ones and every kind that is left out.
    rng = random.Random(parts)
    centres = [[rng.gauss(0, 0.3) for _ in range(length)] for _ in range(7)]
    rows = [(i * 3 % 1009, [rng.gauss(c, 0.1) for c in rng.choice(centres)], rng.choice([None, 1, 2])) for i in range(1, 600)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(200)]
    bad = [None, *([0.5] * (length - 1) + [x] for x in (None, math.nan, math.inf, -math.inf))]
    rows += [(-i, v, 1) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as code").repartition(5)
    got = {r["vec_id"]: tuple(r)[1:] for r in vector_codes.compress(frame, parts, entries, rounds).collect()}
    assert got == plain_codes(rows, parts, entries, rounds)


def test_few_short_and_no_vectors(spark):
    # Made up: fewer vectors than entries, a length that the parts don't divide, another length, and nothing usable.
    frame = spark.createDataFrame([(0, [0.5, 0.25, 1.0], None), (1, [0.5], 1), (2, [0.5, 0.25, -1.0], None), (4, [], 1)], SCHEMA)
    got = {r["vec_id"]: r["code"] for r in vector_codes.compress(frame, 2, 64, 2).collect()}
    assert got == {0: "0000", 2: "0001"}
    assert vector_codes.compress(frame.where("vec_id > 2")).count() == 0


@pytest.mark.parametrize("axes,bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_neighbours(axes, bits):
    grid = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    places = vector_codes.hilbert_index(grid, bits)
    assert sorted(places) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_short_lists_keep_the_nearest():
    rng = np.random.default_rng(2)
    shorter = 0
    for _ in range(200):
        points, entries = rng.integers(-50, 50, 3) + rng.integers(-9, 9, (9, 3)), rng.integers(-50, 50, (20, 3))
        listed = vector_codes.short_lists(points.min(0)[None], points.max(0)[None], entries)[0]
        distances = ((points[:, None] - entries) ** 2).sum(2)
        assert listed[distances.argmin(1)].all()
        shorter += listed.sum() < 20
    assert shorter > 150
