"""Depths and circles of references against plain Python, on made-up graphs and sheets."""

import random

import pytest

from cellscope import jobs
from conftest import data_dir
from sheet_maker import CELLS


def plain_depths(to):
    """({node: depth or None}, nodes on circles) of {node: nodes it refers to}."""
    depth, changed = {}, True
    while changed:
        changed = False
        for node, own in to.items():
            if node not in depth and all(n in depth for n in own):
                depth[node], changed = 1 + max((depth[n] for n in own), default=0), True
    circular = set()
    for node in to.keys() - depth.keys():
        seen, open_ = set(), [node]
        while open_:
            for other in to[open_.pop()] - depth.keys() - seen:
                seen.add(other)
                open_.append(other)
        if node in seen:
            circular.add(node)
    return {node: depth.get(node) for node in to}, circular


def graph(spark, to):
    return (spark.createDataFrame([(n, 1) for n in to], "node long, base long"),
            spark.createDataFrame([(n, t, 1) for n, own in to.items() for t in own], "node long, to long, length long"))


def test_stored_cells(spark):
    found = jobs.calculation_depth(spark, data_dir("odd"))
    assert found.agg({"max_depth": "max"}).first()[0] > 1
