"""Near-duplicate groups of documents by b-bit MinHash.

Each distinct set of word runs gets 128 minima, and bands of four minima route likely pairs
together. Sets that share a band with another get 2,048 minima, of which one bit each is kept
and packed; the bits that two sets share estimate their similarity after correction for
chance agreement. Pairs that pass are compared on their full sets, and documents connected
by confirmed links form a group.

A band's members are first compared with the smallest of them. Where a band then still holds
several groups, its members are compared in parts of bounded size within tasks, which give only
the links that join two groups, so a large group is never expanded into rows of pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.steps import written
from cellscope.llm.words import mix, shingles, text_blocks, word_hashes
from cellscope.session import checkpoint_dir

BANDS, ROWS = 32, 4
BITS = 2048
FACTORS = (np.random.default_rng(11).integers(0, 1 << 31, BITS, np.uint32) << np.uint32(1)) | np.uint32(1)
SIGNATURE = "doc_id long, n_shingles long, low long, high long, bands array<long>"
SETS = "doc_id long, runs array<long>, bits array<long>"
#: Members of a band are compared in parts that have about so many word runs.
PART_RUNS = 1 << 18


def most_different_bits(similarity: float, bits: int = BITS) -> int:
    """Of so many bits, those in which two sets of the similarity differ at most.

    Bits agree with chance 1/2 where the minima differ, so a pair with similarity s differs in
    a share (1 - s) / 2; five standard deviations more leave one such pair in three million
    behind."""
    share = (1 - similarity) / 2
    return int(bits * share + 5 * np.sqrt(bits * share * (1 - share)))


def _minima(runs: np.ndarray, starts: np.ndarray, number: int) -> np.ndarray:
    """The smallest value of ``number`` hash functions over each text's runs."""
    one, two = runs.astype(np.uint32), (runs >> np.uint64(32)).astype(np.uint32)
    value, out = np.empty_like(one), np.zeros((number, len(starts)), np.uint32)
    for i, factor in enumerate(FACTORS[:number]):
        np.multiply(two, factor, out=value)
        np.add(value, one, out=value)
        np.minimum.reduceat(value, starts, out=out[i])
    return out


def _lists(values: np.ndarray) -> pa.Array:
    """An Arrow list for each row of 64-bit values."""
    places = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(places), pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))


def signatures(size: int):
    """Function from batches of ``doc_id, text`` to rows of ``SIGNATURE``: a key of the set and its
    bands."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                runs, bounds = shingles(*word_hashes(data, offsets), size)
                count = np.diff(bounds)
                filled = np.flatnonzero(count)
                totals, bands = np.zeros((2, len(count)), np.uint64), np.zeros((len(count), BANDS), np.uint64)
                if len(filled):
                    starts = bounds[:-1][filled]
                    totals[:, filled] = np.add.reduceat(runs, starts), np.add.reduceat(mix(runs), starts)
                    minima = _minima(runs, starts, BANDS * ROWS).T.reshape(-1, BANDS, ROWS).astype(np.uint64)
                    band = np.arange(1, BANDS + 1, dtype=np.uint64)
                    for i in range(ROWS):
                        band = mix(band * np.uint64(31) + minima[:, :, i])
                    bands[filled] = band
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(rows.start, len(count)), "n_shingles": count.astype(np.int64),
                    "low": totals[0].view(np.int64), "high": totals[1].view(np.int64), "bands": _lists(bands)})
    return sign


def shingle_sets(size: int):
    """Function from batches of ``doc_id, text`` to rows of ``SETS``: the sorted set and its packed
    bits. Texts without words are left out."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                runs, bounds = shingles(*word_hashes(data, offsets), size)
                filled = np.flatnonzero(np.diff(bounds))
                if not len(filled):
                    continue
                low = _minima(runs, bounds[:-1][filled], BITS) * np.uint32(0x9E3779B1) >> np.uint32(31)
                packed = np.ascontiguousarray(np.packbits(low.astype(np.uint8).T, axis=1)).view(np.int64)
                places = pa.array(np.r_[bounds[:-1][filled], len(runs)].astype(np.int32))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(rows.start, len(bounds) - 1).take(pa.array(filled)),
                    "runs": pa.ListArray.from_arrays(places, pa.array(runs.view(np.int64))), "bits": _lists(packed)})
    return sets


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of pairs ``a, b`` whose full sets have the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("runs").alias("one")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("runs").alias("two")), "b")
            .select(*pairs.columns, F.size(F.array_intersect("one", "two")).cast("long").alias("common"),
                    (F.size("one") + F.size("two")).cast("long").alias("total")))
    return written(both.where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select(*pairs.columns))


def links_between_groups(percent: int):
    """Function from the members of one or two parts of a band to pairs of group labels ``a, b`` that a
    confirmed link joins. Two parts are compared with each other, a single one within itself."""
    def compare(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        ids, label, part = (members.column(name).to_numpy() for name in ("class_id", "label", "part"))
        arrays = {name: members.column(name).chunk(0) for name in ("runs", "bits", "bands")}
        runs, bounds = arrays["runs"].flatten().to_numpy().view(np.uint64), arrays["runs"].offsets.to_numpy()
        bounds = bounds - bounds[0]
        bits = arrays["bits"].flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)  # signed values are counted without their sign
        bands = arrays["bands"].flatten().to_numpy().reshape(len(ids), -1)
        within = members.column("one_part")[0] == members.column("other_part")[0]
        sizes, here, links = np.diff(bounds), members.column("band")[0].as_py(), set()
        for i in range(len(ids)):
            close = np.minimum(sizes, sizes[i]) * 100 >= np.maximum(sizes, sizes[i]) * percent
            others = np.flatnonzero((ids > ids[i]) & (label != label[i]) & close & (within | (part != part[i])))
            others = others[bands[i][(bands[others] == bands[i]).argmax(1)] == here]  # of all shared bands, the first counts
            different = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
            others = others[different <= most_different_bits(percent / 100)]
            if not len(others):
                continue
            own, theirs = runs[bounds[i]:bounds[i + 1]], np.concatenate([runs[bounds[k]:bounds[k + 1]] for k in others])
            held = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            common = np.add.reduceat(held, np.r_[0, np.cumsum(sizes[others])[:-1]], dtype=np.int64)
            linked = common * 100 >= (sizes[others] + sizes[i] - common) * percent
            links |= {(int(label[i]), int(other)) for other in label[others[linked]]}
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _fingerprint(edges: DataFrame) -> tuple:
    """Number and hash sum of the edges, which tell whether a step changed them."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected links ``a, b``; the component is its
    smallest node. Alternates linking each node's larger neighbours, then its smaller ones,
    to the smallest, until every node links straight to its component."""
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before, now = None, _fingerprint(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        linked = edges.join(least, "u")
        edges = written(linked.select("u", F.col("m").alias("v"))
                        .unionByName(linked.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        before, now = now, _fingerprint(edges)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()


def near_duplicates(documents: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``, one row per input row.

    A document's set holds its distinct runs of ``size`` lower-cased words; with fewer words it
    is the whole sequence, and without words it is empty and linked with nothing. Documents
    with a Jaccard similarity of ``similarity`` or more are linked; ``component_id`` is the
    smallest id reachable over links, and the document with that id is ``kept``. Rows with
    the same id count as one document of the group of the smallest; rows with a null id belong
    to the group of an equal set, or to none (null). Only ``doc_id`` and ``text`` are read;
    an empty table gives no rows."""
    checkpoint_dir(documents.sparkSession)
    percent = round(100 * similarity)
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    signed = written(documents.mapInArrow(signatures(size), SIGNATURE))
    key = ["low", "high", "n_shingles"]
    classes = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*key)
                      .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")))
    entries = classes.select("class_id", "n_shingles", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    entries = written(entries.join(shared, "band"))
    asked = entries.select(F.col("class_id").alias("doc_id")).distinct()
    sets = (documents.join(asked, "doc_id", "left_semi").groupBy("doc_id").agg(F.min("text").alias("text"))
            .mapInArrow(shingle_sets(size), SETS).checkpoint())
    different = [f"bit_count(x.bits[{i}] ^ y.bits[{i}])" for i in range(BITS // 64)]
    near = (f"{' + '.join(different[:8])} <= {most_different_bits(similarity, 512)}"
            f" and {' + '.join(different)} <= {most_different_bits(similarity)}")
    close = f"least(x.n_shingles, y.n_shingles) * 100 >= greatest(x.n_shingles, y.n_shingles) * {percent}"
    bits = sets.select("doc_id", "bits")
    first = entries.groupBy("band").agg(F.min(F.struct("class_id", "n_shingles")).alias("first")).select("band", "first.*")
    pairs = written(entries.alias("y").join(first.alias("x"), "band").where("x.class_id < y.class_id").where(close)
                    .select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b")).distinct())
    pairs = written(pairs.join(bits.alias("x"), F.col("a") == F.col("x.doc_id")).join(bits.alias("y"), F.col("b") == F.col("y.doc_id"))
                    .where(near).select("a", "b"))
    links = _confirmed(pairs, sets, percent)
    groups = written(components(links))
    # Bands whose members are not yet all in one group may hold further links between groups.
    entries = written(entries.join(groups, entries["class_id"] == groups["node"], "left")
                      .withColumn("label", F.coalesce("component", "class_id")).drop("node", "component"))
    mixed = (entries.groupBy("band").agg(F.min("label").alias("a"), F.max("label").alias("b"), F.sum("n_shingles").alias("runs"))
             .where("a < b").select("band", F.ceil(F.col("runs") / PART_RUNS).cast("int").alias("parts")))
    left = (entries.join(mixed, "band").join(classes.select("class_id", "bands"), "class_id")
            .join(sets, F.col("class_id") == F.col("doc_id"))
            .withColumn("part", F.pmod(F.xxhash64("class_id"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    found = (left.select("band", F.least("part", "other").alias("one_part"), F.greatest("part", "other").alias("other_part"), "part",
                         "class_id", "label", "runs", "bits", "bands")
             .groupBy("band", "one_part", "other_part").applyInArrow(links_between_groups(percent), "a long, b long"))
    joined = components(found)
    joined = joined.select(F.col("node").alias("label"), F.col("component").alias("joined"))
    result = signed.select("doc_id", *key).join(classes.select("class_id", *key), key, "left")
    result = (result.join(groups, F.col("class_id") == F.col("node"), "left")
              .withColumn("label", F.coalesce("component", "class_id")).join(joined, "label", "left")
              .withColumn("component_id", F.coalesce("joined", "label", "doc_id")))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
