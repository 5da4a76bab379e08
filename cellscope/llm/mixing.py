"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words, and each of its documents an expected number of
copies, which is larger for longer documents. The whole copies in it are certain; the rest of
the target is filled by a Pareto order sample: documents are ranked by random odds divided by
their own inclusion odds, and the lowest ranks are taken until the source's words reach its
target. The random numbers come from the document's id, so a rerun gives the same mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Ranks are compared digit by digit, so that the rank at which a source is full is found
#: from a few sums per source and no task sees all documents of a source.
DIGIT_BITS, DIGITS = 7, 4


def source_targets(sizes: DataFrame, share: float, weights: Sequence[float], most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order (null last) get ``weights`` in turn, repeating, and divide
    ``share`` times all words by weight. A target stops at ``most`` times its source's
    size; what is over goes to the others by weight, until no target is above. Works on
    one row per source."""
    every, below = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("turn", (F.row_number().over(below) - 1) % len(weights))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("turn") + 1))
              .withColumn("limit", F.col("source_size") * F.lit(float(most))))
    # Sources reach their limit in the order of limit / weight. Were exactly those before a
    # source at their limit, the others would get `level` words per unit of weight; the true
    # level is the first, and so the largest, that leaves its own source within its limit.
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(every) * F.lit(float(share))
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (totals.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight"), F.col("level"))).over(every))
            .withColumn("target", F.least(F.col("limit"), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")))
            .select("source", "source_size", "target"))


def expected_copies(classes: DataFrame, most: float, favour: float) -> DataFrame:
    """Adds ``expected``, the copies of each document of a length class, to rows of
    ``source, length_class, size, target``, where ``size`` is the words of the class.

    The copies grow with the length to the power of ``favour``, stop at ``most``, and give
    the source's target in all. Works on a few dozen rows per source."""
    weight = F.pow(F.lit(2.0), F.col("length_class") * F.lit(float(favour)))
    # As for the sources' targets: the classes with the largest weight reach the limit first.
    tightest = Window.partitionBy("source").orderBy(F.col("length_class").desc() if favour >= 0 else F.col("length_class"))
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    after = tightest.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("target") - F.coalesce(F.sum("size").over(before), F.lit(0)) * F.lit(float(most))
    return (classes.withColumn("weight", weight)
            .withColumn("level", F.try_divide(left, F.sum(F.col("size") * F.col("weight")).over(after)))
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= most, F.col("level"))).over(Window.partitionBy("source")))
            .withColumn("expected", F.when(F.col("target") > 0, F.least(F.lit(float(most)), F.coalesce("level", F.lit(float("inf"))) * F.col("weight")))
                        .otherwise(0.0))
            .drop("weight", "level"))


def _filled(ranked: DataFrame) -> DataFrame:
    """``source, full_rank, room``: documents with a lower rank all fit into the source's rest
    of the target, and ``room`` words are then left for documents of exactly that rank."""
    found = ranked.groupBy("source").agg(F.first("rest").alias("room")).withColumn("full_rank", F.lit(0).cast("long"))
    for k in range(DIGITS - 1, -1, -1):
        step = 1 << (DIGIT_BITS * k)
        above = step << DIGIT_BITS
        near = (ranked.alias("r").join(found.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")))
                .where(F.expr(f"r.rank div {above} = f.full_rank div {above}"))
                .groupBy("f.source", "room", F.expr(f"r.rank div {step}").alias("digit")).agg(F.sum("size").alias("words")))
        order = Window.partitionBy("source").orderBy("digit")
        near = (near.withColumn("before", F.sum("words").over(order) - F.col("words"))
                .where(F.col("before") <= F.col("room")))
        found = (near.groupBy("source").agg(F.max(F.struct("digit", (F.col("room") - F.col("before")).alias("room"))).alias("last"))
                 .select("source", (F.col("last.digit") * step).alias("full_rank"), F.col("last.room").alias("room")))
    return found


def mix(documents: DataFrame, share: float = 1.5, weights: Sequence[float] = (3, 1, 2), most: float = 2.0,
        favour: float = 0.1, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, source_size, target, expected, copies, taken``, one row per input row.

    ``size`` is the number of words (0 for a null text), ``expected`` the mean number of copies
    of documents of this source and length, ``copies`` how often the mix repeats the document
    (0 to the next whole number from ``most``) and ``taken`` its words in the mix. With the
    default ``favour``, a text ten times as long is repeated 1.26 times as often, within
    ``most``; with 0, length does not matter. Lengths count by the power of two below them.
    Needs the columns ``doc_id, text, source``; others are ignored. A source without words gets
    target 0. Rows with the same or a null id share their random number and are taken one by
    one in order of size. An empty table gives no rows."""
    checkpoint_dir(documents.sparkSession)
    text = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    length_class = F.length(F.bin(F.greatest("size", F.lit(1)))) - 1
    sizes = text.withColumn("length_class", length_class).checkpoint()
    classes = sizes.groupBy("source", "length_class").agg(F.sum("size").alias("size")).checkpoint()
    targets = source_targets(classes, share, weights, most)
    classes = (classes.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
               .select("c.*", "source_size", "target"))
    # Copies that differ from a whole number by a rounding error are that number.
    sure = F.floor(F.col("expected") + 1e-9)
    chance = F.when(F.col("expected") - F.col("sure") > 1e-9, F.col("expected") - F.col("sure")).otherwise(0.0)
    classes = (expected_copies(classes, most, favour).withColumn("sure", sure).withColumn("chance", chance)
               .withColumn("rest", F.sum(F.col("chance") * F.col("size")).over(Window.partitionBy("source")))
               .drop("size").checkpoint())
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    odds = (uniform / (1 - uniform)) / (F.col("chance") / (1 - F.col("chance")))
    top = 1 << (DIGIT_BITS * DIGITS)
    same = F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.length_class") == F.col("c.length_class"))
    # Documents without a chance of one more copy have no rank.
    ranked = (sizes.alias("s").join(classes.alias("c"), same)
              .select("s.doc_id", "s.source", "s.size", "source_size", "target", "expected", "sure", "rest",
                      F.when(F.col("chance") > 0, F.least(F.lit(top - 1), F.floor(odds / (1 + odds) * top))).cast("long").alias("rank")))
    full = _filled(ranked.where("rank is not null")).checkpoint()
    placed = (ranked.alias("r").join(full.alias("f"), F.col("r.source").eqNullSafe(F.col("f.source")), "left")
              .select("r.*", "full_rank", "room"))
    # Documents of exactly the rank at which the source is full: a handful, taken one by one
    # while at least half of the document still fits.
    edge = placed.where(F.col("rank") == F.col("full_rank"))
    order = Window.partitionBy("source", "rank").orderBy("size", F.col("doc_id").asc_nulls_last())
    edge = edge.withColumn("extra", (F.sum("size").over(order) - F.col("size") / 2 <= F.col("room")).cast("int"))
    others = placed.where(~F.coalesce(F.col("rank") == F.col("full_rank"), F.lit(False)))
    others = others.withColumn("extra", F.coalesce(F.col("rank") < F.col("full_rank"), F.lit(False)).cast("int"))
    copies = (F.col("sure") + F.col("extra")).cast("int")
    return others.unionByName(edge).select("doc_id", "source", "size", "source_size", "target", "expected", copies.alias("copies"),
                                           (copies * F.col("size")).cast("long").alias("taken"))
