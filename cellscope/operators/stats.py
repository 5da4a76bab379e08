"""Statistics over any column: summary statistics with exact quantiles, histograms,
Gaussian kernel density estimates and NULL profiles.

Quantiles are exact (linear interpolation at position ``q * (n - 1)``) without holding
all values in one task. A first pass computes count, mean, deviation, extremes and a
quantile sketch; the sketch's rank guarantee brackets each wanted order statistic
between two observed values, and a second pass counts the values below each bracket
and gathers only those inside it once they are few; wider brackets are narrowed by
sketching again inside them, so no more than ``GATHER_LIMIT`` values per quantile ever
reach one task or the driver.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import checkpoint_dir

SKETCH_ACCURACY = 100_000
GATHER_LIMIT = 1_000_000

# Bandwidths beyond which a Gaussian kernel term is exactly 0.0 in double precision:
# exp(-0.5 * 40^2) = exp(-800) lies below the smallest positive double (about exp(-745)).
KERNEL_REACH = 40.0


def rint_round(c, decimals: int):
    """Round half to even after scaling, as numpy does: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def _round_py(x, decimals):
    if x is None or decimals is None:
        return x
    scale = 10.0 ** decimals
    return float(round(x * scale)) / scale


def _values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.where(v.isNotNull()).select(v.alias("v"))


def _inside(v, lo, hi):
    """Values strictly between the window bounds; None is an open end."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v > F.lit(lo))
    if hi is not None:
        cond = cond & (v < F.lit(hi))
    return cond


class _Rank:
    """One wanted order statistic (0-based ``rank``) and the open window of values known
    to hold it: ``below`` values lie at or under ``lo``, ``size`` values inside."""

    def __init__(self, rank, n):
        self.rank = rank
        self.lo = self.hi = None
        self.below, self.size = 0, n
        self.widen = 1.0
        self.value = None

    def fractions(self):
        """Fractions of the window's values that bracket the rank, with room for the
        sketch's rank error (at most size / SKETCH_ACCURACY)."""
        if self.widen > SKETCH_ACCURACY:
            return 0.0, 1.0
        margin = self.widen * (3.0 / SKETCH_ACCURACY + 2.0 / self.size)
        at = (self.rank - self.below) / self.size
        return max(0.0, at - margin), min(1.0, at + 1.0 / self.size + margin)

    def gather_bound(self):
        """Most values strictly inside the sketch's bracket, by its rank guarantee."""
        f_lo, f_hi = self.fractions()
        return (f_hi - f_lo + 6.0 / SKETCH_ACCURACY) * self.size + 2


def _order_statistics(values: DataFrame, n: int, ranks: list) -> dict:
    """The value at each 0-based rank of column ``v`` of ``values`` (n non-NULL doubles).

    Each round sketches the values inside every open window, then counts globally how
    many values lie under, on and strictly between the sketch's two bracketing values.
    The values strictly between are gathered only once the sketch's guarantee bounds
    them by ``GATHER_LIMIT``; otherwise they become the next, narrower window. Every
    round shrinks a window about ``SKETCH_ACCURACY / 6`` times, so a few rounds suffice
    at any size, and ties never need gathering. A round whose bracket misses its rank
    widens it; the widest bracket is the window's own extremes, which always holds the
    rank and drops at least those two values, so the rounds end."""
    targets = [_Rank(r, n) for r in ranks]
    v = F.col("v")
    while True:
        todo = [t for t in targets if t.value is None]
        if not todo:
            break
        sketch = values.agg(*[F.percentile_approx(F.when(_inside(v, t.lo, t.hi), v), list(t.fractions()),
                                                  SKETCH_ACCURACY) for t in todo]).first()
        aggs, gathers = [], []
        for j, t in enumerate(todo):
            a_lo, a_hi = float(sketch[j][0]), float(sketch[j][1])
            gather = t.gather_bound() <= GATHER_LIMIT
            gathers.append(gather)
            aggs += [F.count_if(v < a_lo), F.count_if(v == a_lo), F.count_if((v > a_lo) & (v < a_hi)),
                     F.count_if(v == a_hi)]
            if gather:
                aggs.append(F.array_sort(F.collect_list(F.when((v > a_lo) & (v < a_hi), v))))
        row = values.agg(*aggs).first()
        k = 0
        for j, t in enumerate(todo):
            a_lo, a_hi = float(sketch[j][0]), float(sketch[j][1])
            below, eq_lo, n_inner, eq_hi = row[k:k + 4]
            inner = row[k + 4] if gathers[j] else None
            k += 5 if gathers[j] else 4
            if a_hi == a_lo:
                eq_hi = 0
            end = below + eq_lo + n_inner + eq_hi
            if not below <= t.rank < end:
                t.widen *= 8.0
            elif t.rank < below + eq_lo:
                t.value = a_lo
            elif t.rank >= end - eq_hi:
                t.value = a_hi
            elif inner is not None:
                t.value = inner[t.rank - below - eq_lo]
            else:
                t.lo, t.hi = a_lo, a_hi
                t.below, t.size = below + eq_lo, n_inner
                t.widen = 1.0
    return {t.rank: t.value for t in targets}


def exact_quantiles(values: DataFrame, n: int, qs) -> list:
    """Exact quantiles of column ``v`` of ``values`` (n non-NULL doubles), interpolated
    linearly between the order statistics at ``floor`` and ``ceil`` of ``q * (n - 1)``."""
    if n == 0:
        return [None] * len(qs)
    positions = [q * (n - 1) for q in qs]
    ranks = sorted({r for p in positions for r in (math.floor(p), math.ceil(p))})
    at = _order_statistics(values, n, ranks)
    out = []
    for p in positions:
        x_lo, x_hi = at[math.floor(p)], at[math.ceil(p)]
        out.append(x_lo + (p - math.floor(p)) * (x_hi - x_lo))
    return out


def describe(df: DataFrame, column: str, percentiles=(0.25, 0.5, 0.75), decimals=None,
             round_count: bool = False) -> DataFrame:
    """One row: count, mean, std (sample), min, p<k>..., max of a column's non-NULL
    values; all but count rounded half to even to ``decimals`` when given."""
    spark = df.sparkSession
    values = _values(df, column).persist()
    try:
        qs = list(percentiles)
        first = values.agg(
            F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
            F.min("v").alias("min"), F.max("v").alias("max")).first()
        n = first["count"]
        quants = exact_quantiles(values, n, qs)
    finally:
        values.unpersist()
    names = [f"p{int(round(q * 100))}" for q in qs]
    row = [n] + [_round_py(x, decimals) for x in [first["mean"], first["std"], first["min"]] + quants + [first["max"]]]
    row = [row[0]] + [None if x is None else float(x) for x in row[1:]]
    schema = "count bigint, mean double, std double, min double, " + ", ".join(
        f"{p} double" for p in names) + ", max double"
    return spark.createDataFrame([tuple(row)], schema)


def _edges(lo: float, hi: float, bins: int):
    step = (hi - lo) / bins
    return step, bins / (hi - lo)


def bin_index(v, lo: float, hi: float, bins: int):
    """1-based bin of ``v`` among ``bins`` equal bins over ``[lo, hi]``: bin i covers
    ``[lo + (i-1) * step, lo + i * step)`` and the last also holds ``hi``. The first guess
    from scaling is corrected against the edges, so edges and bins always agree."""
    step, norm = _edges(lo, hi, bins)
    guess = F.least(F.floor((v - F.lit(lo)) * F.lit(norm)), F.lit(bins - 1))
    edge = lambda i: F.lit(lo) + i * F.lit(step)
    fixed = (F.when(v < edge(guess), guess - 1)
             .when((v >= edge(guess + 1)) & (guess != bins - 1), guess + 1)
             .otherwise(guess))
    return (fixed + 1).cast("int")


def weighted_values(df: DataFrame, column: str) -> DataFrame:
    """``v, w``: each distinct non-NULL value of a column as a double, with its count."""
    v = F.col(column).cast("double")
    return df.where(v.isNotNull()).groupBy(v.alias("v")).agg(F.count("*").alias("w"))


def describe_counts(df: DataFrame, column: str, percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """As ``describe`` for a column of small whole numbers, in one pass over the input: the
    statistics come from the number of rows of each distinct value, of which there are few."""
    v, w, n = F.col("v"), F.col("w"), F.col("count")
    sums = weighted_values(df, column).agg(
        F.coalesce(F.sum("w"), F.lit(0)).alias("count"), F.sum(v * w).alias("total"), F.sum(v * v * w).alias("squares"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.percentile(v, list(percentiles), w).alias("p"))
    variance = F.try_divide(F.col("squares") - F.try_divide(F.col("total") * F.col("total"), n), n - 1)
    return sums.select("count", F.try_divide(F.col("total"), n).alias("mean"), F.sqrt(variance).alias("std"), "min",
                       *[F.col("p")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(percentiles)], "max")


def histogram(df: DataFrame, column: str, bins: int, lo: float = None, hi: float = None) -> DataFrame:
    """``bin, lo, hi, n`` for ``bins`` equal-width bins, empty bins included.

    Without ``lo`` and ``hi`` the bins span the smallest to the largest value, widened by
    0.5 each way when those are equal. With them, values outside ``[lo, hi]`` are left
    out. No rows when there is no value. Values are counted once per distinct value, and
    that small table is checkpointed, so the range and the counts take one pass over the
    input."""
    spark = df.sparkSession
    schema = "bin int, lo double, hi double, n bigint"
    weighted = weighted_values(df, column)
    if lo is None or hi is None:
        checkpoint_dir(spark)
        weighted = weighted.checkpoint()
        got = weighted.agg(F.min("v"), F.max("v")).first()
        if got[0] is None:
            return spark.createDataFrame([], schema)
        lo, hi = float(got[0]), float(got[1])
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
    else:
        weighted = weighted.where((F.col("v") >= lo) & (F.col("v") <= hi))
    counts = weighted.groupBy(bin_index(F.col("v"), lo, hi, bins).alias("bin")).agg(F.sum("w").alias("n"))
    step, _ = _edges(lo, hi, bins)
    frame = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (frame.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(step)).alias("lo"),
                    F.when(F.col("bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("bin") * F.lit(step)).alias("hi"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def density(df: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density estimate ``x, density`` on ``points`` evenly spaced x from
    the smallest to the largest value, bandwidth ``std * n^(-1/5)``. No rows when there
    are fewer than two values or they do not vary.

    Equal values are counted once with their weight (a checkpointed table, so the input is
    read once), then every distinct value adds its kernel to the grid points within
    ``KERNEL_REACH`` bandwidths of it; further out the kernel is exactly 0.0 in double
    precision, so the sums are the same as over the whole grid, while a large sample
    (narrow bandwidth) touches only a few points per value. Partial aggregation keeps one
    row per grid point and task before the shuffle; points no value reaches get 0."""
    spark = df.sparkSession
    schema = "x double, density double"
    checkpoint_dir(spark)
    weighted = weighted_values(df, column).checkpoint()
    got = weighted.agg(F.sum("w"), F.sum(F.col("v") * F.col("w")), F.min("v"), F.max("v")).first()
    n, total, mn, mx = got
    if n is None or n < 2:
        return spark.createDataFrame([], schema)
    mean = total / n
    square = weighted.agg(F.sum(F.col("w") * F.pow(F.col("v") - F.lit(mean), 2))).first()[0]
    std = math.sqrt(square / (n - 1))
    if std == 0:
        return spark.createDataFrame([], schema)
    h = std * n ** (-0.2)
    step = (mx - mn) / (points - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    j = F.col("j")
    x = F.when(j == points - 1, F.lit(float(mx))).otherwise(F.lit(float(mn)) + j.cast("double") * F.lit(step))
    kernel = F.col("w") * F.exp(F.lit(-0.5) * F.pow((x - F.col("v")) / F.lit(h), 2))
    reach = KERNEL_REACH * h
    whole = reach >= mx - mn
    if whole:
        # Every value reaches every grid point, so every point gets a sum.
        near = F.sequence(F.lit(0), F.lit(points - 1))
    else:
        # Grid indices within reach of v, widened by one each way against rounding; an
        # empty range gives no rows (a descending sequence would give some).
        first = F.greatest(F.lit(0), F.ceil((F.col("v") - F.lit(reach + mn)) / F.lit(step)).cast("int") - 1)
        last = F.least(F.lit(points - 1), F.floor((F.col("v") + F.lit(reach - mn)) / F.lit(step)).cast("int") + 1)
        near = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    sums = (weighted.select("v", "w", F.explode(near).alias("j"))
            .groupBy("j").agg(F.sum(kernel).alias("s")))
    if whole:
        return sums.select(x.alias("x"), (F.col("s") * F.lit(norm)).alias("density"))
    grid = spark.range(points).select(F.col("id").cast("int").alias("j"))
    # At most one row per grid point, so the sums are small by construction.
    return (grid.join(F.broadcast(sums), "j", "left")
            .select(x.alias("x"), (F.coalesce(F.col("s"), F.lit(0.0)) * F.lit(norm)).alias("density")))


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, n_null`` for every column, most NULLs first."""
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return (counts.unpivot([], df.columns, "column_name", "n_null")
            .select("column_name", F.col("n_null").cast("bigint"))
            .orderBy(F.desc("n_null"), "column_name"))


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """The first ``k`` rows in ``order``; each task keeps its own first k before merging."""
    return df.orderBy(*order).limit(k)


# DuckDB SQL templates that state the same statistics over a subquery ``{values}`` with
# one double column ``v``. They are the reference SQL of the analyses built on them.

def describe_sql(values: str, percentiles=(0.25, 0.5, 0.75), decimals=None) -> str:
    """count, mean, std, min, p<k>..., max of ``v``, rounded half to even when asked."""
    def r(e):
        if decimals is None:
            return f"({e})::DOUBLE"
        scale = 10 ** decimals
        return f"(round_even(({e})::DOUBLE * {scale}, 0) / {scale})::DOUBLE"
    quants = ", ".join(f"{r(f'quantile_cont(v, {q})')} AS p{int(round(q * 100))}" for q in percentiles)
    return (f"WITH vals AS ({values}) SELECT count(v)::BIGINT AS count, {r('avg(v)')} AS mean, "
            f"{r('stddev_samp(v)')} AS std, {r('min(v)')} AS min, {quants}, {r('max(v)')} AS max FROM vals")


def histogram_sql(values: str, bins: int, lo: float = None, hi: float = None) -> str:
    """bin, lo, hi, n for equal bins over the range of ``v`` (or a fixed ``[lo, hi]``)."""
    if lo is None or hi is None:
        rng = ("SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
               "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM vals")
        kept = "vals"
    else:
        rng = f"SELECT {float(lo)}::DOUBLE AS lo, {float(hi)}::DOUBLE AS hi"
        kept = f"(SELECT v FROM vals WHERE v >= {float(lo)} AND v <= {float(hi)})"
    return f"""
WITH vals AS ({values}),
rng AS ({rng}),
prm AS (SELECT lo, hi, (hi - lo) / {bins} AS step FROM rng WHERE lo IS NOT NULL),
edges AS (SELECT i, lo + i * step AS e FROM prm, range(1, {bins}) t(i)),
counts AS (SELECT v, count(*) AS w FROM {kept} GROUP BY v),
binned AS (SELECT c.v, c.w, 1 + count(e.i) AS bin FROM counts c LEFT JOIN edges e ON e.e <= c.v
           GROUP BY c.v, c.w)
SELECT b.i::INTEGER AS bin, (prm.lo + (b.i - 1) * prm.step)::DOUBLE AS lo,
       (CASE WHEN b.i = {bins} THEN prm.hi ELSE prm.lo + b.i * prm.step END)::DOUBLE AS hi,
       coalesce(sum(binned.w), 0)::BIGINT AS n
FROM prm CROSS JOIN range(1, {bins} + 1) b(i) LEFT JOIN binned ON binned.bin = b.i
GROUP BY b.i, prm.lo, prm.hi, prm.step
"""


def density_sql(values: str, points: int = 200) -> str:
    """x, density: Gaussian kernel density of ``v`` on ``points`` grid points."""
    last = points - 1
    return f"""
WITH vals AS ({values}),
s AS (SELECT count(v) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx FROM vals),
p AS (SELECT n, mn, mx, sd * pow(n, -0.2) AS h, (mx - mn) / {last} AS step FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT CASE WHEN j = {last} THEN mx ELSE mn + j * step END AS x FROM p, range(0, {points}) t(j)),
w AS (SELECT v, count(*) AS c FROM vals GROUP BY v)
SELECT grid.x::DOUBLE AS x,
       (sum(w.c * exp(-0.5 * pow((grid.x - w.v) / p.h, 2))) / (p.n * p.h * sqrt(2 * pi())))::DOUBLE AS density
FROM grid CROSS JOIN p CROSS JOIN w GROUP BY grid.x, p.n, p.h
"""
