"""Full grids from long tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.session import checkpoint_dir


def fill_grid(df: DataFrame, row_keys, column: str, value: str, fill=None, columns=None) -> DataFrame:
    """Every observed row key with every value of ``column`` (those in ``columns``, or all
    non-NULL ones in ``df``): ``value`` where ``df`` has the pair, ``fill`` elsewhere.

    ``df`` is an aggregated table with at most one row per (row keys, column). Its labels stay
    in Spark, in one array that every row key is expanded against, so there may be any
    number of them."""
    row_keys = list(row_keys)
    if columns is None:
        # Keys, labels and values each read df; the checkpoint keeps it from being computed thrice.
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint()
        labels = df.agg(F.sort_array(F.collect_set(column))).scalar()
    else:
        labels = F.array(*[F.lit(c) for c in columns]).cast(f"array<{df.schema[column].dataType.simpleString()}>")
    cells = df.select(*row_keys).distinct().select(*row_keys, F.explode(labels).alias(column))
    keys = [*row_keys, column]
    found = df.select(*[F.col(k).alias(f"_{i}") for i, k in enumerate(keys)], F.col(value))
    same = [F.col(k).eqNullSafe(F.col(f"_{i}")) for i, k in enumerate(keys)]
    got = F.col(value) if fill is None else F.coalesce(value, F.lit(fill).cast(df.schema[value].dataType))
    return cells.join(found, same, "left").select(*keys, got.alias(value))
