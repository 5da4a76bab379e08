"""Documents in shards of bounded size, which tasks can read twice from one shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD_BYTES = 8 << 20


def text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def in_shards(documents: DataFrame, total: int, held_out=None) -> DataFrame:
    """``shard, doc_id, text`` and ``held_out``, so that a shard has about ``SHARD_BYTES`` of text; one
    document always lies in one shard."""
    return documents.select(F.pmod(F.xxhash64("doc_id"), F.lit(total // SHARD_BYTES + 1)).cast("int").alias("shard"),
                            F.col("doc_id").cast("long"), "text", (F.lit(False) if held_out is None else held_out).alias("held_out"))
