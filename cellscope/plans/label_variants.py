"""Spellings of one label: process and purpose texts that differ by case, blanks or a few characters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def plain(text: Column) -> Column:
    """The text in lower case without white space, no-break spaces included."""
    return F.lower(F.regexp_replace(text, r"(?U)\s", ""))


def _pieces(text: Column, edits: int) -> Column:
    """``number, piece, length``: the text cut into one piece more than there may be edits."""
    length, parts = F.length(text), edits + 1
    start = lambda i: F.floor(length * i / parts).cast("int")
    return F.array(*[F.struct(F.lit(i).alias("number"), F.substring(text, start(i) + 1, start(i + 1) - start(i)).alias("piece"), length.alias("length"))
                     for i in range(parts)])


def _lookups(text: Column, edits: int) -> Column:
    """The pieces that texts up to ``edits`` shorter would have to share with this one, at every place
    that so many edits can shift them to."""
    own, parts = F.length(text), edits + 1
    found = []
    for shorter in range(edits + 1):
        length = own - shorter
        for i in range(parts):
            start = F.floor(length * i / parts).cast("int")
            size = F.floor(length * (i + 1) / parts).cast("int") - start
            for shift in range(-edits, edits + 1):
                at = start + shift
                found.append(F.when((length >= 0) & (at >= 0) & (at + size <= own), F.struct(
                    F.lit(i).alias("number"), F.substring(text, at + 1, size).alias("piece"), length.alias("length"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_texts(texts: DataFrame, scope: str, text: str, edits: int = MOST_EDITS) -> DataFrame:
    """``scope, one, other, distance``: the pairs of distinct texts of a scope at most ``edits`` single-character
    edits apart; ``one`` is the shorter, of equally long ones the first.

    Of the edits + 1 pieces of a text, at least one is left whole by so many edits, so only texts that
    share a piece near its old place are compared."""
    known = texts.select(scope, text).distinct()
    shorter = known.select(scope, F.col(text).alias("one"), F.inline(_pieces(F.col(text), edits)))
    longer = known.select(scope, F.col(text).alias("other"), F.inline(_lookups(F.col(text), edits)))
    order = (F.length("one") < F.length("other")) | (F.col("one") < F.col("other"))
    pairs = shorter.join(longer, [scope, "number", "piece", "length"]).where(order).select(scope, "one", "other").distinct()
    return pairs.withColumn("distance", F.levenshtein("one", "other", edits)).where("distance >= 0")


def label_variants(meta: DataFrame, process_map: DataFrame) -> DataFrame:
    """``label, text_a, text_b, distance, n_workbooks_a, n_workbooks_b``: distinct texts of one label column that
    are at most two characters apart without white space and case, with the workbooks listed with each.
    ``Process`` texts of both mappings are taken together; NULL is no text."""
    used = None
    for dim, label in ((meta, "Process"), (meta, "Purpose"), (process_map, "Process")):
        rows = dim.where(F.col(label).isNotNull()).select(F.lit(label).alias("label"), F.col(label).alias("text"), "WB")
        used = rows if used is None else used.unionByName(rows)
    texts = used.distinct().groupBy("label", "text").agg(F.count("WB").alias("n")).withColumn("plain", plain(F.col("text")))
    near = similar_texts(texts, "label", "plain")
    same = texts.select("label", F.col("plain").alias("one"), F.col("plain").alias("other"), F.lit(0).alias("distance")).distinct()
    side = lambda name: texts.select("label", F.struct("text", "n").alias(name), F.col("plain").alias(name + "_plain"))
    pairs = (near.unionByName(same).join(side("x").withColumnRenamed("x_plain", "one"), ["label", "one"])
             .join(side("y").withColumnRenamed("y_plain", "other"), ["label", "other"])
             .where("distance > 0 or x.text < y.text"))
    first, last = F.least("x", "y"), F.greatest("x", "y")  # compared by text first
    return pairs.select("label", first["text"].alias("text_a"), last["text"].alias("text_b"), "distance",
                        first["n"].alias("n_workbooks_a"), last["n"].alias("n_workbooks_b"))


# Reference SQL (DuckDB, over views named after the tables). Its distance counts bytes, so it holds for ASCII labels.

LABEL_VARIANTS_SQL = """
WITH used AS (SELECT 'Process' AS label, Process AS text, WB FROM workbook_meta UNION SELECT 'Process', Process, WB FROM workbook_process_map
              UNION SELECT 'Purpose', Purpose, WB FROM workbook_meta),
texts AS (SELECT label, text, count(WB)::BIGINT AS n, lower(regexp_replace(text, '[\\s\\x0b\\x{85}\\p{Z}]', '', 'g')) AS plain
          FROM used WHERE text IS NOT NULL GROUP BY label, text)
SELECT a.label, a.text AS text_a, b.text AS text_b, levenshtein(a.plain, b.plain)::INT AS distance, a.n AS n_workbooks_a, b.n AS n_workbooks_b
FROM texts a JOIN texts b ON a.label = b.label AND a.text < b.text WHERE levenshtein(a.plain, b.plain) <= 2
"""
