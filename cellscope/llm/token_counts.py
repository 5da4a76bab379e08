"""Exact histogram of encoded document lengths, and what it answers for context limits."""

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODINGS: dict[str, object] = {}


def encoding(path: str):
    """The byte-level BPE encoding of a file with one base64 token and its rank per line; read
    once in each process."""
    if path not in _ENCODINGS:
        import tiktoken
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        _ENCODINGS[path] = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return _ENCODINGS[path]


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``n_tokens``, one row per input row: the length of the encoded ``text``, 0 for null.

    ``vocabulary`` is a rank file that every machine has at that path; by default the one
    in the folder that the environment variable TOKENIZER_DIR names there."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n_tokens": pa.array(
                [len(encode(text.as_py() or "")) for text in batch.column("text")], pa.int64())})

    return documents.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(counts: DataFrame) -> DataFrame:
    """One row per length ``n_tokens`` that occurs, from the lengths of all documents.

    ``documents`` have the length; ``documents_up_to`` have at most it, ``share_up_to`` of
    all (so the first row where it reaches q holds the q-quantile); ``total_tokens`` are those
    of documents up to it; and ``truncated_tokens`` are what is left of all documents when
    each is cut to this many tokens. An empty table gives no rows. The running sums are over
    distinct lengths, at most as many as the longest document has tokens."""
    lengths = counts.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
    below, above, every = Window.orderBy("n_tokens"), Window.orderBy(F.desc("n_tokens")), Window.partitionBy()
    longer = F.sum("documents").over(above) - F.col("documents")
    return (lengths.withColumn("documents_up_to", F.sum("documents").over(below))
            .withColumn("share_up_to", F.col("documents_up_to") / F.sum("documents").over(every))
            .withColumn("total_tokens", F.sum(F.col("documents") * F.col("n_tokens")).over(below))
            .withColumn("truncated_tokens", F.col("total_tokens") + longer * F.col("n_tokens")))



def tokens_within(histogram: DataFrame, context_limit: int) -> int:
    """Tokens left when every document is cut to ``context_limit``, which need not be the length
    of a document: the row of the longest length within it says how many are longer."""
    last = histogram.where(F.col("n_tokens") <= context_limit).orderBy(F.desc("n_tokens")).first()
    if last is None:
        return context_limit * (histogram.agg(F.sum("documents")).first()[0] or 0)
    longer = round(last["documents_up_to"] / last["share_up_to"]) - last["documents_up_to"]
    return last["total_tokens"] + longer * context_limit
