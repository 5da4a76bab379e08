"""Language identification with bit-sliced Bloom filters of byte n-grams.

All languages share one array of slots; bit i of a slot belongs to the filter of language i.
The AND of an n-gram's slots is therefore the set of all languages that contain it. A text
goes to the language holding the largest share of its n-grams, after correcting each
language's count for the false positives of its filter."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.words import LOWER, mix, text_blocks

GRAM = 4
HASHES = 2
#: A task counts its n-grams whenever it holds so many.
HELD_GRAMS = 1 << 21
PREDICTION = "doc_id long, lang_pred string, score double"


@dataclass
class LanguageFilters:
    """``slots[i, w]``: the languages (64 to a word) whose filter has bit i; ``false_rate``:
    for each language the chance that an n-gram outside it passes."""
    languages: list[str]
    slots: np.ndarray
    false_rate: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram at each byte; the last ones of a text run into the next and must be left out."""
    low = LOWER[data].astype(np.uint32)
    grams = np.zeros(max(0, len(low) - GRAM + 1), np.uint32)
    for i in range(GRAM):
        grams |= low[i:i + len(grams)] << np.uint32(8 * i)
    return grams


def _places(grams: np.ndarray, size: int) -> Iterator[np.ndarray]:
    mixed = grams * np.uint32(0x9E3779B1)
    mixed ^= mixed >> np.uint32(15)
    for factor in (0x85EBCA77, 0xC2B2AE3D)[:HASHES]:
        yield (mixed * np.uint32(factor)) >> np.uint32(33 - size.bit_length())


def _gram_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and n-gram, in how many documents it occurs; a pair may come in several rows."""
    found: dict[str, list[np.ndarray]] = {}
    held = 0

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, parts in found.items():
            gram, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(gram)),
                                              "gram": gram.astype(np.int64), "n": n.astype(np.int64)})

    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for rows, data, offsets in text_blocks(batch):
            grams = _grams(data)
            for lang, a, b in zip(langs[rows], offsets[:-1], offsets[1:]):
                own = np.unique(grams[a:max(a, b - GRAM + 1)])
                found.setdefault(lang, []).append(own)
                held += len(own)
            if held >= HELD_GRAMS:
                yield from counted()
                found, held = {}, 0
    yield from counted()


def fit(documents: DataFrame, max_documents: int | None = 2000, least_share: float = 0.02) -> LanguageFilters:
    """Filters of the languages in ``lang`` from the ``text`` of the given documents.

    Of each language about ``max_documents`` documents are read, chosen by a hash of the id; without a
    number, all are.
    An n-gram belongs to a language when at least ``least_share`` of its documents hold it:
    names, typing errors and quotes bring nearly every n-gram into every language once, so
    that without this all languages would contain the same ones. Rows with a null
    ``lang`` or text teach nothing."""
    known = documents.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return LanguageFilters([], np.zeros((2, 1), np.uint64), np.zeros(0))
    sample, read = known.drop("doc_id"), counts
    if max_documents is not None:
        share = F.lit(0.0)
        for lang, n in counts.items():
            share = F.when(F.col("lang") == lang, F.lit(max_documents / n)).otherwise(share)
        sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).drop("doc_id")
        read = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    least = F.lit(1.0)
    for lang, n in read.items():
        least = F.when(F.col("lang") == lang, F.lit(max(1.0, n * least_share))).otherwise(least)
    grams = (sample.mapInArrow(_gram_documents, "lang string, gram long, n long").groupBy("lang", "gram")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "gram").toArrow())
    languages = sorted(read, key=lambda x: (-counts[x], x))
    size = 1 << max(10, int(np.ceil(np.log2(16 * max(1, grams.num_rows)))))
    slots = np.zeros((size, (len(languages) + 63) // 64), np.uint64)
    names, values = np.array(grams.column("lang").to_pylist(), object), grams.column("gram").to_numpy().astype(np.uint32)
    rate = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        for place in _places(values[names == lang], size):
            slots[place, i // 64] |= np.uint64(1 << (i % 64))
        rate[i] = np.mean((slots[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)) ** HASHES
    return LanguageFilters(languages, slots, rate)


def shares(model: LanguageFilters, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text and language, the share of the text's n-grams that the language holds,
    corrected for false positives."""
    grams = _grams(data)
    masks = None
    for place in _places(grams, len(model.slots)):
        masks = model.slots[place] if masks is None else masks & model.slots[place]
    first = np.minimum(offsets[:-1], len(grams))
    last = np.maximum(first, np.minimum(offsets[1:] - GRAM + 1, len(grams)))
    out = np.zeros((len(first), len(model.languages)))
    hits = np.zeros(len(grams) + 1, np.int32)
    for i, rate in enumerate(model.false_rate):
        np.cumsum((masks[:, i // 64] >> np.uint64(i % 64)).astype(np.uint8) & 1, dtype=np.int32, out=hits[1:])
        out[:, i] = (hits[last] - hits[first]) / np.maximum(1, last - first)
        out[:, i] = np.maximum(0, out[:, i] - rate) / (1 - rate)
    return out


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score``, one row per input row, from the column ``text`` alone.

    ``lang_pred`` is one of the model's languages and ``score`` its part of all languages'
    shares. A null text and a text without a letter are ``und`` with score 0; so is every
    text when the model has no languages. A text too short for an n-gram, or without a known
    one, gets the most common language with score 0."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for batch in batches:
            letters = batch.column("letters").to_numpy(zero_copy_only=False)
            best, score = np.full(len(letters), len(names) - 1), np.zeros(len(letters))
            for rows, data, offsets in text_blocks(batch) if model.languages else ():
                found = shares(model, data, offsets)
                best[rows], total = found.argmax(1), found.sum(1)
                score[rows] = found.max(1) / np.where(total > 0, total, 1)
            best[~letters], score[~letters] = len(names) - 1, 0
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()),
                                              "score": score})

    return (documents.select(F.col("doc_id").cast("long"), "text", has_letter(F.col("text")).alias("letters"))
            .mapInArrow(predict, PREDICTION))
