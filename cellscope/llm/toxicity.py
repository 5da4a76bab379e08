"""Toxicity scores from a small convolutional text classifier, trained in Spark tasks with numpy.

Every word has a hashed embedding, the sum of a vector of the word and one of its first
bytes, so that forms of one stem share what is learned. Filters of several widths run over
the words, each filter keeps its maximum over the whole text, and a logistic layer weighs
the maxima. A threshold is calibrated for each language, and scores are shifted so that the
threshold of the text's language is the same score everywhere. The language is that which
the text itself suggests.

All labelled texts are learned from. They lie in shards, one to a task; in each epoch every task
goes on from the same model over its shard, and the models that come out are averaged."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import language_id
from cellscope.llm.words import LOWER, range_hashes, text_blocks, word_spans
from cellscope.session import checkpoint_dir
from cellscope.steps import shuffles_freed

BUCKETS = 1 << 17
STEM_BYTES = 5
DIMENSION = 8
WIDTHS = (1, 2, 3)
FILTERS = 8
#: The score at which a text counts as toxic.
THRESHOLD = 0.3
SCORE = "doc_id long, score double, predicted int"
EPOCHS, RATE = 6, 0.05
#: Labelled texts to a shard; beyond so many shards, they grow instead.
SHARD_TEXTS, MOST_SHARDS = 4096, 256
#: Parameters are averaged in blocks of so many rows.
BLOCK_ROWS = 1 << 12
#: Scores are counted in steps of 1 / 256 when thresholds are set.
SCORE_STEPS = 256
_ENDS = np.cumsum([BUCKETS, BUCKETS, len(WIDTHS) * max(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS // DIMENSION, 1])

# Width and place in it of each filter, in the order of ``_convolve``, and the words that it covers.
_WIDTH_OF, _FILTER_OF = (x.reshape(-1) for x in np.indices((len(WIDTHS), FILTERS)))
_PLACES = np.arange(max(WIDTHS))
_IN_WIDTH = _PLACES < np.array(WIDTHS)[_WIDTH_OF][:, None]


def _parts(numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Views of a model's parameters: the vector of each bucket of words and of first bytes, the filters (width,
    place, dimension, filter; zero beyond a width), their weights and the bias."""
    words, stems, filters, weights, bias = np.split(numbers, _ENDS[:-1])
    return words, stems, filters.reshape(len(WIDTHS), max(WIDTHS), DIMENSION, FILTERS), weights.reshape(-1), bias[0, :1]


@dataclass
class ToxicityModel:
    parameters: np.ndarray  # rows of ``DIMENSION`` numbers, see ``_parts``
    shift: np.ndarray       # for each language, the raw score that counts as toxic; last: any other
    languages: language_id.LanguageFilters


def word_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of each word and of its first bytes, and the bounds of each text's words."""
    low = LOWER[data]
    starts, ends, bounds = word_spans(low, offsets)
    mask = np.uint64(BUCKETS - 1)
    stem_ends = np.minimum(ends, starts + STEM_BYTES)
    return ((range_hashes(low, starts, ends) & mask).astype(np.int32),
            (range_hashes(low, starts, stem_ends) & mask).astype(np.int32), bounds)


def _convolve(filters: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Value of each filter (width by width) at each word; what lies past the end is zero."""
    out = np.zeros((len(vectors), len(WIDTHS), FILTERS), np.float32)
    for k, width in enumerate(WIDTHS):
        for j in range(min(width, len(vectors))):
            out[:len(vectors) - j, k] += vectors[j:] @ filters[k, j]
    return out.reshape(len(vectors), -1)


def _raw_scores(parameters: np.ndarray, words: np.ndarray, stems: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The weighted sum of each filter's maximum over each text, 0 at least."""
    word_vectors, stem_vectors, filters, weights, bias = _parts(parameters)
    gap = max(WIDTHS) - 1
    count = np.diff(bounds)
    place = np.arange(len(words)) + np.repeat(np.arange(len(count)) * gap, count)
    vectors = np.zeros((len(words) + gap * len(count), DIMENSION), np.float32)
    vectors[place] = word_vectors[words] + stem_vectors[stems]
    values = _convolve(filters, vectors)
    out = np.zeros((len(count), values.shape[1]), np.float32)
    filled = count > 0
    if filled.any():
        starts = (bounds[:-1] + np.arange(len(count)) * gap)[filled]
        out[filled] = np.maximum(0, np.maximum.reduceat(values, starts))
    return out @ weights + bias


def _judged(model: ToxicityModel, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Raw score and language (-1: none) of each text."""
    raw, language = np.zeros(batch.num_rows), np.full(batch.num_rows, -1)
    for rows, data, offsets in text_blocks(batch, limit=1 << 18):
        raw[rows] = _raw_scores(model.parameters, *word_buckets(data, offsets))
        if model.languages.languages:
            found = language_id.shares(model.languages, data, offsets)
            language[rows] = np.where(found.max(1) > 0, found.argmax(1), -1)
    return raw, language


def _bucket_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many clean and toxic texts each bucket occurs; those of first bytes come after those of words."""
    seen = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for rows, data, offsets in text_blocks(batch):
            words, stems, bounds = word_buckets(data, offsets)
            text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds)) * (2 * BUCKETS)
            text, bucket = np.divmod(np.unique(np.concatenate([text + words, text + BUCKETS + stems])), 2 * BUCKETS)
            for label in (0, 1):
                seen[label] += np.bincount(bucket[toxic[rows][text] == label], minlength=2 * BUCKETS)
    bucket = np.flatnonzero(seen.any(0))
    yield pa.RecordBatch.from_pydict({"bucket": bucket.astype(np.int32), "clean": seen[0, bucket], "toxic": seen[1, bucket]})


def _first_parameters(texts: DataFrame, share: float, seed: int = 5) -> np.ndarray:
    """The first dimension of the vectors starts at the smoothed log odds of a bucket among toxic
    texts, since the maximum of a filter passes gradients to one place only and would seldom
    find rare words from a random start."""
    rng = np.random.default_rng(seed)
    found = (texts.mapInArrow(_bucket_texts, "bucket int, clean long, toxic long").groupBy("bucket")
             .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())
    seen = np.zeros((2, 2 * BUCKETS))
    seen[:, found.column("bucket").to_numpy()] = found.column("clean").to_numpy(), found.column("toxic").to_numpy()
    start = np.log(share / (1 - share))
    out = np.zeros((_ENDS[-1], DIMENSION), np.float32)
    out[:2 * BUCKETS] = rng.normal(0, 0.01, (2 * BUCKETS, DIMENSION))
    out[:2 * BUCKETS, 0] = np.clip(np.log((seen[1] + 4 * share) / (seen[0] + 4 * (1 - share))) - start, -1, 4) / 2
    _, _, filters, weights, bias = _parts(out)
    for k, width in enumerate(WIDTHS):
        filters[k, :width] = rng.normal(0, 0.2, (width, DIMENSION, FILTERS))
        filters[k, :width, 0] = rng.uniform(0.5, 1, (width, FILTERS)) / width
    weights[:], bias[:] = 2 / len(weights), start
    return out


def _learn(parameters: tuple[np.ndarray, ...], squares: tuple[np.ndarray, ...], words: np.ndarray, stems: np.ndarray, toxic: int) -> None:
    """Move the parameters by one text; each moves less the more it has moved (``squares``)."""
    word_vectors, stem_vectors, filters, weights, bias = parameters
    vectors = np.zeros((len(words) + max(WIDTHS) - 1, DIMENSION), np.float32)
    vectors[:len(words)] = word_vectors[words] + stem_vectors[stems]
    values = _convolve(filters, vectors)[:len(words)]
    at = values.argmax(0)
    top = np.maximum(0, values[at, np.arange(values.shape[1])])
    error = 1 / (1 + np.exp(-float(top @ weights + bias[0]))) - toxic
    back = np.where(top > 0, error * weights, 0).astype(np.float32)
    window = at[:, None] + _PLACES
    inside = _IN_WIDTH & (window < len(words))
    moved = (back[:, None] * inside)[..., None]
    to_vectors = (filters[_WIDTH_OF, :, :, _FILTER_OF] * moved)[inside]
    to_filters = np.zeros_like(filters)
    to_filters[_WIDTH_OF, :, :, _FILTER_OF] = vectors[window] * moved
    for table, squared, step in ((filters, squares[2], to_filters), (weights, squares[3], (error * top).astype(np.float32))):
        squared += step * step
        table -= RATE * step / np.sqrt(squared)
    for table, squared, ids in ((word_vectors, squares[0], words), (stem_vectors, squares[1], stems)):
        own, which = np.unique(ids[window[inside]], return_inverse=True)
        step = np.zeros((len(own), DIMENSION), np.float32)
        np.add.at(step, which, to_vectors)
        squared[own] += step * step
        table[own] -= RATE * step / np.sqrt(squared[own])
    squares[4][:] += error * error
    bias -= RATE * 0.2 * error


def _epoch(texts: DataFrame, parameters: np.ndarray, squares: np.ndarray, epoch: int) -> None:
    """Learn from every text once. Rows of parameters become their mean over the shards that moved them."""
    shared = texts.sparkSession.sparkContext.broadcast((parameters, squares))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = shared.value[1]
        own = np.stack(shared.value)
        views = [_parts(x) for x in own]
        shard = TaskContext.get().partitionId()
        rng = np.random.default_rng([epoch, shard])
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for rows, data, offsets in text_blocks(batch):
                words, stems, bounds = word_buckets(data, offsets)
                for i in rng.permutation(np.flatnonzero(np.diff(bounds))):
                    _learn(*views, words[bounds[i]:bounds[i + 1]], stems[bounds[i]:bounds[i + 1]], toxic[rows][i])
        moved = np.flatnonzero((own[1] != before).any(1))
        for rows in np.split(moved, np.flatnonzero(np.diff(moved // BLOCK_ROWS)) + 1):
            if len(rows):
                yield pa.RecordBatch.from_pydict({"block": [int(rows[0]) // BLOCK_ROWS], "shard": [shard],
                                                  "rows": [rows.tobytes()], "numbers": [own[:, rows].tobytes()]})

    def average(shards: pa.Table) -> pa.Table:
        total, n = np.zeros((2, BLOCK_ROWS, DIMENSION)), np.zeros(BLOCK_ROWS)
        for one in shards.sort_by("shard").to_pylist():
            rows = np.frombuffer(one["rows"], np.int64) % BLOCK_ROWS
            total[:, rows] += np.frombuffer(one["numbers"], np.float32).reshape(2, -1, DIMENSION)
            n[rows] += 1
        rows = np.flatnonzero(n)
        mean = (total[:, rows] / n[rows][:, None]).astype(np.float32)
        return pa.table({"rows": [(rows + shards.column("block")[0].as_py() * BLOCK_ROWS).tobytes()], "numbers": [mean.tobytes()]})

    means = (texts.mapInArrow(learn, "block long, shard long, rows binary, numbers binary")
             .groupBy("block").applyInArrow(average, "rows binary, numbers binary"))
    for one in means.collect():
        rows = np.frombuffer(one["rows"], np.int64)
        parameters[rows], squares[rows] = np.frombuffer(one["numbers"], np.float32).reshape(2, -1, DIMENSION)
    shared.destroy()


def _set_thresholds(held: DataFrame, model: ToxicityModel, stands_for: np.ndarray) -> None:
    """Give each language the threshold that is best for its texts, where it has ten toxic ones."""
    shared = held.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, language = _judged(shared.value, batch)
            yield pa.RecordBatch.from_pydict({"language": language.astype(np.int32), "raw": raw, "toxic": batch.column("toxic")})

    steps = (held.mapInArrow(judge, "language int, raw double, toxic int").withColumn("step", F.floor(F.col("raw") * SCORE_STEPS))
             .rollup("step", "language").agg(F.grouping("language").alias("all"), F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"),
                                             F.min("raw").alias("low"), F.max("raw").alias("high"))
             .where("step is not null").orderBy(F.desc("step")).toArrow())
    every, language, n, toxic, low, high = (steps.column(x).to_numpy() for x in ("all", "language", "n", "toxic", "low", "high"))
    shared.destroy()
    for k in (-1, *range(len(model.languages.languages))):
        own = every == 1 if k < 0 else (every == 0) & (language == k)
        if toxic[own].sum() >= (1 if k < 0 else 10):
            model.shift[k] = _best_threshold(low[own], high[own], (n - toxic)[own] * stands_for[0], toxic[own] * stands_for[1])
        elif k >= 0:
            model.shift[k] = model.shift[-1]


def _best_threshold(low: np.ndarray, high: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """Middle of the gap between raw scores that gives the best F1. Scores come in groups, highest first, with
    their bounds and numbers of texts."""
    hits = np.cumsum(toxic)
    best = int((2 * hits / (np.cumsum(clean + toxic) + hits[-1])).argmax())
    return float((low[best] + high[best + 1]) / 2 if best + 1 < len(low) else low[best])


def fit(documents: DataFrame, labels: DataFrame, max_documents: int | None = None) -> ToxicityModel:
    """Train on the ``text`` of all documents that ``labels`` (``doc_id, toxic``) covers.

    One labelled document in five is left out of the training, and thresholds are calibrated on those.
    Rows with a null label or text teach nothing, and the order of rows does not matter. Documents' ``lang``
    only serves to learn what the languages look like.

    ``max_documents`` makes training shorter: of each label only so many documents are read, those whose ids have the
    smallest hashes, and thresholds are set as if all were read, with each label as frequent as in all."""
    spark = documents.sparkSession
    checkpoint_dir(spark)
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    filled = documents.where("text is not null").select("doc_id", "text")
    known = known.join(filled.select("doc_id"), "doc_id", "left_semi")  # labels of other documents must not count
    n = np.zeros(2)
    for row in known.groupBy("toxic").count().collect():
        n[row["toxic"]] = row["count"]
    read = n if max_documents is None else np.minimum(n, max_documents)
    if max_documents is not None:
        clean, toxic = (known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(max_documents) for label in (0, 1))
        known = clean.unionByName(toxic)
    languages = language_id.fit(documents, max_documents=None)
    shards = int(np.clip(np.ceil(read.sum() / SHARD_TEXTS), 1, MOST_SHARDS))
    place = F.xxhash64("doc_id", F.lit(5))
    with shuffles_freed(spark):
        # A checkpoint keeps its partitions, so that each task finds the same shard in every epoch.
        texts = (filled.repartition(shards, "doc_id")
                 .join(known.repartition(shards, "doc_id"), "doc_id").sortWithinPartitions(place, "doc_id", "toxic", "text")
                 .select("text", "toxic", (F.pmod(place, F.lit(5)) == 0).alias("held")).checkpoint())
    share = float(np.clip(read[1] / read.sum() if read.any() else 0.5, 0.01, 0.99))
    taught = texts.where("not held").select("text", "toxic")
    parameters = _first_parameters(taught, share)
    squares = np.full_like(parameters, 1e-3)
    for epoch in range(EPOCHS):
        _epoch(taught, parameters, squares, epoch)
    model = ToxicityModel(parameters, np.zeros(len(languages.languages) + 1), languages)
    _set_thresholds(texts.where("held").select("text", "toxic"), model, n / np.maximum(1, read))
    return model


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted``, one row per input row, from the column ``text`` alone.

    ``score`` is between 0 and 1, and ``predicted`` is 1 from a score of 0.3 on. A null or
    empty text is scored as a text without words. Other columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, language = _judged(shared.value, batch)
            raw -= shared.value.shift[language]
            out = 1 / (1 + np.exp(-np.clip(raw + np.log(THRESHOLD / (1 - THRESHOLD)), -50, 50)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": out,
                                              "predicted": (out >= THRESHOLD).astype(np.int32)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, SCORE)
