"""Hierarchical Pitman-Yor language model over words.

Every word of the training texts has a context restaurant for the words after it; all of them
share one parent, the restaurant of single words. In a restaurant, customers are the words seen
and tables the draws from its parent. The seating is sampled by Gibbs sweeps, and the
probabilities that each sweep's seating predicts are averaged.

Pairs of a context and a word are dealt over buckets by a hash of both, so that no frequent word
weighs on one task. A bucket seats its pairs, and owners of words add up what all buckets have
of a word, as context and as customer of the parent, and tell the buckets. Shards of documents
then look up the pairs and words they need for their scores."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.shards import in_shards, text_bytes
from cellscope.steps import Steps, shuffles_freed, written
from cellscope.llm.words import PLACES, mix, text_blocks, word_hashes

END = np.uint64(0x2545F4914F6CDD1D)
DISCOUNT, STRENGTH = 0.7, 5.0
SWEEPS, BURN_IN = 8, 3
KEPT = range(BURN_IN, SWEEPS)
BUCKET_BYTES = 32 << 20
#: Shards look up their pairs in so many turns, so that the shuffles of one turn alone take disk.
TURNS = 3
COUNTED = "bucket int, before binary, word binary, seen binary"
MERGED = "bucket int, owner int, before binary, word binary, seen binary, once binary"
WORDS = "owner int, words binary, counts binary"
SUMS = "owner int, bucket int, words binary, counts binary"
SEATED = "owner int, bucket int, seats binary, customers double, tables double"
FACTS = "bucket int, keys binary, facts binary"
ASKED = "bucket int, shard int, keys binary"
ANSWER = "bucket int, shard int, facts binary"
SCORE = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _tokens(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts with an end after each text, the word before each, and the text of each."""
    words, text, first = [], [], 0
    for _, data, offsets in text_blocks(texts):
        own, bounds = word_hashes(data, offsets)
        words.append(np.insert(own, bounds[1:], END))
        text.append(np.repeat(np.arange(first, first + len(bounds) - 1), np.diff(bounds) + 1))
        first += len(bounds) - 1
    words, text = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (words, text))
    return words, np.r_[END, words[:-1]] if len(words) else words, text.astype(np.int64)


def _pairs(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(before * PLACES[0] + words)


def _bounds(distinct: np.ndarray, parts: int) -> np.ndarray:
    """Bounds of the parts that sorted hashes fall into."""
    of = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    return np.searchsorted(of, np.arange(parts + 1))


def _cut(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of each part that is not empty."""
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:]) if a < b], pa.binary())


def _packed(hashes: np.ndarray) -> bytes:
    """Sorted hashes with all first bytes first, then all second ones and so on, so that the runs
    among them compress."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def _filled(bounds: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(bounds)).astype(np.int32)


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in table.column(name).to_pylist())])


def _same(value: int, n: int) -> pa.Array:
    return pa.array(np.full(n, value, np.int32))


def tables(customers: np.ndarray, pull: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables after seating each dish's customers in turn; ``pull`` is the weight of a new table.

    Up to the 32nd they are seated one by one, later in groups of a sixteenth of those seated, with
    the chance that the middle one of the group has. The mean stays within 1% of seating singly."""
    seated, out = 1, np.minimum(customers, 1).astype(np.float64)
    left = np.flatnonzero(customers > 1)
    while len(left):
        step = max(1, seated // 16)
        come, weight = np.minimum(step, customers[left] - seated), pull[left]
        middle = (come - 1) / 2
        new = weight / (weight + seated - DISCOUNT * out[left])
        new = weight / (weight + seated + middle - DISCOUNT * (out[left] + middle * new))
        out[left] += rng.binomial(come, new)
        seated += step
        left = left[customers[left] > seated]
    return out


def _count(buckets: int):
    """Function that counts the pairs of each batch of texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, before, _ = _tokens(batch)
            pairs, at, seen = np.unique(_pairs(before, words), return_index=True, return_counts=True)
            bounds = _bounds(pairs, buckets)
            yield pa.RecordBatch.from_arrays([pa.array(_filled(bounds)), _cut(before[at], bounds), _cut(words[at], bounds),
                                              _cut(seen.astype(np.uint32), bounds)], ["bucket", "before", "word", "seen"])
    return count


def _merge(buckets: int):
    """Function that adds up a bucket's pairs. Its first row has those seen several times, and the
    hashes of those seen once, which have one table whatever the sweep. The others tell owners each
    word's tokens, tokens after it, and tables of pairs seen once, as word and as context."""
    def merge(counted: pa.Table) -> pa.Table:
        bucket = counted.column("bucket")[0].as_py()
        before, word = _joined(counted, "before", np.uint64), _joined(counted, "word", np.uint64)
        pairs, at, which = np.unique(_pairs(before, word), return_index=True, return_inverse=True)
        seen = np.bincount(which, _joined(counted, "seen", np.uint32), len(pairs)).astype(np.uint32)
        before, word, once = before[at], word[at], seen == 1
        words, index = np.unique(np.r_[word, before], return_inverse=True)
        as_word, as_context = index[:len(word)], index[len(word):]
        counts = np.stack([np.bincount(i, n, len(words)) for n in (seen, once) for i in (as_word, as_context)], 1).astype(np.uint32)
        bounds = _bounds(words, buckets)
        owners = _filled(bounds)
        nothing = [None] * len(owners)
        return pa.table([_same(bucket, len(owners) + 1), pa.array(np.r_[np.int32(-1), owners]), pa.array([before[~once].tobytes(), *nothing], pa.binary()),
                         pa.array([word[~once].tobytes(), *_cut(words, bounds).to_pylist()], pa.binary()),
                         pa.array([seen[~once].tobytes(), *_cut(counts, bounds).to_pylist()], pa.binary()),
                         pa.array([_packed(pairs[once]), *nothing], pa.binary())], ["bucket", "owner", "before", "word", "seen", "once"])
    return merge


def _own(merged: pa.Table) -> pa.Table:
    """An owner's words with their counts from all buckets."""
    words, which = np.unique(_joined(merged, "word", np.uint64), return_inverse=True)
    parts = _joined(merged, "seen", np.uint32).reshape(-1, 4)
    counts = np.stack([np.bincount(which, x, len(words)) for x in parts.T], 1)
    return pa.table([_same(merged.column("owner")[0].as_py(), 1), pa.array([words.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary())],
                    ["owner", "words", "counts"])


def _draws(pairs: pa.Table, seats: pa.Table, sweep: int, whole: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables of a bucket's pairs in a sweep (one each in the first), its distinct words, and the
    places in them of all pairs' words and then contexts. ``whole`` has the number of words and the
    parent's customers and tables, over all buckets."""
    before, word, seen = (_joined(pairs, name, kind) for name, kind in (("before", np.uint64), ("word", np.uint64), ("seen", np.uint32)))
    words, index = np.unique(np.r_[word, before], return_inverse=True)
    if not sweep or not len(seen):
        return np.ones(len(seen)), words, index
    vocabulary, customers, all_tables = whole
    parent, in_context = _joined(seats.sort_by("owner"), "seats", np.float32).reshape(-1, 2).T.astype(np.float64)
    chance = (parent + (STRENGTH + DISCOUNT * all_tables) / vocabulary) / (STRENGTH + customers)
    pull = (STRENGTH + DISCOUNT * in_context[index[len(word):]]) * chance[index[:len(word)]]
    return tables(seen.astype(np.int64), pull, np.random.default_rng([pairs.column("bucket")[0].as_py(), sweep])), words, index


def _seat(buckets: int, sweep: int, whole: tuple[float, float, float]):
    """Function that seats a bucket's pairs and tells owners the tables of each word, as word and as context."""
    def seat(pairs: pa.Table, seats: pa.Table) -> pa.Table:
        draws, words, index = _draws(pairs, seats, sweep, whole)
        counts = np.stack([np.bincount(i, draws, len(words)) for i in (index[:len(draws)], index[len(draws):])], 1).astype(np.uint32)
        bounds = _bounds(words, buckets)
        owners = _filled(bounds)
        return pa.table([pa.array(owners), _same(pairs.column("bucket")[0].as_py(), len(owners)), _cut(words, bounds), _cut(counts, bounds)],
                        ["owner", "bucket", "words", "counts"])
    return seat


def _seat_parent(sweep: int, whole: tuple[float, float, float]):
    """Function that seats an owner's words in the parent and answers every bucket; bucket -1 has all its words."""
    def seat(own: pa.Table, sums: pa.Table) -> pa.Table:
        owner, words = own.column("owner")[0].as_py(), _joined(own, "words", np.uint64)
        _, _, customers, in_context = _joined(own, "counts", np.float64).reshape(-1, 4).T
        at = np.searchsorted(words, _joined(sums, "words", np.uint64))
        more = _joined(sums, "counts", np.uint32).reshape(-1, 2).T
        customers, in_context = (x + np.bincount(at, n, len(words)) for x, n in zip((customers, in_context), more))
        pull = np.full(len(words), (STRENGTH + DISCOUNT * whole[2]) / whole[0])
        own_tables = tables(customers.astype(np.int64), pull, np.random.default_rng([owner, sweep, 1]))
        seats = np.stack([customers - DISCOUNT * own_tables, in_context], 1).astype(np.float32)
        cut = np.cumsum([0, *(len(x) // 8 for x in sums.column("words").to_pylist())])
        n = sums.num_rows
        return pa.table([_same(owner, n + 1), pa.array([*sums.column("bucket").to_pylist(), -1], pa.int32()),
                         pa.array([*(seats[at[a:b]].tobytes() for a, b in zip(cut[:-1], cut[1:])), seats.tobytes()], pa.binary()),
                         pa.array([0.0] * n + [customers.sum()]), pa.array([0.0] * n + [own_tables.sum()])],
                        ["owner", "bucket", "seats", "customers", "tables"])
    return seat


def _facts(bucket: int, keys: np.ndarray, facts: np.ndarray) -> pa.Table:
    order = np.argsort(keys)
    keys, facts = keys[order], facts[order]
    return pa.table([_same(bucket, 1), pa.array([_packed(keys)], pa.binary()), pa.array([facts.astype(np.float32).tobytes()], pa.binary())],
                    ["bucket", "keys", "facts"])


def _learn(texts: DataFrame, buckets: int, steps: Steps) -> tuple[DataFrame, list[tuple[float, float, float]], int]:
    """Facts about all pairs and words of the training texts; the number of words and the parent's
    customers and tables, before the first sweep and after each; and the number of tokens."""
    merged = steps.keep("merged", texts.mapInArrow(_count(buckets), COUNTED).groupBy("bucket").applyInArrow(_merge(buckets), MERGED), large_rows=True)
    own = steps.keep("own", merged.where("owner >= 0").select("owner", "word", "seen").groupBy("owner").applyInArrow(_own, WORDS), large_rows=True)
    pairs = merged.where("owner = -1").drop("owner")
    several = pairs.drop("once").groupBy("bucket")

    def size(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            counts = _joined(batch, "counts", np.float64).reshape(-1, 4)
            yield pa.RecordBatch.from_pydict({"words": [len(counts)], "tokens": [int(counts[:, 0].sum())]})

    sums = own.select("counts").mapInArrow(size, "words long, tokens long").agg(F.sum("words"), F.sum("tokens")).first()
    vocabulary, train_tokens = (x or 0 for x in sums)
    # Before the first sweep, each word has one table in the parent.
    seats, wholes = [], [(vocabulary, 0.0, float(vocabulary))]
    for sweep in range(SWEEPS):
        last = seats[-1] if seats else texts.sparkSession.createDataFrame([], SEATED)
        told = several.cogroup(last.where("bucket >= 0").groupBy("bucket")).applyInArrow(_seat(buckets, sweep, wholes[-1]), SUMS)
        seats.append(steps.keep(f"seats-{sweep}", own.groupBy("owner").cogroup(told.groupBy("owner")).applyInArrow(
            _seat_parent(sweep, wholes[-1]), SEATED), large_rows=True))
        customers, all_tables = seats[-1].where("bucket = -1").agg(F.sum("customers"), F.sum("tables")).first()
        wholes.append((vocabulary, customers or 0.0, all_tables or 0.0))
    numbered = lambda sweeps, which: reduce(DataFrame.unionByName, [seats[i].where(which).withColumn("sweep", F.lit(i)) for i in sweeps])

    def pair_facts(pairs: pa.Table, seats: pa.Table) -> pa.Table:
        """What is left of each pair's count after the discounts, by the tables that the kept sweeps had."""
        sweep_of = seats.column("sweep").to_numpy()
        draws = np.mean([_draws(pairs, seats.filter(pa.array(sweep_of == i - 1)), i, wholes[i])[0] for i in KEPT], 0)
        keys = _pairs(_joined(pairs, "before", np.uint64), _joined(pairs, "word", np.uint64))
        return _facts(pairs.column("bucket")[0].as_py(), keys, _joined(pairs, "seen", np.uint32) - DISCOUNT * draws)

    def word_facts(own: pa.Table, seats: pa.Table) -> pa.Table:
        """Each word's tokens and tokens after it; then, for each kept sweep, its customers left in
        the parent and the tables in its own restaurant."""
        counts = _joined(own, "counts", np.float64).reshape(-1, 4)
        each = [np.frombuffer(x, np.float32).reshape(-1, 2) for x in seats.sort_by("sweep").column("seats").to_pylist()]
        return _facts(buckets + own.column("owner")[0].as_py(), _joined(own, "words", np.uint64), np.hstack([counts[:, :2], *each]))

    # Pairs seen once have one customer at one table, so their keys say all.
    facts = steps.keep("facts", several.cogroup(numbered([i - 1 for i in KEPT], "bucket >= 0").groupBy("bucket")).applyInArrow(pair_facts, FACTS)
                       .unionByName(own.groupBy("owner").cogroup(numbered(KEPT, "bucket = -1").groupBy("owner")).applyInArrow(word_facts, FACTS))
                       .unionByName(pairs.select("bucket", F.col("once").alias("keys"), F.lit(None).cast("binary").alias("facts"))), large_rows=True)
    steps.drop("merged", "own", *[f"seats-{sweep}" for sweep in range(SWEEPS)])
    return facts, wholes, train_tokens


def score(documents: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``, one row per input row.

    The model learns from documents that are not ``held_out`` (a null counts as false) and scores
    all. A text is its lower-cased words and an end; a null text is empty, so it has the end alone.
    ``n_known`` counts tokens that training has, ``base_score`` is the text's log10 probability by
    single words with one added to each count, and ``score`` that by the model; the perplexity of a
    text is 10 to the power of ``-score / n_tokens``. Other columns are ignored, and an empty table
    gives no rows."""
    steps = Steps(documents.sparkSession)
    held_out = F.coalesce(held_out, F.lit(False))
    total = text_bytes(documents)
    shards, buckets = in_shards(documents, total, held_out), total // BUCKET_BYTES + 1
    facts, wholes, train_tokens = _learn(documents.where(~held_out).select("text"), buckets, steps)
    vocabulary = wholes[0][0]

    def ask(docs: pa.Table) -> pa.Table:
        words, before, _ = _tokens(docs)
        asked = [np.unique(_pairs(before, words)), np.unique(words)]
        bounds = [_bounds(x, buckets) for x in asked]
        where = np.r_[_filled(bounds[0]), _filled(bounds[1]) + np.int32(buckets)]
        return pa.table([pa.array(where, pa.int32()), _same(docs.column("shard")[0].as_py(), len(where)),
                         pa.array([_packed(keys[a:b]) for keys, own in zip(asked, bounds) for a, b in zip(own[:-1], own[1:]) if a < b], pa.binary())], ["bucket", "shard", "keys"])

    def answer(asked: pa.Table, facts: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int32(), pa.int32(), pa.binary())], ["bucket", "shard", "facts"])
        width = 1 if asked.column("bucket")[0].as_py() < buckets else 2 + 2 * len(KEPT)
        known = np.concatenate([np.zeros(0, np.uint64), *map(_unpacked, facts.column("keys").to_pylist())])
        values = [np.full(len(keys) // 8, 1 - DISCOUNT, np.float32) if own is None else np.frombuffer(own, np.float32)
                  for keys, own in zip(facts.column("keys").to_pylist(), facts.column("facts").to_pylist())]
        values = np.concatenate([*values, np.zeros(width, np.float32)]).reshape(-1, width)
        order = np.argsort(known)
        known, values = np.r_[known[order], np.uint64(0)], values[np.r_[order, len(order)]]
        out = []
        for x in asked.column("keys").to_pylist():
            keys = _unpacked(x)
            at = np.searchsorted(known[:-1], keys)
            out.append(pa.compress(values[np.where(known[at] == keys, at, len(known) - 1)].tobytes(), "zstd", asbytes=True))
        return pa.table([asked.column("bucket"), asked.column("shard"), pa.array(out, pa.binary())], ["bucket", "shard", "facts"])

    def judge(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words, before, text = _tokens(docs)
        pairs, at, pair = np.unique(_pairs(before, words), return_index=True, return_inverse=True)
        distinct, word = np.unique(words, return_inverse=True)
        found = b"".join(pa.CompressedInputStream(pa.BufferReader(x), "zstd").read() for x in answers.sort_by("bucket").column("facts").to_pylist())
        found = np.frombuffer(found, np.float32).astype(np.float64)
        left, (known, after, *seated) = found[:len(pairs)], found[len(pairs):].reshape(len(distinct), -1).T
        context = np.searchsorted(distinct, before[at])
        # Only the share that the parent adds differs between sweeps here; ``left`` is a mean already.
        from_parent = np.zeros(len(pairs))
        for i, parent, in_context in zip(KEPT, seated[::2], seated[1::2]):
            _, customers, all_tables = wholes[i + 1]
            single = (parent + (STRENGTH + DISCOUNT * all_tables) / (vocabulary + 1)) / (STRENGTH + customers)
            from_parent += (STRENGTH + DISCOUNT * in_context[context]) * single[word[at]] / len(KEPT)
        chance = np.log10((left + from_parent) / (STRENGTH + after[context]))
        base = np.log10((known + 1) / (train_tokens + vocabulary + 1))
        n = docs.num_rows
        count = lambda values: np.bincount(text, values, n)
        return pa.table([docs.column("doc_id"), docs.column("held_out"), pa.array(np.bincount(text, minlength=n), pa.int64()),
                         pa.array(count((known > 0)[word]).astype(np.int64)), pa.array(np.full(n, train_tokens)), pa.array(count(base[word])),
                         pa.array(count(chance[pair]))], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    with shuffles_freed(documents.sparkSession):
        answers = reduce(DataFrame.unionByName, [
            written(shards.where(F.col("shard") % TURNS == turn).groupBy("shard").applyInArrow(ask, ASKED).groupBy("bucket")
                    .cogroup(facts.groupBy("bucket")).applyInArrow(answer, ANSWER)) for turn in range(TURNS)])
    steps.drop("facts")
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(judge, SCORE)
