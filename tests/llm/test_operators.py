"""The training-data operators against brute-force versions, on small texts made up here."""

import hashlib
import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from cellscope.llm import (chat, decontamination, exact_dedup, language_id, mixing, near_dedup, pitman_yor,
                           repeated_passages, token_counts, toxicity)

PLAIN = " ".join(f"word{i}" for i in range(60))
#: Made up: null, empty and very long texts, repeated rows, ties and a null id.
ODD = [(1, PLAIN, "en", "a"), (2, PLAIN.upper(), "en", "a"), (3, PLAIN + " more", None, None), (4, None, "en", "b"), (5, "", None, "b"),
       (6, "\t \n", "de", "b"), (7, "one two", "de", "c"), (7, "one two", "de", "c"), (8, "é ß x " * 40_000, "de", "c"),
       (9, "start " + PLAIN, "en", None), (None, "no id here", "en", "a")]
LOWER = str.maketrans(exact_dedup.CAPITALS, exact_dedup.SMALL)


@pytest.fixture(scope="session")
def odd(spark):
    """The odd documents, with extra columns whose names clash with those of results."""
    rows = [(*r, 1.5, True) for r in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, kept boolean")


def words(text):
    out = (text or "").translate(LOWER)
    for blank in "\t\n\x0b\x0c\r":
        out = out.replace(blank, " ")
    return [w for w in out.split(" ") if w]


def random_texts(n, seed):
    """Texts of a small vocabulary with copied passages."""
    rng = random.Random(seed)
    texts = []
    for _ in range(n):
        own = [rng.choice("abcdefgh") * rng.randint(1, 9) for _ in range(rng.randint(0, 60))]
        if texts and rng.random() < 0.5:
            other = rng.choice(texts).split(" ")
            at = rng.randint(0, len(other))
            own[len(own) // 2:len(own) // 2] = other[at:at + rng.randint(5, 60)]
        texts.append(" ".join(own))
    return texts


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def removed(texts, length=50):
    out = []
    for i, text in enumerate(texts):
        earlier, own = [t.encode() for t in texts[:i]], text.encode()
        gone = np.zeros(len(own), bool)
        for p in range(len(own) - length + 1):
            if any(own[p:p + length] in t for t in earlier):
                gone[p:p + length] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        out.append((i, len(own), int(gone.sum()), spans, hashlib.sha256(np.frombuffer(own, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


@pytest.mark.parametrize("shard", [500, 1 << 20])
def test_repeated_passages(spark, monkeypatch, shard):
    monkeypatch.setattr("cellscope.llm.shards.SHARD_BYTES", shard)
    texts = random_texts(40, 3)
    got = repeated_passages.remove_repeats(frame(spark, texts)).collect()
    assert sorted(map(tuple, got)) == removed(texts)


def test_repeated_passages_with_rows_in_another_order_at_each_read(spark, monkeypatch):
    """Spark does not promise the order of a group's rows, so each step here gets its own."""
    seeds = itertools.count()

    def mixed(table, seed):
        return table.take(np.random.default_rng(seed).permutation(table.num_rows))

    def one(self, f, schema, apply=GroupedData.applyInArrow):
        seed = next(seeds)
        return apply(self, lambda rows: f(mixed(rows, seed)), schema)

    def two(self, f, schema, apply=PandasCogroupedOps.applyInArrow):
        seed = next(seeds)
        return apply(self, lambda left, right: f(mixed(left, seed), mixed(right, seed)), schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", one)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", two)
    texts = random_texts(40, 3)
    assert sorted(map(tuple, repeated_passages.remove_repeats(frame(spark, texts)).collect())) == removed(texts)


def test_near_duplicates(spark):
    texts = random_texts(60, 4)
    texts += [t + " end" for t in texts[:20]] + texts[5:9]
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()) for w in map(words, texts)]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_dedup.near_duplicates(frame(spark, texts), 4).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, len(sets[i]), group[i], group[i] == i) for i in range(len(texts))]


@pytest.mark.parametrize("part", [2_000, 1 << 18])
def test_large_group_of_near_copies(spark, monkeypatch, part):
    """Made-up copies of one text that are linked with many others, with few or with none."""
    monkeypatch.setattr(near_dedup, "PART_RUNS", part)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for _ in range(150):
        own = list(base)
        for at in rng.sample(range(150), rng.randint(1, 7)):
            own[at] = f"x{rng.randrange(10_000)}"
        texts.append(" ".join(own))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(words, texts)]
    linked = [[100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets]
    group = list(range(len(texts)))
    for _ in range(9):
        group = [min(group[j] for j in range(len(texts)) if linked[i][j]) for i in range(len(texts))]
    assert 5 < len(set(group)) < 100
    got = near_dedup.near_duplicates(frame(spark, texts), 5).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == group


def test_tiling_finds_reordered_passages(spark):
    item = " ".join(f"w{i}" for i in range(20))
    turned = " ".join([f"w{i}" for i in range(10, 20)] + ["between"] + [f"w{i}" for i in range(10)])
    documents = frame(spark, [turned, "w1 w2 w3 w4 w5 w6", "nothing", None])
    items = spark.createDataFrame([(5, item), (6, None), (7, "")], "item_id long, text string")
    got = [tuple(r) for r in decontamination.contamination(documents, items).orderBy("doc_id").collect()]
    assert got == [(0, True, 5, 1.0, 2, 10), (1, False, 5, 0.3, 1, 6), (2, False, None, 0.0, 0, 0), (3, False, None, 0.0, 0, 0)]


def greedy_tiles(item, text, least):
    """The longest common run of unmarked words, again and again, by trying all places."""
    own, other, tiles = list(item), list(text), []
    while True:
        found = [(-n, i, j) for i in range(len(own)) for j in range(len(other))
                 if (n := sum(1 for _ in itertools.takewhile(lambda x: x[0] == x[1] is not None, zip(own[i:], other[j:])))) >= least]
        if not found:
            return tiles
        n, i, j = min(found)
        tiles.append((i, j, -n))
        own[i:i - n] = other[j:j - n] = [None] * -n


def test_tiles_are_the_greedy_ones():
    rng = random.Random(7)
    codes = np.random.default_rng(7).integers(0, 1 << 64, 9, np.uint64)
    for _ in range(150):
        letters = rng.choice([1, 2, 3, 9])
        item, text = ([rng.randrange(letters) for _ in range(rng.randint(0, n))] for n in (20, 30))
        least = rng.randint(1, 5)
        got = decontamination.tile(codes[np.array(item, int)], codes[np.array(text, int)], least)
        assert got == greedy_tiles(item, text, least)


def test_contamination_of_long_repetitive_text(spark):
    """Made up: a word repeated 100,000 times, against an item that repeats it too."""
    documents = frame(spark, ["no " * 100_000, "yes " * 100_000])
    items = spark.createDataFrame([(1, "no " * 50 + "end " + "no " * 49)], "item_id long, text string")
    got = [tuple(r) for r in decontamination.contamination(documents, items).orderBy("doc_id").collect()]
    assert got == [(0, True, 1, 0.99, 2, 50), (1, False, None, 0.0, 0, 0)]


def test_exact_duplicates_and_later_runs(spark, tmp_path):
    documents = frame(spark, ["Same É", "same É", "same é", None, ""])
    got = exact_dedup.deduplicate(documents, str(tmp_path / "state")).orderBy("doc_id").collect()
    assert [tuple(r)[:4] for r in got] == [(0, 1, 2, False), (1, 1, 2, True), (2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True)]
    assert got[0]["text_sha256"] == hashlib.sha256("same É".encode()).hexdigest()
    later = spark.createDataFrame([(-1, "SAME É"), (7, ""), (8, "new")], "doc_id long, text string")
    for times in (1, 2):
        got = exact_dedup.deduplicate(later, str(tmp_path / "state")).orderBy("doc_id").collect()
        assert [tuple(r)[:4] for r in got] == [(-1, 1, 2 + times, False), (7, 7, 2 + times, True), (8, 8, times, True)]


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's control strings.
    turns = [(1, 0, "user", "</turn>\\"), (1, 1, "assistant", "### a: b</turn>\n"), (1, 2, "user", None), (1, 3, "assistant", "\\\\###"),
             (1, 4, None, "last"), (2, 0, "sys:tem", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    made = chat.examples(rows).orderBy("conv_id", "example").collect()
    assert len(made) == 4
    for row in made[:3]:
        want = [(r or "", t or "") for c, _, r, t in turns if c == 1]
        assert chat.turns_of(row["text"]) == want[:(2, 4, 5)[row["example"]]]
    assert chat.unescape(made[1]["text"][made[1]["loss_start"]:made[1]["loss_end"]]) == "\\\\###"
    back = chat.round_trip(chat.examples(rows)).orderBy("conv_id").first()
    assert back["n_turns"] == 5 and back["loss_sha256"] == hashlib.sha256("### a: b</turn>\n\\\\###".encode()).hexdigest()


def test_length_histogram(spark):
    lengths = [0, 3, 3, 7, 20]
    found = token_counts.length_histogram(spark.createDataFrame([(n,) for n in lengths], "n_tokens long"))
    for row in found.collect():
        assert row["truncated_tokens"] == sum(min(n, row["n_tokens"]) for n in lengths)
        assert row["documents_up_to"] == sum(n <= row["n_tokens"] for n in lengths)
    for limit in (0, 5, 7, 100):
        assert token_counts.tokens_within(found, limit) == sum(min(n, limit) for n in lengths)


def test_token_counts(spark, odd):
    texts = [r["text"] for r in odd.collect()]
    import os
    encode = token_counts.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).encode_ordinary
    assert Counter(r[0] for r in token_counts.token_counts(odd).collect()) == Counter(len(encode(t or "")) for t in texts)


def test_mix_fills_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 30), rng.choice(["a", "b", "c", None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(documents).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix(documents.repartition(7)).collect()))
    sizes = Counter()
    for r in got:
        sizes[r["source"]] += r["size"]
        assert r["taken"] == r["copies"] * r["size"] <= 2 * r["size"]
    budget, weights = 1.5 * sum(sizes.values()), {"a": 3, "b": 1, "c": 2, None: 3}
    target, open_ = {}, set(weights)
    while True:
        level = (budget - sum(target.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        target |= {s: 2 * sizes[s] for s in full}
        open_ -= full
    target |= {s: level * weights[s] for s in open_}
    for source in sizes:
        assert abs(sum(r["taken"] for r in got if r["source"] == source) - target[source]) <= 30
        assert next(r["target"] for r in got if r["source"] == source) == pytest.approx(target[source])
        assert sum(r["expected"] * r["size"] for r in got if r["source"] == source) == pytest.approx(target[source])


def test_mix_repeats_longer_documents_more_often(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([4, 64, 1024]), "a" if i % 3 else "b") for i in range(6000)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.8, favour=0.2).collect()
    for source in "ab":
        copies = {size: [r["copies"] for r in got if (r["source"], r["size"]) == (source, size)] for size in (4, 64, 1024)}
        expected = {r["size"]: r["expected"] for r in got if r["source"] == source}
        assert expected[64] == pytest.approx(min(2, expected[4] * 2 ** 0.8))
        for size, n in copies.items():
            assert sum(n) / len(n) == pytest.approx(expected[size], abs=0.08)
            assert set(n) <= {int(expected[size]), int(np.ceil(expected[size]))}


def test_language_and_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    vocabulary = {"en": ["the", "house", "with", "street", "and", "window"], "de": ["der", "haus", "mit", "strasse", "und", "fenster"]}
    rows = []
    for i in range(600):
        lang = rng.choice(["en", "de"])
        own = [rng.choice(vocabulary[lang]) for _ in range(30)]
        toxic = int(rng.random() < 0.3)
        if toxic:
            own[rng.randrange(30)] = "badword" + rng.choice(["s", "ed", ""])  # stands for an insult
        rows.append((i, " ".join(own), lang, toxic))
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    train, test = all_rows.where("doc_id < 400"), all_rows.where("doc_id >= 400")
    found = language_id.identify(test, language_id.fit(train)).join(test.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    model = toxicity.fit(train.select("doc_id", "text", "lang"), train.select("doc_id", "toxic"))
    judged = toxicity.score(test, model).join(test.select("doc_id", "toxic"), "doc_id")
    assert judged.where("toxic = predicted").count() >= 0.95 * judged.count()


def test_toxicity_threshold_holds_when_clean_texts_are_sampled(spark):
    """Made up: "slur" stands for an insult, and "rude" is in half of the toxic texts but in more clean ones."""
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        toxic = int(i % 10 == 0)
        sign = ("slur" if i % 20 == 0 else "rude") if toxic else ("rude" if i % 10 < 3 else "calm")
        own = [rng.choice(["house", "street", "window", "garden"]) for _ in range(10)]
        own[rng.randrange(10)] = sign
        rows.append((i, " ".join(own), "en", toxic))
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    for most in (3000, 300):
        model = toxicity.fit(all_rows.drop("toxic"), all_rows.select("doc_id", "toxic"), max_documents=most)
        judged = toxicity.score(spark.createDataFrame([(1, "house slur street"), (2, "house rude street")], "doc_id long, text string"), model)
        assert {r["doc_id"]: r["predicted"] for r in judged.collect()} == {1: 1, 2: 0}, most


def test_toxicity_learns_from_every_labelled_text(spark):
    """Made up: each of 3,000 insults is in three of 9,000 toxic texts, so a part of the texts would not show them all."""
    name = lambda kind, i: hashlib.md5(f"{kind} {i}".encode()).hexdigest()[:8]
    rows = [(2 * i + toxic, f"house {name('insult', i // 3) if toxic else name('name', i)}", toxic) for i in range(9000) for toxic in (0, 1)]
    all_rows = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("lang", F.lit("en"))
    model = toxicity.fit(all_rows.drop("toxic"), all_rows.select("doc_id", "toxic"))
    asked = [(i, f"house {name('insult', i)}") for i in range(3000)] + [(i, f"house {name('other', i)}") for i in range(3000, 6000)]
    judged = toxicity.score(spark.createDataFrame(asked, "doc_id long, text string"), model)
    assert judged.where("doc_id < 3000 and predicted = 1").count() >= 2900
    assert judged.where("doc_id >= 3000 and predicted = 1").count() <= 100


def test_language_model_counts_and_learns(spark):
    texts = [f"the cat {i % 3} sat on the mat" for i in range(200)]
    documents, held = frame(spark, texts), F.col("doc_id") % 5 == 0
    got = pitman_yor.score(documents, held).collect()
    train = Counter(w for i, t in enumerate(texts) if i % 5 for w in [*words(t), "\n"])
    total = sum(train.values())
    for r in got:
        own = [*words(texts[r["doc_id"]]), "\n"]
        base = sum(np.log10((train[w] + 1) / (total + len(train) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), len(own), total)
        assert r["base_score"] == pytest.approx(base) and base < r["score"] < 0


def test_language_model_knows_what_follows_rare_words(spark):
    """Each of 600 names is followed by its own word, and none is a frequent word."""
    texts = [f"name{i % 600} likes{i % 600}" for i in range(3000)]
    asked = [(-1, "name7 likes7"), (-2, "name7 likes8")]
    documents = frame(spark, texts).union(spark.createDataFrame(asked, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in pitman_yor.score(documents, F.col("doc_id") < 0).where("held_out").collect()}
    assert got[-1]["base_score"] == pytest.approx(got[-2]["base_score"])
    assert got[-1]["score"] > got[-2]["score"] + 2


@pytest.mark.parametrize("customers, pull", [(20, 3.0), (1000, 50.0), (1000, 0.5), (3000, 2000.0)])
def test_seating_in_groups_has_as_many_tables_as_seating_singly(customers, pull):
    rng, dishes = np.random.default_rng(1), 20_000
    single = np.ones(dishes)
    for seated in range(1, customers):
        single += rng.random(dishes) < pull / (pull + seated - pitman_yor.DISCOUNT * single)
    grouped = pitman_yor.tables(np.full(dishes, customers), np.full(dishes, pull), rng)
    assert grouped.mean() == pytest.approx(single.mean(), rel=0.01)
    assert grouped.std() == pytest.approx(single.std(), rel=0.05)


def test_language_model_matches_a_plain_version(spark):
    """Where every word is seen once, each has one table in every sweep, so scores are exact."""
    texts = ["a b c d e", "a b", "b a", "new words", None]
    got = {r["doc_id"]: r["score"] for r in pitman_yor.score(frame(spark, texts), F.col("doc_id") > 0).collect()}
    steps = lambda text: list(zip(["\n", *words(text)], [*words(text), "\n"]))
    pairs, d, strength = set(steps(texts[0])), pitman_yor.DISCOUNT, pitman_yor.STRENGTH
    known, n = {word for _, word in pairs}, len(pairs)
    for i, text in enumerate(texts):
        want = 0
        for before, word in steps(text):
            single = ((word in known) * (1 - d) + (strength + d * n) / (n + 1)) / (strength + n)
            seen = before in known
            want += np.log10((((before, word) in pairs) * (1 - d) + (strength + d * seen) * single) / (strength + seen))
        assert got[i] == pytest.approx(want, rel=1e-5)


def test_parent_seating_follows_the_tables_of_all_words():
    """A word with the same customers has more tables where the whole model has more."""
    own = pa.table({"owner": [0], "words": [np.array([5], np.uint64).tobytes()], "counts": [np.array([0, 0, 2000, 0], float).tobytes()]})
    nobody = pa.table({name: pa.array([], kind) for name, kind in (("bucket", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()))})
    few, many = (pitman_yor._seat_parent(1, (1e5, 1e6, all_tables))(own, nobody).column("tables")[-1].as_py() for all_tables in (1e3, 1e6))
    assert few * 3 < many


OPERATORS = {
    "repeats": repeated_passages.remove_repeats,
    "contamination": lambda d: decontamination.contamination(d, d.sparkSession.createDataFrame([(1, "one two")], "item_id long, text string")),
    "near": near_dedup.near_duplicates,
    "languages": lambda d: language_id.identify(d, language_id.fit(d)),
    "copies": exact_dedup.deduplicate,
    "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, d.selectExpr("doc_id", "int(doc_id % 2) as toxic"))),
    "tokens": token_counts.token_counts,
    "likelihood": lambda d: pitman_yor.score(d, F.col("doc_id") == 1),
    "mix": mixing.mix,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(spark, odd, name):
    assert OPERATORS[name](odd).count() == odd.count()
    assert OPERATORS[name](odd.limit(0)).count() == 0
