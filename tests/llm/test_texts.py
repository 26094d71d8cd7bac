"""Operators that look at each text alone. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardhouse.llm import language, packing, quality, token_counts, toxicity
from wardhouse.llm.common import held_out, tokenizer_path

ODD = [None, "", " ", "\n\t ", "12 34", "don't  stop\n\n", "x" * 5000, "日本語 テキスト", "a<|endoftext|>b", "aaa aaaa aaaaa", "é" * 300, " " * 3000 + "z"]


def held(i):
    return zlib.crc32(str(i).encode()) % 5 == 0


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def mixed_texts(n=200):
    rnd = random.Random(3)
    return ODD + ["".join(rnd.choice("abcdefgh  é'.\n1") for _ in range(rnd.randrange(400))) for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(1)
    words = {"xx": ["kolo", "mato", "tako", "pola"], "yy": ["thrush", "strength", "whisk", "churn"]}
    rows = [(i, " ".join(rnd.choices(words[lang], k=12)), lang) for i in range(120) for lang in [("xx", "yy")[i % 2]]]
    rows += [(1000, None, "xx"), (1001, "77 !", "yy"), (1002, "kolo mato", None), (None, "whisk", "yy"), (1002, "kolo mato", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("lang_pred", F.lit("clash"))
    got = language.predict_languages(df).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    found = {r.doc_id: r.lang_pred for r in got}
    assert all(found[i] == lang for i, _, lang in rows[:120])
    assert (found[1000], found[1001], found[1002], found[None]) == ("und", "und", "xx", "yy")
    assert all(r.held_out == held(r.doc_id) for r in got if r.doc_id is not None)


def test_languages_without_any_label(docs):
    assert [r.lang_pred for r in language.predict_languages(docs([(1, "words")])).collect()] == ["und"]
    assert language.predict_languages(docs([])).count() == 0


def test_token_counts_equal_the_tokenizer(docs, tokenizer):
    texts = mixed_texts()
    got = {r.doc_id: r for r in token_counts.count_tokens(docs(list(enumerate(texts))), limit=50).collect()}
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert (got[i].n_tokens, got[i].n_bytes, got[i].over_limit) == (n, len((t or "").encode()), n > 50), repr(t)[:60]


def test_packing_covers_every_token_once(docs, tokenizer):
    texts = mixed_texts(400)
    pieces = sorted(packing.pack(docs(list(enumerate(texts)))).collect(), key=lambda r: (r.doc_id, r.start))
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for t in texts]
    at = dict.fromkeys(range(len(texts)), 0)
    for r in pieces:
        assert r.start == at[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        at[r.doc_id] += r.length
        assert zlib.crc32(ids[r.doc_id][r.start:at[r.doc_id]].tobytes()) == r.ids_crc32
    assert all(at[i] == len(x) for i, x in enumerate(ids))
    sequences = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024
    assert sum(map(packing.padding, sequences.values())) < 0.02 * sum(map(len, ids))


def test_most_cuts_keep_sentences_whole(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    encoder = packing.load_encoder("byte_bpe_50k", None)
    texts = [encoder.encode(r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("text").collect()]
    ids = np.concatenate([np.append(t, packing.END) for t in texts]).astype(np.int64)
    doc_ends = np.cumsum([len(t) + 1 for t in texts])
    sentence_ends = np.flatnonzero(encoder.ends_sentence[ids]) + 1
    cuts = packing.pack_stream(ids, doc_ends, sentence_ends)
    assert np.isin(cuts, [*sentence_ends, *doc_ends]).mean() > 0.75
    assert sum(map(packing.padding, np.diff([0, *cuts]).tolist())) < 0.012 * len(ids)


def test_cuts_are_the_cheapest():
    rnd = random.Random(5)
    for _ in range(60):
        places = sorted(rnd.sample(range(1, 90), 30)) + [90]
        costs = [rnd.choice([0, 0, 2, 5]) for _ in places]
        if max(b - a for a, b in zip([0, *places], places)) > 16:
            continue
        best = {0: 0}
        for p, c in zip(places, costs):  # every way to reach p; free powers of two count at costless cuts
            best[p] = min(v + c + (packing.padding(p - s, 16) if c == 0 else 16 - (p - s)) for s, v in best.items() if p - s <= 16)
        cuts = packing.choose_cuts(np.array(places), np.array(costs), 16)
        cost = dict(zip(places, costs))
        total = sum(cost[b] + (packing.padding(b - a, 16) if cost[b] == 0 else 16 - (b - a)) for a, b in zip([0, *cuts], cuts))
        assert cuts[-1] == 90 and total == best[90]


def test_toxicity_of_held_out_texts(spark):
    rnd = random.Random(2)
    calm = ["river", "garden", "letters", "window", "morning", "bridge"]
    rows = [(i, " ".join(rnd.choices(calm, k=20) + (["zorgling" + rnd.choice("abc")] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    odd = [(900, None), (901, ""), (902, "you idiot"), (None, "river")]
    df = spark.createDataFrame([r[:2] for r in rows] + odd, "doc_id long, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(r[0], 1, r[2]) for r in rows] + [(900, None, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    got = toxicity.predict_toxicity(df, labels).collect()
    assert len(got) == len(rows) + len(odd)
    want = {i: y for i, _, y in rows}
    right = [r.predicted == want[r.doc_id] for r in got if r.held_out and r.doc_id in want]
    assert sum(right) / len(right) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    kept = {r.doc_id for r in toxicity.drop_toxic(df, labels).collect()}
    assert kept == {r.doc_id for r in got if not r.predicted}


def test_toxicity_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert [r.predicted for r in toxicity.predict_toxicity(docs([(1, "a"), (2, None)]), none).collect()] == [0, 0]


def test_label_model_corrects_wrong_labels():
    rnd = np.random.default_rng(1)
    truth = rnd.random(3000) < 0.3
    votes = np.where(truth[:, None], rnd.random((3000, 8)) < 0.7, rnd.random((3000, 8)) < 0.05).astype(float)
    given = np.where(rnd.random(3000) < 0.1, ~truth, truth).astype(float)
    found = toxicity.label_model(votes, given) > 0.5
    assert (found == truth).mean() > 0.98 > (given == truth).mean()


def test_quality_orders_five_grades(spark):
    rnd = random.Random(4)
    def text(grade):
        return " ".join("##!!" if rnd.random() < 0.2 * (4 - grade) else "".join(rnd.choices("abcdefg", k=5)) for _ in range(60))
    rows = [(i, text(i % 5), i % 5) for i in range(800)]
    df = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    ratings = spark.createDataFrame([(i, g) for i, _, g in rows] + [(900, None)], "doc_id long, quality int")
    model = quality.fit_quality(df, ratings)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 4
    got = quality.grade_quality(df, model, at_least=3).where(held_out()).collect()
    apart = [abs(r.expected_grade - r.doc_id % 5) for r in got if r.doc_id < 900]
    assert sum(apart) / len(apart) < 0.6
    assert all(0 <= r.expected_grade <= 4 and r.selected == (r.tail_probability >= 0.5) for r in got)


def test_quality_with_one_grade_or_none(spark, docs):
    one = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert {r.expected_grade for r in quality.predict_quality(docs([(i, "a b") for i in range(9)]), one).collect()} == {1.0}
    assert quality.predict_quality(docs([(1, "a")]), one.where("false")).count() == 1


def test_learned_operators_on_real_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    df, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    found = language.predict_languages(df).join(df, "doc_id").where("held_out and lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.98 * found.count()
    graded = quality.predict_quality(df, labels).join(labels, "doc_id").where("held_out")
    assert graded.where("selected = (quality = 1)").count() >= 0.9 * graded.count()
