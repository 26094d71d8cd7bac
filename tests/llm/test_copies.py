"""Operators that compare texts with one another. All texts are made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from wardhouse.llm import decontamination, exact_dedup, jaccard_join
from wardhouse.llm.signature_tree import SignatureTree


def test_copies_that_differ_in_white_space(spark):
    rows = [(5, "a b"), (3, "ab"), (4, " a b"), (9, None), (7, ""), (8, "  "), (2, "Ab"), (1, "a b"), (6, "a\tb\n"), (None, "ab"), (-4, "q"), (11, "q")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).repartition(4)
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    got = {r.doc_id: r for r in exact_dedup.find_copies(df).collect()}
    for i, t in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", t or "")
        keep = min(groups[body])[2]
        assert tuple(got[i])[1:] == (keep, len(groups[body]), i == keep, hashlib.sha256(body.encode()).hexdigest())
    assert {r.doc_id for r in exact_dedup.drop_copies(df).collect()} == {i for i, r in got.items() if r.kept}


def test_one_row_of_each_text_stays(docs):
    rows = [(1, "a b"), (1, "a b"), (1, "ab"), (2, "ab"), (1, "other"), (None, "c"), (None, "c"), (None, "a b"), (3, "d"), (None, "d"), (4, None), (4, "")]
    kept = [(r.doc_id, r.text or "") for r in exact_dedup.drop_copies(docs(rows)).collect()]
    assert sorted(kept, key=repr) == sorted([(1, "a b"), (1, "other"), (None, "c"), (3, "d"), (4, "")], key=repr)


def test_copies_in_an_empty_table(docs):
    assert exact_dedup.find_copies(docs([])).count() == 0


def edited(words, rnd, changes):
    out = list(words)
    for _ in range(changes):
        out[rnd.randrange(len(out))] = f"new{rnd.randrange(10**6)}"
    return out


def corpus(seed):
    """Near copies with more and more edits, a passage that many quote, and odd rows."""
    rnd = random.Random(seed)
    passage = [f"p{k}" for k in range(40)]
    texts = []
    for k in range(12):
        base = [f"w{rnd.randrange(300)}" for _ in range(rnd.choice([3, 6, 20, 80, 200]))] + passage * (k % 2)
        texts += [base, base] + [edited(base, rnd, rnd.randrange(1, 8)) for _ in range(8)]
    return [" ".join(t) for t in texts] + ["", None, "One", "one", "one two", "a a a a a a a a"]


def linked(texts, n, percent):
    """Components by comparing every pair."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[k:k + n]) for k in range(max(len(w) - n + 1, 1))} if w else set())
    low = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and low[a] != low[b]:
            x, y = sorted((low[a], low[b]))
            low = [x if v == y else v for v in low]
    return {i: (i, len(s), low[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("n, percent, tile", [(4, 85, 10**6), (5, 80, 10**6), (3, 60, 2000)])
def test_similar_groups_equal_all_pairs(docs, n, percent, tile):
    texts = corpus(n)
    got = jaccard_join.similar_groups(docs(list(enumerate(texts))), n, percent, tile=tile).collect()
    assert {r.doc_id: tuple(r) for r in got} == linked(texts, n, percent)


def test_one_of_each_group_stays(docs):
    texts = corpus(9)
    want = {low for _, _, low in linked(texts, 5, 80).values()}
    assert {r.doc_id for r in jaccard_join.keep_one_of_each(docs(list(enumerate(texts)))).collect()} == want
    assert jaccard_join.similar_groups(docs([])).count() == 0


def test_documents_without_an_id_stay(docs):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (None, "g h i j k l"), (None, "m n o p q r")]
    kept = jaccard_join.keep_one_of_each(docs(rows)).collect()
    assert sorted(r.text for r in kept) == ["a b c d e f", "g h i j k l", "m n o p q r"]


def test_signature_tree_links_large_groups():
    rnd = random.Random(8)
    texts = [" ".join(edited([f"w{k}" for k in range(120)], rnd, rnd.randrange(9))) for _ in range(150)]
    texts += [" ".join(f"u{rnd.randrange(10**6)}" for _ in range(100)) for _ in range(100)]
    low = list(range(len(texts)))
    for a, b in SignatureTree([jaccard_join.shingles(t.encode(), 4) for t in texts], 85).links():
        x, y = sorted((low[a], low[b]))
        low = [x if v == y else v for v in low]
    assert {i: v for i, v in enumerate(low)} == {i: v[2] for i, v in linked(texts, 4, 85).items()}


def test_texts_that_share_only_a_passage_are_not_compared():
    rnd = random.Random(4)
    passage = " ".join(f"p{k}" for k in range(30))
    texts = [f"{passage} {' '.join(f'u{rnd.randrange(10**6)}' for _ in range(20))}" for _ in range(3000)]
    texts += [f"{texts[k]} end" for k in (5, 70, 70)]
    groups = jaccard_join.related([jaccard_join.shingles(t.encode(), 4) for t in texts], 85)
    assert [list(g) for g in groups] == [[5, 3000], [70, 3001, 3002]]


def hits(text, items, window):
    """Word marks and items by trying every window at every place."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, found = split(text), set()
    marks = [False] * len(words)
    for name, item in items:
        w = split(item)
        n = min(window, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            for at in range(len(words) - n + 1):
                if words[at:at + n] == w[k:k + n]:
                    found.add(str(name))
                    marks[at:at + n] = [True] * n
    return len(words), sum(marks), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(found)


@pytest.mark.parametrize("block_words", [10**6, 30])
def test_contamination_equals_every_window(spark, docs, block_words):
    rnd = random.Random(6)
    items = [(k, " ".join(rnd.choices("a b c D e".split(), k=rnd.choice([2, 4, 5, 9, 14])))) for k in range(12)]
    items += [(20, None), (21, " .. "), (22, items[3][1]), (23, "É é é é É")]
    texts = [" ".join(rnd.choices("a b, c d. e f g".split(), k=rnd.randrange(60))) for _ in range(80)] + [None, "", "!", "é é É é é é"]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(docs(list(enumerate(texts))), table, window=5, block_words=block_words)
    for r in found.collect():
        n, hit, count, _, _ = hits(texts[r.doc_id], items, 5)
        assert (r.n_words, sum(s.end - s.start for s in r.spans), len(r["items"])) == (n, hit, count)
    if block_words > 30:
        for r in decontamination.contamination(docs(list(enumerate(texts))), table, window=5).collect():
            assert tuple(r)[1:] == hits(texts[r.doc_id], items, 5)


def test_every_row_has_its_own_leaks(spark, docs):
    items = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, "g h i")], "item_id long, text string")
    rows = [(1, "a b c x"), (1, "x d e f"), (None, "g h i"), (None, "none"), (None, "a b c d e f"), (2, None)]
    once, often = (sorted(map(repr, decontamination.find_items(docs(rows), items, block_words=n).collect())) for n in (10**6, 3))
    assert often == once and len(once) == len(rows)


def test_passages_are_cut_out(spark, docs):
    item = "The quick brown fox jumps over the lazy dog again"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = {1: f"Before it, {' '.join(f'w{k}' for k in range(12))}; {item.upper()}! After.", 2: item, 3: "clean text.", 4: None, 5: ""}
    kept = {r.doc_id: r for r in decontamination.remove_items(docs(texts.items()), items).collect()}
    assert set(kept) == {1, 3, 4, 5}
    assert kept[1].text == f"Before it, {' '.join(f'w{k}' for k in range(12))}; ! After." and kept[1].n_chars == len(kept[1].text)
    assert kept[3].text == "clean text."
    assert decontamination.contamination(docs([(1, "a")]), items.where("false")).first().contaminated is False


@pytest.mark.parametrize("block_words", [10**6, 3])
def test_columns_of_any_name_pass_through(spark, docs, block_words):
    names = ["_digest", "_stays", "_row", "digest", "check", "best", "doc", "row", "spans", "n_words", "stays", "items", "block"]
    table = docs([(1, "one two three x y"), (2, "one two three x y"), (3, "four five six seven")]).withColumns(
        {n: F.concat(F.lit(n), "doc_id") for n in names})
    items = spark.createDataFrame([(1, "x y"), (2, "v w"), (3, "t u")], "item_id long, text string")
    for kept, ids in [(exact_dedup.drop_copies(table), [1, 3]), (jaccard_join.keep_one_of_each(table), [1, 3]),
                      (decontamination.remove_items(table, items, block_words=block_words), [1, 2, 3])]:
        rows = kept.collect()
        assert kept.columns == table.columns and sorted(r.doc_id for r in rows) == ids
        assert all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)


def test_cuts_do_not_depend_on_the_number_of_blocks(spark, docs):
    word = [f"w{k}" for k in range(40)]
    items = spark.createDataFrame([(1, " ".join(word[:14])), (2, " ".join(word[8:22])), (3, " ".join(word[25:39]))], "item_id long, text string")
    pad = " ".join(f"x{k}" for k in range(30))
    texts = {1: f"{pad} {' '.join(word[:22])} end", 2: f"{' '.join(word[:12])} a b c d e f g h {' '.join(word[25:37])}",
             3: f"{pad} {' '.join(word[8:13])} {' '.join(word[25:39])} {' '.join(word[13:22])}", 4: None, 5: "clean"}
    rows = [*texts.items(), (1, texts[3]), (None, texts[1]), (None, "clean")]
    once, often = (sorted(map(repr, decontamination.remove_items(docs(rows), items, block_words=n).collect())) for n in (10**6, 10))
    assert often == once and len(once) == len(rows) - 1
    assert any(f"text='{pad}  end'" in r for r in often)
