"""Operators on phrases, repeated passages and lines. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardhouse.llm import line_frequency, periodic_runs, phrases

ODD = [None, "", " ", "\n\t ", "...", "word", "Word word", "é É é", "x" * 5000, "a\x0bb\x0cc", "日本語 テキスト", "a, b; c\r\nd"]


def phrase_table(rows, longest, least, covered, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + m] for p, a in known.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                 if 100 * a >= covered * known[p[i:i + m]]}
        found = []
        for p in known.keys() - inner:
            score, k = min((2_000_000 * known[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -known[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, total[lang], -score


def spoken(seed, n=300):
    rnd = random.Random(seed)
    word = lambda: rnd.choice(["new", "york", "city", "Of", "the", "é", "f" + str(rnd.randrange(40))])
    return [(rnd.choice(["en", "fr", None]), "".join(word() + rnd.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(rnd.randrange(60)))) for _ in range(n)]


@pytest.mark.parametrize("least, longest, bits", [(5, 4, 1 << 20), (8, 3, 1 << 15), (3, 2, 1 << 20)])
def test_phrases_equal_a_plain_count(spark, least, longest, bits):
    rows = spoken(least) + [(None, t) for t in ODD] + [("de", None)]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).repartition(4)
    found = phrases.mine_phrases(docs, longest=longest, least=least, top=40, bits=bits)
    assert sorted(map(tuple, found.collect())) == sorted(phrase_table(rows, longest, least, 80, 40))


def test_full_tries_give_the_same_counts(spark):
    docs = spark.createDataFrame(spoken(1), "lang string, text string")
    once, often = (sorted(map(tuple, phrases.count_phrases(docs, 1, 1, **bounds).collect())) for bounds in ({}, {"phrases": 10, "text_size": 500}))
    assert once == often and once
    assert phrases.mine_phrases(docs.where("false")).count() == 0


def test_texts_are_gathered_by_language():
    slices = [(["en", "fr"], [b"one", b"un"]), (["en", "de"], [b"two", None]), (["fr"], [b"deux"])]
    assert list(phrases._gathered(iter(slices), 8)) == [{"en": [b"one", b"two"], "fr": [b"un"]}, {"fr": [b"deux"]}]


def test_trie_bursts_and_spills():
    rnd = random.Random(2)
    trie, want = phrases.PhraseTrie(4, burst=8), Counter()
    for _ in range(30):
        part = Counter(tuple(rnd.choice([1, 1, 2, 3, rnd.randrange(50)]) for _ in range(4)) for _ in range(200))
        trie.add(sorted(part), [part[p] for p in sorted(part)])
        want += part
        if rnd.random() < 0.2:
            for subtree in trie.spill(trie.size // 2):
                for phrase, n in subtree:
                    want[phrase] -= n
    assert trie.size == len(+want) == len(+Counter(dict(p for s in trie.spill() for p in s)) | +want)
    assert trie.size == 0


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        k = 0
        while k + q < len(words):
            start = k
            while k + q < len(words) and words[k] == words[k + q]:
                k += 1
            if k > start and k + q - start >= max(least, 2 * q):
                found.setdefault((start, k + q), q)
            k += k == start
    return sorted((s, e - s, q) for (s, e), q in found.items())


@pytest.mark.parametrize("least", [12, 5])
def test_runs_equal_every_period(least):
    rnd = random.Random(least)
    for _ in range(150):
        texts = []
        for _ in range(rnd.randrange(1, 6)):
            words, kinds = [], rnd.choice([1, 2, 3, 20])
            while rnd.random() < 0.85:
                words += [rnd.randint(1, kinds) for _ in range(rnd.randint(1, 15))] * rnd.choice([1, 1, 2, 3, 5])
            texts.append(words)
        for words, runs in zip(texts, periodic_runs.find_runs([np.array(t, np.int64) for t in texts], least)):
            assert sorted(map(tuple, runs.tolist())) == plain_runs(words, least)


def test_common_extensions():
    rnd = random.Random(3)
    words = np.array([rnd.choice([1, 1, 1, 2]) for _ in range(400)] * 2)
    pairs = np.array([rnd.sample(range(800), 2) for _ in range(2000)])
    for (a, b), n in zip(pairs, periodic_runs.CommonExtensions(words).lengths(*pairs.T)):
        end = 800 - max(a, b)
        differ = np.flatnonzero(words[a:a + end] != words[b:b + end])
        assert n == (differ[0] if len(differ) else end)


def test_repeats_collapse(docs):
    song = " ".join(["la", "li", "lu"] * 30)
    texts = [f"One  two {song} three", song, *ODD, "a b c " * 4000]
    rows = list(enumerate(texts)) + [(0, texts[0]), (None, song)]
    found = periodic_runs.collapse_runs(docs(rows)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: r for r in found}
    assert got[0].collapsed == "One two la li lu three" and [tuple(r) for r in got[0].runs] == [(2, 90, 3)]
    assert got[1].collapsed == got[None].collapsed == "la li lu"
    assert got[len(texts) - 1].collapsed == "a b c"
    for i, t in enumerate(ODD, 2):
        assert (got[i].runs, got[i].collapsed) == ([], " ".join(re.findall(r"[^\x20\x09-\x0D]+", t or "")))
    assert periodic_runs.summarize_runs(docs([])).count() == 0
    best = {r.doc_id: r for r in periodic_runs.summarize_runs(docs(rows)).collect()}
    assert tuple(best[0])[1:6] == (1, 2, 90, 3, 30000) and tuple(best[2])[1:6] == (0, None, None, None, None)


def rules(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    marked = {i + d for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for d in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(marked)


def test_rules_equal_plain_counts(docs):
    rnd = random.Random(4)
    texts = ODD + ["".join(rnd.choice(["a", "b ", "é ", "c\n", "#", "a b a b\n", " <x>\t"]) for _ in range(rnd.randrange(200))) for _ in range(200)]
    no_common_lines = line_frequency.Limits(documents=10**6)
    for r in line_frequency.judge(docs(list(enumerate(texts))), no_common_lines).collect():
        n, *_, repeats = want = rules(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (n < 50 or 100 * repeats > 50 * n) and r.kept == (not r.base_failed)


def test_lines_of_one_host_go(spark):
    name = lambda k: chr(97 + k // 26) + chr(97 + k % 26)  # numbers don't tell lines apart
    body = lambda k, n: "\n".join(" ".join(f"w-{name(k)}-{name(i)}-{name(j)}" for j in range(10)) for i in range(n))
    menu, notice = "Home | News  | Page 1", " ".join(f"cookie{i}" for i in range(60))
    rows = [(k, f"{menu.replace('1', str(k))}\n{body(k, 6)}", "a.example") for k in range(30)]
    rows += [(100 + k, f"{notice}\nown words {k}", "a.example") for k in range(15)]  # little of their own
    rows += [(200 + k, f"{menu}\n{body(200 + k, 6)}", f"b{k}.example") for k in range(15)]  # one line, many hosts
    rows += [(300 + k, body(300, 6), "a.example") for k in range(40)]  # copies of one text
    rows += [(400, None, "a.example"), (401, "", None), (402, body(402, 6), None), (None, body(403, 6), "a.example")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("lines", F.lit("extra")).repartition(5)
    judged = {r.doc_id: r for r in line_frequency.judge(table).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {*range(100, 115), 400, 401}
    assert all(judged[k].lost_words == 6 for k in range(30)) and judged[200].lost_words == judged[300].lost_words == 0
    cleaned = line_frequency.drop_common_lines(table)
    assert cleaned.columns == table.columns
    left = {r.doc_id: r.text for r in cleaned.collect()}
    assert left == {i: body(i, 6) if i is not None and i < 30 else t for i, t, _ in rows if i is None or not 100 <= i < 115}
    assert line_frequency.judge(table.where("false")).count() == 0
