"""Archives, tool calls and the whole pipeline. All contents are made up for the tests."""

import hashlib
import json
import random
import os

import pytest

import corpus_pipeline
from wardhouse.llm import queries, warc
from wardhouse.llm.tool_calls import Parameter, link_tool_calls
from wardhouse.session import scratch_root


def test_archives_give_back_what_was_written(spark):
    long = "<p>é</p>" * 300
    rows = [(1, "http://a", "short"), (2, "http://b", "short"), (3, None, None), (4, "u\r\nWARC-Type: x", long), (9, "v", long), (6, "w", long),
            (None, "n", long), (7, "x", ""), (9, "v", long)]
    path = scratch_root(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), path)
    got = warc.read_archives(spark, path).collect()
    assert len(got) == len(rows) and all(r.problem is None for r in got)
    want = []
    for i, _, html in rows:
        body = (html or "").encode()
        revisit = html == long and i != 9
        want.append((str(i) if i else None, "revisit" if revisit else "response", "9" if revisit else None, hashlib.sha1(body).hexdigest(),
                     len(body), None if revisit else body))
    key = lambda x: repr(x)
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_digest, r.payload_bytes,
                    None if r.payload is None else bytes(r.payload)) for r in got], key=key) == sorted(want, key=key)


def test_archives_are_cut_by_bytes(spark):
    rnd = random.Random(3)
    pages = [(k, "u", "".join(rnd.choices("abcdefghij", k=rnd.choice([0, 50, 3000])))) for k in range(900)] + [(999, "u", "é" * 2_000_000)]
    path = scratch_root(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), path, archive_bytes=100_000)
    sizes = [r.length for r in spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("length").collect()]
    assert len(sizes) > 3 and max(sizes) <= 100_000 + len(warc.SEPARATOR)
    got = {int(r.page_id): (bytes(r.payload).decode(), r.problem) for r in warc.read_archives(spark, path).collect()}
    assert got == {k: (html, None) for k, _, html in pages}


def test_archives_of_no_pages(spark):
    path = scratch_root(spark, "warc-test")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_damaged_records_are_named():
    good = warc.record("1", "u", b"body", 4, hashlib.sha1(b"body").hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["problem"] is None
    assert warc.parse_record(good.replace(b"body", b"bodi"))["problem"] == "payload digest"
    assert warc.parse_record(good[:-5] + good[-4:])["problem"] == "content length"
    assert warc.parse_record(good.replace(b"WARC-Date", b"X-Date"))["problem"] == "missing warc-date"
    assert warc.parse_record(good.replace(b"utf-8\r\nContent-Length: 4", b"utf-8\r\nContent-Length: x"))["problem"] == "HTTP content length"
    assert warc.parse_record(b"")["problem"]


TOOLS = {"add": {"a": Parameter("number"), "b": Parameter("number")}, "say": {"text": Parameter("string"), "loud": Parameter("boolean", False)}}


def test_tool_calls_meet_their_results(spark):
    calls = [
        (1, 1, "x", None, "add", '{"b": 2, "a": 1.5}'), (1, 3, "y", "x", "say", '{"text":"hi\\n", "loud": true}'),
        (1, 5, "z", "y", "say", '{"text": 5, "tone": "low"}'), (1, 7, "c1", "c2", "add", '{"a":1,"b":1}'), (1, 8, "c2", "c1", "add", '{"a":1,"b":1}'),
        (2, 1, "x", "gone", "fly", "{}"), (2, 2, "v", None, "add", "not json"), (2, 2, "v", None, "add", "not json"), (2, 4, "w", None, "say", '{"text": null}'),
        (None, 1, None, None, None, None)]
    results = [(1, 2, "x", "3.5"), (1, 4, "y", 'said "hi"'), (3, 1, "q", "late"), (2, 3, "v", None)]
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), TOOLS).collect()}
    assert got[1, "x"].message == '{"arguments":{"a":1.5,"b":2},"id":"x","name":"add","result":"3.5"}'
    assert json.loads(got[1, "y"].message) == {"arguments": {"loud": True, "text": "hi\n"}, "id": "y", "name": "say", "result": 'said "hi"'}
    assert {k: (r.depth, r.status) for k, r in got.items()} == {
        (1, "x"): (0, "ok"), (1, "y"): (1, "ok"), (1, "z"): (2, "invalid"), (1, "c1"): (None, "circular"), (1, "c2"): (None, "circular"),
        (2, "x"): (0, "invalid"), (2, "v"): (0, "invalid"), (2, "w"): (0, "invalid"), (3, "q"): (None, "unasked"), (None, None): (None, "invalid")}
    assert got[1, "z"].problems == ["text is no string", "unknown tone"]
    assert got[2, "v"].problems == ["no JSON object", "repeated"] and got[2, "w"].problems == ["missing text"]


def test_calls_that_share_an_id_all_stay(spark):
    say = lambda text: json.dumps({"text": text})
    calls = [(1, 1, "a", None, "say", say("one")), (1, 1, "b", "a", "say", say("two")), (1, 3, "a", "a", "say", say("three")),
             (1, 3, "b", "a", "say", say("four")), (1, 5, "a", None, "say", say("five")),
             (2, 1, None, None, "say", say("six")), (2, 1, None, None, "say", say("six")), (None, 1, "a", None, "say", say("seven"))]
    results = [(1, 2, "a", "r1"), (1, 2, "b", "r2"), (1, 4, "a", "r3"), (1, 4, "b", "r4"), (2, 2, None, "r6"), (2, 2, None, "r6"), (None, 2, "a", "r7")]
    got = []
    for r in link_tool_calls(
            spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
            spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), TOOLS).collect():
        m = json.loads(r.message)
        got.append((r.conv_id, r.turn, r.call_id, r.depth, r.status, (m["arguments"] or {}).get("text"), m["result"]))
    assert sorted(got, key=repr) == sorted([
        (1, 1, "a", 0, "ok", "one", "r1"), (1, 1, "b", 1, "ok", "two", "r2"), (1, 3, "a", 1, "ok", "three", "r3"),
        (1, 3, "b", 2, "ok", "four", "r4"), (1, 5, "a", 0, "unanswered", "five", None),
        *[(2, 1, None, None, "unanswered", "six", None)] * 2, (None, 1, "a", None, "unanswered", "seven", None),
        *[(2, 2, None, None, "unasked", None, "r6")] * 2, (None, 2, "a", None, "unasked", None, "r7")], key=repr)


def test_results_answer_the_last_call_before_them(spark):
    """Against a plain walk through random logs in which results are missing, early or doubled."""
    rnd = random.Random(5)
    calls, results, want = [], [], []
    for conv in range(60):
        waiting = {}
        for turn in range(rnd.randrange(12)):
            key = rnd.choice("ab")
            if rnd.random() < 0.5:
                calls.append((conv, turn, key, None, "say", json.dumps({"text": f"t{turn}"})))
                want.append([conv, turn, key, f"t{turn}", None])
                waiting[key] = want[-1]
            else:
                results.append((conv, turn, key, f"r{turn}"))
                call = waiting.pop(key, None)
                if call:
                    call[4] = f"r{turn}"
                else:
                    want.append([conv, turn, key, None, f"r{turn}"])
    got = []
    for r in link_tool_calls(
            spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
            spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"), TOOLS).collect():
        m = json.loads(r.message)
        got.append([r.conv_id, r.turn, r.call_id, (m["arguments"] or {}).get("text"), m["result"]])
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_long_chain_of_calls(spark):
    calls = [(1, k, f"c{k}", f"c{k - 1}" if k else None, "say", '{"text":"a"}') for k in range(70)]
    got = link_tool_calls(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, after string, name string, arguments string"),
                          spark.createDataFrame([], "conv_id long, turn long, call_id string, content string"), TOOLS).collect()
    assert {r.call_id: r.depth for r in got} == {f"c{k}": k for k in range(70)}


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_pipeline_runs_and_keeps_columns(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = start = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == start.columns and 0 < after.count() <= docs.count()
        docs = after.checkpoint()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
    assert queries.benchmark_leaks(spark, folder).count() == start.count()
