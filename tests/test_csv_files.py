"""Large CSV files in many tasks. All fields are made up for the tests."""

import csv
import os
import random
import tempfile

import pytest

from wardhouse.jobs import loads
from wardhouse.session import scratch_root
from wardhouse.sources.csv_files import csv_records, read_csv
from wardhouse.sources.tables import Sources


def write(folder, name, rows, end):
    with open(os.path.join(folder, name), "w", newline="") as out:
        csv.writer(out, lineterminator=end).writerows(rows)


@pytest.fixture
def small_blocks(spark):
    """Blocks of 300 bytes, each read alone."""
    conf = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "300"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_fields_with_line_breaks_in_many_tasks(spark, small_blocks, end):
    rnd = random.Random(7)
    pieces = ["a", "b c", ",", '"', "\n", "\r\n", "\n\n", "\u00e9", " ", "0012", '""', "x" * 40]
    field = lambda: "".join(rnd.choice(pieces) for _ in range(rnd.randrange(6)))
    folder, written = tempfile.mkdtemp(prefix="wardhouse-csv-"), []
    for k in range(3):
        rows = [[f"{k}-{i}", field(), field()] for i in range(150)]
        rows[70][1] = "long\n" * 400  # reaches over several blocks
        write(folder, f"part-{k}.csv", [["Id", "Some text", "other"], *rows], end)
        written += [tuple(v or None for v in r) for r in rows]  # the writer leaves empty fields unquoted
    split = read_csv(spark, folder)
    assert split.columns == ["Id", "Some text", "other"]
    assert sorted(map(repr, map(tuple, split.collect()))) == sorted(map(repr, written))
    assert spark.read.text(folder, lineSep="\n").rdd.getNumPartitions() > 50
    assert csv_records(spark, folder).where("header").count() == 3


def test_files_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="wardhouse-csv-")
    write(folder, "a.csv", [["id", "b"]], "\n")
    assert read_csv(spark, folder).count() == 0


def test_extracts_are_parsed_once_and_loaded_from_parquet(spark, small):
    source = Sources.read(spark, small)
    stored = source.stored(spark, scratch_root(spark, "extracts"))
    for name in ("patients", "payers", "encounters", "procedures"):
        before, after = getattr(source, name), getattr(stored, name)
        assert before.schema == after.schema and before.exceptAll(after).isEmpty() and before.count() == after.count()
    assert "stored" in loads.backfill_from_csv.__code__.co_names
