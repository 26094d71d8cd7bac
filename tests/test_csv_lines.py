from wardhouse.sources import csv_lines

HEADER = ("Id,START,STOP,PATIENT,ORGANIZATION,PAYER,ENCOUNTERCLASS,CODE,DESCRIPTION,BASE_ENCOUNTER_COST,"
          "TOTAL_CLAIM_COST,PAYER_COVERAGE,REASONCODE,REASONDESCRIPTION")


def line(**over):
    # Field values below are made up for the test.
    f = {"id": "e1", "start": "2022-01-01T10:00:00Z", "stop": "2022-01-01T11:00:00Z", "desc": '"Check, ""quoted"""',
         "base": "10.50", "claim": "20", "cov": ""}
    f.update(over)
    return (f"{f['id']},{f['start']},{f['stop']},p1,o1,y1,ambulatory,123,{f['desc']},{f['base']},{f['claim']},"
            f"{f['cov']},,")


def test_parse_and_quarantine(spark):
    lines = [HEADER, line(), line(start="2022-02-30T10:00:00Z"), line(base="12,5 EUR"), "a,b,c", "",
             line(stop=""), line(base="1.234")]
    df = spark.createDataFrame([("f.csv", i + 1, text) for i, text in enumerate(lines)],
                               "file_name string, line_no long, line string")
    v = csv_lines.validate(df)
    ok = {r.line_no: r for r in csv_lines.parsed(v).collect()}
    bad = {r.line_no: r.reason for r in csv_lines.quarantined(v).collect()}
    assert sorted(ok) == [2, 7]
    assert ok[2].DESCRIPTION == 'Check, "quoted"'
    assert str(ok[2].BASE_ENCOUNTER_COST) == "10.50" and ok[2].PAYER_COVERAGE is None
    assert ok[7].STOP is None
    assert bad == {3: "bad_timestamp", 4: "field_count", 5: "field_count", 8: "bad_number"}


def test_landing_twice_replaces(spark, small):
    from wardhouse.jobs.ingest import land_deliveries
    from wardhouse.session import scratch_root
    from wardhouse.sources.tables import read_table
    lines = read_table(spark, small, "encounter_files")
    root = scratch_root(spark, "test-deliveries")
    p1, q1 = land_deliveries(lines, root)
    first = (p1.read().count(), q1.read().count())
    p2, q2 = land_deliveries(lines, root)
    assert (p2.read().count(), q2.read().count()) == first
    non_empty = lines.where("line_no != 1 AND line != ''").count()
    assert first[0] + first[1] == non_empty


def test_very_long_quoted_field(spark):
    text = 'a, ""b"" ' * 12_000
    df = spark.createDataFrame([("f.csv", 2, line(desc=f'"{text}"'))], "file_name string, line_no long, line string")
    assert csv_lines.parsed(csv_lines.validate(df)).first().DESCRIPTION == text.replace('""', '"')


def test_csv_extract_keeps_every_value(spark, tmp_path):
    from wardhouse.sources.tables import read_csv_table
    # Made up for the test: line breaks, quotes, blanks and empty strings in an extract.
    (tmp_path / "payers.csv").write_text(
        'EXTRACT_DATE,ID,name,ADDRESS,CITY,STATE_HEADQUARTERED,ZIP,PHONE\n'
        '2022-01-01,p1,"A, ""B""\nC"," x ",,"",00123,é\n', encoding="utf-8")
    r = read_csv_table(spark, str(tmp_path / "payers.csv"), "payers").first()
    assert (r.id, r.NAME, r.ADDRESS, r.CITY, r.STATE_HEADQUARTERED, r.ZIP, r.PHONE) == ("p1", 'A, "B"\nC', " x ", None, "", "00123", "é")


def test_csv_value_of_a_wrong_type_stops(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    from wardhouse import schemas
    from wardhouse.sources.tables import read_csv_table
    names = schemas.PROCEDURES.fieldNames()
    for cost in ("12.345", "many"):
        (tmp_path / f"{cost}.csv").write_text(",".join(names) + "\n" + ",".join(cost if n == "BASE_COST" else "" for n in names) + "\n")
        with pytest.raises(PySparkException):
            read_csv_table(spark, str(tmp_path / f"{cost}.csv"), "procedures").collect()
