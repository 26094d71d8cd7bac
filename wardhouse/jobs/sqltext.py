"""SQL fragments (DuckDB dialect) for the reference queries that state what some jobs
return. They restate the cleaning, title-case and date rules independently of the
Spark expressions, so a job and its reference SQL can be compared row for row."""

# Characters kept by the cleaning rule, as a regular-expression class body.
KEPT_CLASS = "A-Za-z0-9 \\t\\r\\n\\f,.''\";:!?()_&%$#@"
WHITESPACE = "' ' || chr(9) || chr(10) || chr(12) || chr(13)"


def clean(col: str) -> str:
    return f"ltrim(regexp_replace({col}, '[^{KEPT_CLASS}]', '', 'g'), {WHITESPACE})"


def clean_first(col: str) -> str:
    return f"ltrim(regexp_replace({col}, '[^{KEPT_CLASS}]', ''), {WHITESPACE})"


def title(col: str) -> str:
    low = f"lower({col})"
    ch = f"substr({low}, i, 1)"
    prev = f"substr({low}, i - 1, 1)"
    return (
        f"array_to_string(list_transform(range(1, length({low}) + 1), lambda i: "
        f"CASE WHEN regexp_full_match({ch}, '\\p{{L}}') AND (i = 1 OR NOT regexp_full_match({prev}, '[\\p{{L}}\\p{{N}}_]')) "
        f"THEN upper({ch}) ELSE {ch} END), '')"
    )


def zip_int(col: str) -> str:
    return f"TRY_CAST(nullif(regexp_replace({col}, '[^0-9]', '', 'g'), '') AS INTEGER)"


def md5_of(cols: list[str]) -> str:
    return "md5(" + " || '::' || ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols) + ")"


def silver_patients_select(src: str = "patients") -> str:
    return f"""SELECT extract_date AS load_date,
  {clean('id')} AS patient_id,
  {title('FIRST')} || ' ' || {title('LAST')} AS patient_fullname,
  BIRTHDATE AS birth_date, DEATHDATE AS death_date,
  CASE MARITAL WHEN 'M' THEN 'MARRIED' WHEN 'S' THEN 'SINGLE' WHEN 'D' THEN 'DIVORCE' ELSE '(unknown)' END AS marital_status,
  {clean('RACE')} AS race, {clean('ETHNICITY')} AS ethnicity,
  CASE GENDER WHEN 'F' THEN 'FEMALE' WHEN 'M' THEN 'MALE' ELSE '(unknown)' END AS gender,
  {clean('BIRTHPLACE')} AS birth_place, {clean('ADDRESS')} AS address, {clean('CITY')} AS city,
  {clean('STATE')} AS state, {clean('COUNTY')} AS county, {clean('ZIP')} AS zip
FROM {src}"""


PATIENT_COLS = ["patient_id", "patient_fullname", "birth_date", "death_date", "marital_status", "race", "ethnicity",
                "gender", "birth_place", "address", "city", "state", "county", "zip"]
PAYER_COLS = ["payer_id", "payer_name", "address", "city", "zip"]


def scd2_history(silver: str, key: str, cols: list[str], required: str, surrogate: str, start: str, end: str,
                 append_only: bool = False) -> str:
    """Type-2 history over the silver rows of dates [start, end], by lag/lead windows
    (or, append-only, the first date of each distinct row per id, never closed)."""
    attrs = ", ".join(cols)
    if append_only:
        return f"""WITH s AS (
  SELECT DISTINCT * REPLACE ({zip_int('zip')} AS zip) FROM ({silver}) WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
), ok AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY load_date, {key}) AS n FROM s)
  WHERE n = 1 AND {required} IS NOT NULL
), h AS (
  SELECT *, {md5_of(cols)} AS row_hash FROM ok
), v AS (
  SELECT {attrs}, load_date AS start_date FROM h
  QUALIFY row_number() OVER (PARTITION BY {key}, row_hash ORDER BY load_date) = 1
)
SELECT CAST(row_number() OVER (ORDER BY start_date, {key}) AS BIGINT) AS {surrogate}, {attrs},
  start_date, CAST(NULL AS DATE) AS end_date, true AS is_active
FROM v"""
    return f"""WITH s AS (
  SELECT DISTINCT * REPLACE ({zip_int('zip')} AS zip) FROM ({silver}) WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'
), ok AS (
  SELECT * EXCLUDE (n) FROM (SELECT *, count(*) OVER (PARTITION BY load_date, {key}) AS n FROM s)
  WHERE n = 1 AND {required} IS NOT NULL
), h AS (
  SELECT *, {md5_of(cols)} AS row_hash FROM ok
), c AS (
  SELECT *, lag(row_hash) OVER (PARTITION BY {key} ORDER BY load_date) AS prev FROM h
), v AS (
  SELECT {attrs}, load_date AS start_date,
    lead(load_date) OVER (PARTITION BY {key} ORDER BY load_date) AS end_date
  FROM c WHERE prev IS NULL OR prev <> row_hash
)
SELECT CAST(row_number() OVER (ORDER BY start_date, {key}) AS BIGINT) AS {surrogate}, {attrs},
  start_date, end_date, end_date IS NULL AS is_active
FROM v"""


def silver_payers_select(src: str = "payers") -> str:
    return f"""SELECT extract_date AS load_date, {clean('id')} AS payer_id, NAME AS payer_name,
  {clean('ADDRESS')} AS address, {clean('CITY')} AS city, ZIP AS zip FROM {src}"""


def dim_patient(end: str) -> str:
    return scd2_history(silver_patients_select(), "patient_id", PATIENT_COLS, "patient_fullname", "dim_patient_key",
                        "2022-01-01", end)


def dim_payer(end: str) -> str:
    return scd2_history(silver_payers_select(), "payer_id", PAYER_COLS, "payer_name", "dim_payer_key",
                        "2022-01-01", end)


def latest_encounters() -> str:
    return "SELECT * FROM encounters QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1"


def silver_encounters_select(src: str) -> str:
    return f"""SELECT {clean('id')} AS encounter_id, START AS start_time, STOP AS stop_time,
  {clean('PATIENT')} AS patient_id, {clean('PAYER')} AS payer_id, upper(ENCOUNTERCLASS) AS encounter_class,
  CODE AS code, {clean('DESCRIPTION')} AS description, BASE_ENCOUNTER_COST AS base_cost_amount,
  TOTAL_CLAIM_COST AS claim_amount, PAYER_COVERAGE AS coverage_amount, REASONCODE AS reason_code,
  {clean('REASONDESCRIPTION')} AS reason_description, loaded_at FROM ({src})"""


def silver_procedures_select(src: str) -> str:
    return f"""SELECT START AS start_time, STOP AS stop_time, {clean('PATIENT')} AS patient_id,
  {clean('ENCOUNTER')} AS encounter_id, CODE AS code, {clean('DESCRIPTION')} AS description,
  BASE_COST AS base_cost_amount, REASONCODE AS reason_code, {clean('REASONDESCRIPTION')} AS reason_description,
  loaded_at FROM ({src})"""


def valid(alias: str, day: str) -> str:
    return f"{alias}.start_date <= {day} AND ({alias}.end_date > {day} OR {alias}.is_active)"


def fact_encounter_rows(start: str, end: str) -> str:
    """Fact encounter rows for stop dates in [start, end] (dimensions through end)."""
    return f"""WITH dp AS ({dim_patient(end)}), dy AS ({dim_payer(end)}),
se AS (SELECT *, CAST(stop_time AS DATE) AS date FROM ({silver_encounters_select(latest_encounters())})
       WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
SELECT se.date, se.encounter_id, p.dim_patient_key, y.dim_payer_key, se.encounter_class, se.code, se.description,
  se.reason_code, se.reason_description, se.start_time, se.stop_time, se.base_cost_amount, se.claim_amount,
  se.coverage_amount, CAST(se.claim_amount - se.coverage_amount AS DECIMAL(18,2)) AS patient_pay_amount,
  CAST(trunc(epoch(se.stop_time - se.start_time) / 86400) AS INTEGER) AS length_of_stay_num
FROM se JOIN dp p ON p.patient_id = se.patient_id AND {valid('p', 'se.date')}
JOIN dy y ON y.payer_id = se.payer_id AND {valid('y', 'se.date')}
WHERE se.encounter_class IS NOT NULL"""


def fact_procedure_rows(start: str, end: str) -> str:
    return f"""WITH dp AS ({dim_patient(end)}),
sp AS ({silver_procedures_select('SELECT DISTINCT * FROM procedures')}),
clash AS (SELECT encounter_id, code FROM sp GROUP BY encounter_id, code HAVING count(*) > 1),
d AS (SELECT *, CAST(stop_time AS DATE) AS date FROM sp
      WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
      AND NOT EXISTS (SELECT 1 FROM clash c WHERE c.encounter_id = sp.encounter_id AND c.code = sp.code))
SELECT d.date, p.dim_patient_key, d.encounter_id, d.code, d.description, d.reason_code, d.reason_description,
  d.start_time, d.stop_time, d.base_cost_amount,
  CAST(round_even(epoch(d.stop_time - d.start_time) / 60, 0) AS INTEGER) AS duration_minute_num
FROM d JOIN dp p ON p.patient_id = d.patient_id AND {valid('p', 'd.date')}"""


def daily_encounter(start: str, end: str, fan_out: bool = False) -> str:
    return mart_of(fact_encounter_rows(start, end), fact_procedure_rows(start, end), fan_out)


def mart_of(encounters: str, procedures: str, fan_out: bool = False) -> str:
    if fan_out:
        money = """CAST(sum(e.claim_amount) AS DECIMAL(18,2)) AS total_claim_amount,
  CAST(sum(e.coverage_amount) AS DECIMAL(18,2)) AS total_coverage_amount,
  CAST(sum(e.patient_pay_amount) AS DECIMAL(18,2)) AS total_patient_pay_amount"""
        return f"""WITH fe AS ({encounters}), fp AS ({procedures})
SELECT e.date, e.dim_patient_key, e.dim_payer_key, count(DISTINCT e.encounter_id) AS total_encounter_num,
  count(p.code) AS total_procedure_num, count(p.code) AS total_diagnosis_num, {money}
FROM fe e LEFT JOIN fp p ON p.encounter_id = e.encounter_id AND p.date = e.date
GROUP BY ALL"""
    return f"""WITH fe AS ({encounters}), fp AS ({procedures}),
pc AS (SELECT date, encounter_id, count(*) AS n, count(code) AS nd FROM fp GROUP BY ALL)
SELECT e.date, e.dim_patient_key, e.dim_payer_key, count(DISTINCT e.encounter_id) AS total_encounter_num,
  CAST(coalesce(sum(pc.n), 0) AS BIGINT) AS total_procedure_num,
  CAST(coalesce(sum(pc.nd), 0) AS BIGINT) AS total_diagnosis_num,
  CAST(sum(e.claim_amount) AS DECIMAL(18,2)) AS total_claim_amount,
  CAST(sum(e.coverage_amount) AS DECIMAL(18,2)) AS total_coverage_amount,
  CAST(sum(e.patient_pay_amount) AS DECIMAL(18,2)) AS total_patient_pay_amount
FROM fe e LEFT JOIN pc ON pc.encounter_id = e.encounter_id AND pc.date = e.date
GROUP BY ALL"""


def payer_active_patients(start: str, end: str) -> str:
    return f"""WITH f AS (SELECT fe.date, p.patient_id, y.payer_id FROM ({fact_encounter_rows(start, end)}) fe
  JOIN ({dim_patient(end)}) p USING (dim_patient_key) JOIN ({dim_payer(end)}) y USING (dim_payer_key)),
g AS (SELECT * FROM f UNION ALL SELECT date, patient_id, NULL FROM f),
s AS (SELECT d.date, p.payer_id FROM ({_dates_sql(start, end)}) d, (SELECT DISTINCT payer_id FROM g) p)
SELECT s.date, s.payer_id, count(DISTINCT CASE WHEN g.date = s.date THEN patient_id END) AS patients_day,
  count(DISTINCT CASE WHEN g.date > s.date - 7 THEN patient_id END) AS patients_week, count(DISTINCT patient_id) AS patients_to_date
FROM s LEFT JOIN g ON g.payer_id IS NOT DISTINCT FROM s.payer_id AND g.date <= s.date GROUP BY ALL"""


def mart_without_patients(start: str, end: str, ending: str) -> str:
    """The mart from the facts of all patients but those whose id ends in `ending`."""
    erased = f"""SELECT dim_patient_key FROM ({dim_patient(end)})
  WHERE patient_id IN (SELECT {clean('id')} FROM patients WHERE id LIKE '%{ending}')"""
    encounters, procedures = (f"SELECT * FROM ({rows}) WHERE dim_patient_key NOT IN ({erased})"
                              for rows in (fact_encounter_rows(start, end), fact_procedure_rows(start, end)))
    return mart_of(encounters, procedures)


def mart_as_written(start: str, end: str) -> str:
    """The mart where only the first disallowed character is deleted, no version is ever closed,
    and rows that would find several versions are left out."""
    encounters = f"SELECT * FROM ({fact_encounter_rows(start, end)}) QUALIFY count(*) OVER (PARTITION BY encounter_id) = 1"
    procedures = f"SELECT * FROM ({fact_procedure_rows(start, end)}) QUALIFY count(*) OVER (PARTITION BY encounter_id, code) = 1"
    payers = scd2_history(silver_payers_select(), "payer_id", PAYER_COLS, "payer_name", "dim_payer_key", start, end,
                          append_only=True)
    sql = mart_of(encounters, procedures, fan_out=True)
    sql = sql.replace(dim_patient(end), dim_patient_append_only(end)).replace(dim_payer(end), payers)
    return sql.replace(f"'[^{KEPT_CLASS}]', '', 'g')", f"'[^{KEPT_CLASS}]', '')")


def _dates_sql(start: str, end: str, name: str = "date") -> str:
    return f"SELECT CAST(d AS DATE) AS {name} FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)"


def bronze_snapshot(table: str, day: str) -> str:
    return f"SELECT * FROM {table} WHERE extract_date = DATE '{day}'"


def bronze_increment(table: str, day: str) -> str:
    return f"SELECT * FROM {table} WHERE CAST(START AS DATE) = DATE '{day}' OR CAST(STOP AS DATE) = DATE '{day}'"


def encounter_latest_versions() -> str:
    return latest_encounters()


def late_arrivals(start: str, end: str) -> str:
    return f"""SELECT DISTINCT id, loaded_at, CAST(STOP AS DATE) AS stop_date,
  CAST(trunc(epoch(loaded_at - (CAST(STOP AS DATE) + INTERVAL 1 DAY + INTERVAL 1 HOUR)) / 3600) AS BIGINT) AS hours_late
FROM encounters
WHERE CAST(STOP AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
  AND loaded_at > CAST(STOP AS DATE) + INTERVAL 1 DAY + INTERVAL 1 HOUR"""


def open_encounters(end: str) -> str:
    cut = f"(DATE '{end}' + INTERVAL 1 DAY)"
    return f"""SELECT id, PATIENT, START, ENCOUNTERCLASS, CAST(trunc(epoch({cut} - START) / 86400) AS INTEGER) AS open_days
FROM ({latest_encounters()}) WHERE STOP IS NULL AND START < {cut}"""


def procedure_code_daily(start: str, end: str) -> str:
    return f"""SELECT CAST(STOP AS DATE) AS date, CODE AS code, count(*) AS procedures, count(DISTINCT ENCOUNTER) AS encounters,
  CAST(sum(BASE_COST) AS DECIMAL(18,2)) AS total_cost
FROM (SELECT DISTINCT * FROM procedures) WHERE CAST(STOP AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' GROUP BY ALL"""


def snapshot_key_conflicts() -> str:
    parts = []
    for t in ("patients", "payers"):
        parts.append(f"""SELECT '{t}' AS table_name, extract_date, id, count(*) AS total_rows,
  count(DISTINCT t) AS distinct_rows FROM (SELECT extract_date, id, {t} AS t FROM {t} AS {t})
GROUP BY extract_date, id HAVING count(*) >= 2""")
    return " UNION ALL ".join(parts)


def snapshot_missing_keys(start: str, end: str) -> str:
    parts = []
    for t in ("patients", "payers"):
        parts.append(f"""SELECT '{t}' AS table_name, coalesce(a.d, b.d) AS extract_date, coalesce(a.id, b.id) AS id,
  CASE WHEN a.id IS NULL THEN 'dropped' ELSE 'added' END AS change
FROM (SELECT DISTINCT extract_date AS d, id FROM {t}) a
FULL OUTER JOIN (SELECT DISTINCT CAST(extract_date + INTERVAL 1 DAY AS DATE) AS d, id FROM {t}) b
  ON a.d = b.d AND a.id = b.id
WHERE (a.id IS NULL OR b.id IS NULL) AND coalesce(a.d, b.d) BETWEEN DATE '{start}' + INTERVAL 1 DAY AND DATE '{end}'""")
    return " UNION ALL ".join(parts)


def free_text_values(first_only: bool = False) -> str:
    fn = clean_first if first_only else clean
    return f"""SELECT v AS source_value, {fn('v')} AS cleaned_value FROM (
  SELECT DESCRIPTION AS v FROM encounters UNION SELECT REASONDESCRIPTION FROM encounters
  UNION SELECT DESCRIPTION FROM procedures UNION SELECT REASONDESCRIPTION FROM procedures) WHERE v IS NOT NULL"""


def check_unique_key(start: str, end: str) -> str:
    enc = silver_encounters_select("SELECT * FROM encounters")
    proc = silver_procedures_select("SELECT * FROM procedures")
    return f"""SELECT 'fact_encounter' AS table_name, encounter_id, CAST(NULL AS VARCHAR) AS code, count(*) AS occurrences,
  min(CAST(stop_time AS DATE)) AS first_date, max(CAST(stop_time AS DATE)) AS last_date
FROM (SELECT DISTINCT * FROM ({enc}) WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
GROUP BY encounter_id HAVING count(*) >= 2
UNION ALL
SELECT 'fact_procedure', encounter_id, code, count(*), min(CAST(stop_time AS DATE)), max(CAST(stop_time AS DATE))
FROM (SELECT DISTINCT * FROM ({proc}) WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
GROUP BY encounter_id, code HAVING count(*) >= 2"""


def orphan_procedures() -> str:
    proc = silver_procedures_select("SELECT DISTINCT * FROM procedures")
    enc = silver_encounters_select("SELECT * FROM encounters")
    return f"""WITH p AS ({proc}),
e AS (SELECT encounter_id, patient_id FROM ({enc}) QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY loaded_at DESC) = 1)
SELECT p.encounter_id, p.code, p.start_time, p.stop_time, p.patient_id,
  CASE WHEN e.encounter_id IS NULL THEN 'no_encounter' ELSE 'other_patient' END AS reason
FROM p LEFT JOIN e ON e.encounter_id = p.encounter_id
WHERE e.encounter_id IS NULL OR e.patient_id IS DISTINCT FROM p.patient_id"""


def daily_census(start: str, end: str) -> str:
    enc = silver_encounters_select(latest_encounters())
    return f"""WITH e AS ({enc}), d AS ({_dates_sql(start, end)})
SELECT d.date, count(e.encounter_id) AS in_progress,
  count(DISTINCT CASE WHEN trim(e.encounter_class) = 'INPATIENT' THEN e.patient_id END) AS inpatients
FROM d LEFT JOIN e ON e.start_time < d.date + INTERVAL 1 DAY
  AND (e.stop_time IS NULL OR e.stop_time >= d.date + INTERVAL 1 DAY)
GROUP BY d.date"""


def readmissions(days: int = 30) -> str:
    enc = silver_encounters_select(latest_encounters())
    return f"""WITH s AS (SELECT * FROM ({enc}) WHERE trim(encounter_class) = 'INPATIENT' AND stop_time IS NOT NULL
  AND stop_time >= start_time),
pairs AS (SELECT e.encounter_id, e.patient_id, p.encounter_id AS prev_id, p.stop_time AS prev_stop, e.start_time
  FROM s e JOIN s p ON p.patient_id = e.patient_id AND p.encounter_id <> e.encounter_id AND p.stop_time <= e.start_time
  QUALIFY row_number() OVER (PARTITION BY e.encounter_id ORDER BY p.stop_time DESC, p.encounter_id DESC) = 1)
SELECT encounter_id, patient_id, prev_id AS previous_encounter_id,
  CAST(trunc(epoch(start_time - prev_stop) / 3600) AS BIGINT) AS hours_since_discharge
FROM pairs WHERE start_time - prev_stop <= INTERVAL {days} DAY"""


def care_episodes(gap_hours: int = 24) -> str:
    enc = silver_encounters_select(latest_encounters())
    return f"""WITH s AS (SELECT encounter_id, patient_id, start_time, stop_time FROM ({enc})
  WHERE stop_time IS NOT NULL AND stop_time >= start_time),
f AS (SELECT *, max(stop_time) OVER (PARTITION BY patient_id ORDER BY start_time, encounter_id
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max FROM s),
g AS (SELECT *, sum(CASE WHEN prev_max IS NULL OR start_time > prev_max + INTERVAL {gap_hours} HOUR THEN 1 ELSE 0 END)
  OVER (PARTITION BY patient_id ORDER BY start_time, encounter_id ROWS UNBOUNDED PRECEDING) AS ep FROM f)
SELECT patient_id, min(start_time) AS episode_start, max(stop_time) AS episode_end, count(*) AS encounters,
  arg_min(encounter_id, (start_time, encounter_id)) AS first_encounter_id
FROM g GROUP BY patient_id, ep"""


def gold_rollups(start: str, end: str, which: str) -> str:
    fe, fp = fact_encounter_rows(start, end), fact_procedure_rows(start, end)
    de = daily_encounter(start, end)
    dp, dy = dim_patient(end), dim_payer(end)
    if which == "count_on_day":
        return f"""WITH fe AS ({fe}), fp AS ({fp}), de AS ({de}), d AS ({_dates_sql(start, end)}),
t AS (SELECT 'fact_encounter' AS table_name, date FROM fe UNION ALL SELECT 'fact_procedure', date FROM fp
  UNION ALL SELECT 'daily_encounter', date FROM de),
n AS (SELECT * FROM (VALUES ('fact_encounter'), ('fact_procedure'), ('daily_encounter')) v(table_name))
SELECT n.table_name, d.date, (SELECT count(*) FROM t WHERE t.table_name = n.table_name AND t.date = d.date) AS row_count
FROM n, d"""
    if which == "encounter_class_daily":
        return f"""WITH fe AS ({fe}) SELECT date, encounter_class, count(*) AS encounters,
  CAST(sum(length_of_stay_num) AS BIGINT) AS total_stay_days, max(length_of_stay_num) AS max_stay_days,
  CAST(sum(claim_amount) AS DECIMAL(18,2)) AS claim_amount FROM fe GROUP BY ALL"""
    if which == "payer_daily_totals":
        return f"""WITH de AS ({de}), dy AS ({dy})
SELECT de.date, dy.payer_id, CAST(sum(total_encounter_num) AS BIGINT) AS encounters,
  CAST(sum(total_claim_amount) AS DECIMAL(18,2)) AS claim_amount,
  CAST(sum(total_coverage_amount) AS DECIMAL(18,2)) AS coverage_amount,
  CAST(sum(total_patient_pay_amount) AS DECIMAL(18,2)) AS patient_pay_amount,
  CAST(CASE WHEN sum(total_claim_amount) = 0 THEN NULL
    ELSE round(sum(total_coverage_amount) / sum(total_claim_amount), 4) END AS DECIMAL(9,4)) AS coverage_ratio
FROM de JOIN dy ON dy.dim_payer_key = de.dim_payer_key GROUP BY ALL"""
    if which == "patient_window_totals":
        return f"""WITH fe AS ({fe}), fp AS ({fp}), dp AS ({dp}),
e AS (SELECT dp.patient_id, count(*) AS encounters, CAST(sum(claim_amount) AS DECIMAL(18,2)) AS claim_amount,
  CAST(sum(patient_pay_amount) AS DECIMAL(18,2)) AS patient_pay_amount, min(date) AS first_date, max(date) AS last_date
  FROM fe JOIN dp USING (dim_patient_key) GROUP BY ALL),
p AS (SELECT dp.patient_id, count(*) AS procedures FROM fp JOIN dp USING (dim_patient_key) GROUP BY ALL)
SELECT e.patient_id, e.encounters, coalesce(p.procedures, 0) AS procedures, e.claim_amount, e.patient_pay_amount,
  e.first_date, e.last_date FROM e LEFT JOIN p USING (patient_id)"""
    if which == "top_patients_by_patient_pay":
        return f"""WITH fe AS ({fe}), dp AS ({dp}),
s AS (SELECT dp.patient_id, CAST(sum(patient_pay_amount) AS DECIMAL(18,2)) AS patient_pay_amount
  FROM fe JOIN dp USING (dim_patient_key) GROUP BY ALL HAVING sum(patient_pay_amount) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY patient_pay_amount DESC, patient_id) AS INTEGER) AS rank, patient_id,
  patient_pay_amount FROM s QUALIFY rank <= 10"""
    if which == "mart_reconciliation":
        return f"""WITH fe AS ({fe}), fp AS ({fp}), de AS ({de}), d AS ({_dates_sql(start, end)}),
r AS (SELECT d.date,
  (SELECT count(*) FROM fe WHERE fe.date = d.date) AS fact_encounters,
  (SELECT coalesce(sum(total_encounter_num), 0) FROM de WHERE de.date = d.date) AS mart_encounters,
  (SELECT CAST(coalesce(sum(claim_amount), 0) AS DECIMAL(18,2)) FROM fe WHERE fe.date = d.date) AS fact_claim,
  (SELECT CAST(coalesce(sum(total_claim_amount), 0) AS DECIMAL(18,2)) FROM de WHERE de.date = d.date) AS mart_claim,
  (SELECT count(*) FROM fp WHERE fp.date = d.date AND fp.encounter_id IN (SELECT encounter_id FROM fe WHERE fe.date = d.date))
    AS fact_procedures,
  (SELECT coalesce(sum(total_procedure_num), 0) FROM de WHERE de.date = d.date) AS mart_procedures
FROM d)
SELECT *, fact_encounters = mart_encounters AND fact_claim = mart_claim AND fact_procedures = mart_procedures AS matches
FROM r"""
    raise ValueError(which)


def dim_views(end: str, which: str, as_of: str = "") -> str:
    dp = dim_patient(end)
    if which == "current_patients":
        return f"SELECT * FROM ({dp}) WHERE is_active"
    if which == "patients_as_of":
        return f"SELECT * FROM ({dp}) p WHERE {valid('p', f'DATE {chr(39)}{as_of}{chr(39)}')}"
    if which == "patient_version_counts":
        return f"""SELECT patient_id, count(*) AS versions, min(start_date) AS first_start_date,
  max(start_date) AS last_start_date, max(CASE WHEN is_active THEN dim_patient_key END) AS current_key
FROM ({dp}) GROUP BY patient_id"""
    raise ValueError(which)


def dim_patient_append_only(end: str) -> str:
    return scd2_history(silver_patients_select(), "patient_id", PATIENT_COLS, "patient_fullname", "dim_patient_key",
                        "2022-01-01", end, append_only=True)


def integrity_problems(dim_sql: str) -> str:
    return f"""WITH d AS ({dim_sql}),
v AS (SELECT patient_id, count(*) AS versions, count(*) FILTER (WHERE is_active) AS actives FROM d GROUP BY 1),
o AS (SELECT DISTINCT a.patient_id FROM d a JOIN d b ON a.patient_id = b.patient_id AND a.dim_patient_key <> b.dim_patient_key
  AND a.start_date < coalesce(b.end_date, DATE '9999-12-31') AND b.start_date < coalesce(a.end_date, DATE '9999-12-31')
  AND a.start_date < coalesce(a.end_date, DATE '9999-12-31') AND b.start_date < coalesce(b.end_date, DATE '9999-12-31')),
p AS (
  SELECT patient_id, 'many_active' AS problem FROM v WHERE actives >= 2
  UNION SELECT patient_id, 'overlap' FROM o
  UNION SELECT patient_id, 'open_inactive' FROM d WHERE NOT coalesce(is_active, false) AND end_date IS NULL
  UNION SELECT patient_id, 'closed_active' FROM d WHERE coalesce(is_active, false) AND end_date IS NOT NULL
  UNION SELECT patient_id, 'empty_range' FROM d WHERE end_date <= start_date)
SELECT p.patient_id, p.problem, v.versions FROM p JOIN v USING (patient_id)"""


def last_load_dates(start: str, end: str) -> str:
    parts = []
    for name, hist in (("dim_patient", dim_patient(end)), ("dim_payer", dim_payer(end))):
        parts.append(f"""SELECT '{name}' AS table_name, l.loaded_through,
  (SELECT max(start_date) FROM ({hist}) h WHERE h.start_date <= l.loaded_through
     AND (h.end_date IS NULL OR h.end_date > l.loaded_through)) AS last_date
FROM ({_dates_sql(start, end, 'loaded_through')}) l""")
    return " UNION ALL ".join(parts)


def guard_monotonic(loaded: str, run: str) -> str:
    parts = []
    for name, hist in (("dim_patient", dim_patient(loaded)), ("dim_payer", dim_payer(loaded))):
        parts.append(f"""SELECT '{name}' AS table_name, DATE '{run}' AS run_date,
  (SELECT greatest(max(start_date), max(end_date)) FROM ({hist}) WHERE is_active) AS last_change_date,
  DATE '{loaded}' AS loaded_through, DATE '{run}' > DATE '{loaded}' AS allowed""")
    return " UNION ALL ".join(parts)


def guard_day_loaded(loaded: str, run: str) -> str:
    fe, fp, de = (fact_encounter_rows("2022-01-01", loaded), fact_procedure_rows("2022-01-01", loaded),
                  daily_encounter("2022-01-01", loaded))
    parts = []
    for name, q in (("fact_encounter", fe), ("fact_procedure", fp), ("daily_encounter", de)):
        parts.append(f"""SELECT '{name}' AS table_name, DATE '{run}' AS run_date, count(*) AS rows_on_day,
  count(*) = 0 AS allowed FROM ({q}) WHERE date = DATE '{run}'""")
    return " UNION ALL ".join(parts)


def check_not_null(start: str, end: str) -> str:
    dp, dy = dim_patient(end), dim_payer(end)
    return f"""WITH dp AS ({dp}), dy AS ({dy}),
pat AS (SELECT DISTINCT * FROM ({silver_patients_select()}) WHERE load_date BETWEEN DATE '{start}' AND DATE '{end}'),
se AS (SELECT *, CAST(stop_time AS DATE) AS date FROM ({silver_encounters_select(latest_encounters())})
  WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
fe AS (SELECT se.date, se.encounter_id, p.dim_patient_key, y.dim_payer_key, se.encounter_class FROM se
  LEFT JOIN dp p ON p.patient_id = se.patient_id AND {valid('p', 'se.date')}
  LEFT JOIN dy y ON y.payer_id = se.payer_id AND {valid('y', 'se.date')}),
sp AS (SELECT *, CAST(stop_time AS DATE) AS date FROM ({silver_procedures_select('SELECT DISTINCT * FROM procedures')})
  WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
fp AS (SELECT sp.date, sp.encounter_id, sp.code, p.dim_patient_key FROM sp
  LEFT JOIN dp p ON p.patient_id = sp.patient_id AND {valid('p', 'sp.date')}),
d AS ({_dates_sql(start, end, 'run_date')}),
counts AS (
  SELECT 'dim_patient' AS t, 'patient_id' AS c, load_date AS run_date, count(*) FILTER (WHERE patient_id IS NULL) AS n FROM pat GROUP BY ALL
  UNION ALL SELECT 'dim_patient', 'patient_fullname', load_date, count(*) FILTER (WHERE patient_fullname IS NULL) FROM pat GROUP BY ALL
  UNION ALL SELECT 'fact_encounter', 'encounter_id', date, count(*) FILTER (WHERE encounter_id IS NULL) FROM fe GROUP BY ALL
  UNION ALL SELECT 'fact_encounter', 'dim_patient_key', date, count(*) FILTER (WHERE dim_patient_key IS NULL) FROM fe GROUP BY ALL
  UNION ALL SELECT 'fact_encounter', 'dim_payer_key', date, count(*) FILTER (WHERE dim_payer_key IS NULL) FROM fe GROUP BY ALL
  UNION ALL SELECT 'fact_encounter', 'encounter_class', date, count(*) FILTER (WHERE encounter_class IS NULL) FROM fe GROUP BY ALL
  UNION ALL SELECT 'fact_procedure', 'encounter_id', date, count(*) FILTER (WHERE encounter_id IS NULL) FROM fp GROUP BY ALL
  UNION ALL SELECT 'fact_procedure', 'code', date, count(*) FILTER (WHERE code IS NULL) FROM fp GROUP BY ALL
  UNION ALL SELECT 'fact_procedure', 'dim_patient_key', date, count(*) FILTER (WHERE dim_patient_key IS NULL) FROM fp GROUP BY ALL),
spine AS (SELECT * FROM (VALUES ('dim_patient', 'patient_id'), ('dim_patient', 'patient_fullname'),
  ('fact_encounter', 'encounter_id'), ('fact_encounter', 'dim_patient_key'), ('fact_encounter', 'dim_payer_key'),
  ('fact_encounter', 'encounter_class'), ('fact_procedure', 'encounter_id'), ('fact_procedure', 'code'),
  ('fact_procedure', 'dim_patient_key')) v(t, c), d)
SELECT spine.t AS table_name, spine.c AS column_name, spine.run_date, coalesce(counts.n, 0) AS null_count
FROM spine LEFT JOIN counts USING (t, c, run_date)"""


def patient_changes(day: str, prior_day: str) -> str:
    dp, prev = dim_patient("2022-01-12"), dim_patient(prior_day)
    return f"""WITH h AS ({dp}), p AS ({prev}),
cur AS (SELECT patient_id, {md5_of(PATIENT_COLS)} AS previous_hash FROM p WHERE is_active)
SELECT h.patient_id, CASE WHEN cur.previous_hash IS NULL THEN 'new' ELSE 'changed' END AS change_type,
  {md5_of(['h.' + c for c in PATIENT_COLS])} AS row_hash, cur.previous_hash, h.start_date
FROM h LEFT JOIN cur USING (patient_id) WHERE h.start_date = DATE '{day}'"""


def superseded_versions(day: str, prior_day: str) -> str:
    return f"""WITH h AS ({dim_patient("2022-01-12")}), p AS ({dim_patient(prior_day)})
SELECT p.dim_patient_key, p.patient_id, p.start_date, DATE '{day}' AS end_date, false AS is_active
FROM p JOIN h ON h.patient_id = p.patient_id AND h.start_date = DATE '{day}' WHERE p.is_active"""


def orphan_encounters(start: str, end: str) -> str:
    return f"""WITH dp AS ({dim_patient(end)}), dy AS ({dim_payer(end)}),
se AS (SELECT *, CAST(stop_time AS DATE) AS date FROM ({silver_encounters_select(latest_encounters())})
  WHERE CAST(stop_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'),
j AS (SELECT se.encounter_id, se.date, se.patient_id, se.payer_id,
  (SELECT count(*) FROM dp p WHERE p.patient_id = se.patient_id AND {valid('p', 'se.date')}) AS np,
  (SELECT count(*) FROM dy y WHERE y.payer_id = se.payer_id AND {valid('y', 'se.date')}) AS ny FROM se)
SELECT encounter_id, date, patient_id, payer_id,
  CASE WHEN np = 0 AND ny = 0 THEN 'no_patient_no_payer' WHEN np = 0 THEN 'no_patient' ELSE 'no_payer' END AS reason
FROM j WHERE np = 0 OR ny = 0"""


def admission_patient_version(start: str, end: str) -> str:
    return f"""WITH dp AS ({dim_patient(end)}),
se AS (SELECT *, CAST(start_time AS DATE) AS admit_date FROM ({silver_encounters_select(latest_encounters())})
  WHERE CAST(start_time AS DATE) BETWEEN DATE '{start}' AND DATE '{end}')
SELECT se.encounter_id, se.admit_date, se.patient_id, p.dim_patient_key FROM se
LEFT JOIN dp p ON p.patient_id = se.patient_id AND {valid('p', 'se.admit_date')}"""


def increments_all_dates() -> str:
    return """SELECT *, CAST(START AS DATE) AS load_date FROM encounters
UNION ALL SELECT *, CAST(STOP AS DATE) FROM encounters WHERE STOP IS NOT NULL AND CAST(STOP AS DATE) <> CAST(START AS DATE)"""


def stream_daily_counts(hours: int = 48, closes_after_days: int = 3) -> str:
    """Each day as it stood when it closed: an encounter counts where its last row by then stops."""
    return f"""WITH c AS (SELECT DISTINCT id, loaded_at, CAST(STOP AS DATE) AS date, trim(upper(ENCOUNTERCLASS)) AS class, TOTAL_CLAIM_COST AS claim
  FROM encounters WHERE STOP IS NOT NULL AND loaded_at <= STOP + INTERVAL {hours} HOUR),
days AS (SELECT DISTINCT date AS day FROM c),
last AS (SELECT day, c.* FROM days JOIN c ON c.loaded_at < day + INTERVAL {closes_after_days} DAY
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY loaded_at DESC) = 1)
SELECT date, class, count(*) AS encounters, CAST(sum(claim) AS DECIMAL(18,2)) AS claim_amount FROM last WHERE date = day GROUP BY ALL"""


def restated_days(start: str, end: str) -> str:
    """Mart rows, recomputed on all rows, of the dates that missed late rows."""
    run_at = "CAST(STOP AS DATE) + INTERVAL 1 DAY + INTERVAL 1 HOUR"
    return f"""WITH de AS ({daily_encounter(start, end)}),
le AS ({latest_encounters()}),
last_load AS (SELECT id, max(loaded_at) AS m FROM encounters GROUP BY id),
stale AS (
  SELECT CAST(le.STOP AS DATE) AS d FROM le JOIN last_load USING (id)
  WHERE CAST(le.STOP AS DATE) BETWEEN DATE '{start}' AND DATE '{end}'
    AND last_load.m > CAST(le.STOP AS DATE) + INTERVAL 1 DAY + INTERVAL 1 HOUR
  UNION SELECT CAST(STOP AS DATE) FROM procedures
  WHERE CAST(STOP AS DATE) BETWEEN DATE '{start}' AND DATE '{end}' AND loaded_at > {run_at})
SELECT * FROM de WHERE date IN (SELECT d FROM stale)"""
