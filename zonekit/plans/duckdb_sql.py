"""The reports and checks stated as DuckDB SQL.

Each constant states what one job returns, written independently of the Spark
plan, over views named after the stored tables (``ae_landed``, ``ae_processed``,
``ae_quarantine``, ``landed_files``, ``pipeline_events``, ``value_fixes``). The
test suite runs them in DuckDB and compares the rows with the Spark jobs.
Timestamps are read in UTC.
"""

from __future__ import annotations

# White space that makes a required field count as missing (Python's isspace set).
_WS = r"[\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _blank(c: str) -> str:
    return f"regexp_full_match(coalesce({c}, ''), '{_WS}*')"


def _present(c: str) -> str:
    return f"coalesce({c}, '') <> ''"


def _date(c: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND NOT starts_with({c}, '0000') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END)"
    )


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


_FIELDS = ["subject_id", "study_id", "adverse_event", "severity", "onset_date", "report_date"]
_SIX = ", ".join(_FIELDS)

_SUBJECT_BAD = f"({_present('subject_id')} AND NOT regexp_full_match(subject_id, 'SUB-\\p{{Nd}}{{5}}\\n?'))"
_SEVERITY_BAD = f"({_present('severity')} AND severity NOT IN ('MILD', 'MODERATE', 'SEVERE', 'LIFE_THREATENING'))"
_ONSET_BAD = f"({_present('onset_date')} AND {_date('onset_date')} IS NULL)"
_REPORT_BAD = f"({_present('report_date')} AND {_date('report_date')} IS NULL)"
_ORDER_BAD = f"coalesce({_date('report_date')} < {_date('onset_date')}, false)"

# Full validation text of a row, NULL when it passes.
VALIDATION_ERROR = (
    "nullif(concat_ws(', ', "
    + ", ".join(f"CASE WHEN {_blank(f)} THEN 'Missing required field: {f}' END" for f in _FIELDS)
    + f", CASE WHEN {_SUBJECT_BAD} THEN 'Invalid subject_id format: ''' || subject_id || '''' END"
    + f", CASE WHEN {_SEVERITY_BAD} THEN 'Invalid severity value: ''' || severity || '''' END"
    + f", CASE WHEN {_ONSET_BAD} THEN 'Invalid onset_date format: ''' || onset_date || '''' END"
    + f", CASE WHEN {_REPORT_BAD} THEN 'Invalid report_date format: ''' || report_date || '''' END"
    + f", CASE WHEN {_ORDER_BAD} THEN 'report_date ''' || report_date || ''' is before onset_date ''' "
    "|| onset_date || '''' END"
    + "), '')"
)

_LAG = f"({_date('report_date')} - {_date('onset_date')})"
_TERM = f"lower({_strip('adverse_event')})"
_PCT = "((20000 * v + t) // (2 * t)) / 100.0"

VALIDATE_RECORDS = f"SELECT upload_id, line_no, {VALIDATION_ERROR} AS validation_error FROM ae_landed"

VALID_RECORDS = f"SELECT upload_id, line_no, {_SIX} FROM ae_landed WHERE {VALIDATION_ERROR} IS NULL"

INVALID_RECORDS = (
    f"SELECT upload_id, line_no, {_SIX}, {VALIDATION_ERROR} AS validation_error "
    f"FROM ae_landed WHERE {VALIDATION_ERROR} IS NOT NULL"
)

MISSING_FIELD_CHECK = " UNION ALL ".join(
    f"SELECT upload_id, line_no, '{f}' AS field, 'Missing required field: {f}' AS message "
    f"FROM ae_landed WHERE {_blank(f)}"
    for f in _FIELDS
)

SUBJECT_ID_FORMAT_CHECK = (
    "SELECT upload_id, line_no, subject_id, 'Invalid subject_id format: ''' || subject_id || '''' AS message "
    f"FROM ae_landed WHERE {_SUBJECT_BAD}"
)

SEVERITY_VALUE_CHECK = (
    "SELECT upload_id, line_no, severity, 'Invalid severity value: ''' || severity || '''' AS message "
    f"FROM ae_landed WHERE {_SEVERITY_BAD}"
)

DATE_FORMAT_CHECK = " UNION ALL ".join(
    f"SELECT upload_id, line_no, '{f}' AS field, {f} AS value, "
    f"'Invalid {f} format: ''' || {f} || '''' AS message FROM ae_landed "
    f"WHERE {_present(f)} AND {_date(f)} IS NULL"
    for f in ("onset_date", "report_date")
)

DATE_ORDER_CHECK = (
    "SELECT upload_id, line_no, onset_date, report_date, "
    f"CAST({_date('onset_date')} - {_date('report_date')} AS INTEGER) AS days_before, "
    "'report_date ''' || report_date || ''' is before onset_date ''' || onset_date || '''' AS message "
    f"FROM ae_landed WHERE {_ORDER_BAD}"
)

RUN_COUNTS = (
    "SELECT count(*)::BIGINT AS total_records, "
    f"count_if({VALIDATION_ERROR} IS NULL)::BIGINT AS valid_records, "
    f"count_if({VALIDATION_ERROR} IS NOT NULL)::BIGINT AS invalid_records FROM ae_landed"
)

QUALITY_BY_STUDY = (
    "SELECT study_id, t AS total_records, v AS valid_records, t - v AS invalid_records, "
    f"{_PCT} AS valid_pct FROM (SELECT study_id, count(*)::BIGINT AS t, "
    f"count_if({VALIDATION_ERROR} IS NULL)::BIGINT AS v FROM ae_landed GROUP BY study_id)"
)

_RULE_FLAGS = (
    [(f"'required'", f"'{f}'", _blank(f)) for f in _FIELDS]
    + [
        ("'pattern'", "'subject_id'", _SUBJECT_BAD),
        ("'allowed_values'", "'severity'", _SEVERITY_BAD),
        ("'iso_date'", "'onset_date'", _ONSET_BAD),
        ("'iso_date'", "'report_date'", _REPORT_BAD),
        ("'date_order'", "'report_date'", _ORDER_BAD),
    ]
)


def _rule_counts(table: str, by: str) -> str:
    parts = [
        f"SELECT {by}{rule} AS rule, {col} AS column_name, count(*)::BIGINT AS record_count "
        f"FROM {table} WHERE {cond} GROUP BY ALL"
        for rule, col, cond in _RULE_FLAGS
    ]
    return " UNION ALL ".join(parts)


RULE_FAILURES_BY_UPLOAD = _rule_counts("ae_landed", "upload_id, ")

RULE_FAILURE_SUMMARY = _rule_counts("ae_quarantine", "")

REPEATED_LANDED_LINES = (
    f"SELECT upload_id, {_SIX}, count(*)::BIGINT AS copies, list_sort(list(line_no)) AS line_numbers "
    f"FROM ae_landed GROUP BY upload_id, {_SIX} HAVING count(*) >= 2"
)

RECENT_RECORDS = (
    f"SELECT {_SIX}, ingestion_timestamp FROM ae_processed ORDER BY ingestion_timestamp DESC, "
    + ", ".join(f"{f} ASC NULLS LAST" for f in _FIELDS)
    + " LIMIT 100"
)

SEVERITY_COUNTS = (
    "SELECT study_id, severity, count(*)::BIGINT AS event_count FROM ae_processed "
    "GROUP BY study_id, severity ORDER BY study_id, event_count DESC"
)

HIGH_SEVERITY_LAG = (
    f"SELECT {_SIX}, CAST({_LAG} AS BIGINT) AS days_to_report FROM ae_processed "
    "WHERE severity IN ('SEVERE', 'LIFE_THREATENING') ORDER BY onset_date DESC"
)

LATE_HIGH_SEVERITY_REPORTS = (
    f"SELECT {_SIX}, CAST({_LAG} AS BIGINT) AS days_to_report, ingestion_timestamp FROM ae_processed "
    f"WHERE severity IN ('SEVERE', 'LIFE_THREATENING') AND {_LAG} > 15"
)

STUDY_PROFILE = (
    "SELECT study_id, count(*)::BIGINT AS total_records, min(onset_date) AS earliest_onset, "
    "max(onset_date) AS latest_onset, min(ingestion_timestamp) AS first_ingested, "
    "max(ingestion_timestamp) AS last_ingested FROM ae_processed GROUP BY study_id ORDER BY study_id"
)

QUARANTINE_AUDIT = (
    f"SELECT {_SIX}, validation_error, ingestion_timestamp FROM ae_quarantine "
    "ORDER BY ingestion_timestamp DESC, "
    + ", ".join(f"{f} ASC NULLS LAST" for f in [*_FIELDS, "validation_error"])
    + " LIMIT 200"
)

ERROR_SUMMARY = (
    "SELECT validation_error, count(*)::BIGINT AS record_count FROM ae_quarantine "
    "GROUP BY validation_error ORDER BY record_count DESC"
)

ERROR_SUMMARY_BY_STUDY = (
    "SELECT study_id, validation_error, count(*)::BIGINT AS record_count FROM ae_quarantine "
    "GROUP BY study_id, validation_error"
)


def _ratio(bucket: str, name: str) -> str:
    return (
        f"WITH p AS (SELECT {bucket} AS b, count(*)::BIGINT AS n FROM ae_processed GROUP BY 1), "
        f"q AS (SELECT {bucket} AS b, count(*)::BIGINT AS n FROM ae_quarantine GROUP BY 1), "
        "j AS (SELECT coalesce(p.b, q.b) AS b, coalesce(p.n, 0) AS v, coalesce(q.n, 0) AS i "
        "FROM p FULL OUTER JOIN q ON p.b = q.b) "
        f"SELECT b AS {name}, v AS valid_records, i AS invalid_records, v + i AS total_records, "
        f"((20000 * v + (v + i)) // (2 * (v + i))) / 100.0 AS valid_pct FROM j ORDER BY b DESC"
    )


QUALITY_RATIO = _ratio("date_trunc('minute', timezone('UTC', ingestion_timestamp))", "run_window")

QUALITY_RATIO_DAILY = _ratio("CAST(timezone('UTC', ingestion_timestamp) AS DATE)", "run_day")

LIFE_THREATENING_EVENTS = (
    f"SELECT {_SIX}, patient_name, ingestion_timestamp FROM ae_processed "
    "WHERE severity = 'LIFE_THREATENING' ORDER BY onset_date ASC"
)

STUDY_RECORDS = (
    f"SELECT {_SIX}, patient_name, ingestion_timestamp FROM ae_processed WHERE study_id = 'KVB-0417'"
)

MONTHLY_ONSET_COUNTS = (
    "SELECT study_id, substr(onset_date, 1, 7) AS onset_month, severity, count(*)::BIGINT AS event_count "
    "FROM ae_processed GROUP BY ALL"
)

REPORTING_LAG_BY_SEVERITY = (
    "SELECT study_id, severity, count(*)::BIGINT AS reports, min(lag)::BIGINT AS min_days, "
    "max(lag)::BIGINT AS max_days, avg(lag)::DOUBLE AS avg_days "
    f"FROM (SELECT study_id, severity, {_LAG} AS lag FROM ae_processed) GROUP BY study_id, severity"
)

TOP_ADVERSE_EVENTS = (
    "SELECT study_id, term, event_count, term_rank FROM ("
    "SELECT study_id, term, event_count, "
    "CAST(rank() OVER (PARTITION BY study_id ORDER BY event_count DESC) AS INTEGER) AS term_rank "
    f"FROM (SELECT study_id, {_TERM} AS term, count(*)::BIGINT AS event_count FROM ae_processed GROUP BY ALL)"
    ") WHERE term_rank <= 10"
)

ADVERSE_EVENT_TERM_COUNTS = (
    f"SELECT {_TERM} AS term, count(*)::BIGINT AS event_count, count(DISTINCT study_id)::BIGINT AS studies, "
    "(count_if(severity IN ('SEVERE', 'LIFE_THREATENING')) / count(*))::DOUBLE AS severe_share "
    "FROM ae_processed GROUP BY 1"
)

SUBJECT_EVENT_COUNTS = (
    "SELECT study_id, subject_id, count(*)::BIGINT AS events, "
    "count_if(severity IN ('SEVERE', 'LIFE_THREATENING'))::BIGINT AS serious_events, "
    "min(onset_date) AS first_onset, max(onset_date) AS last_onset FROM ae_processed GROUP BY ALL"
)

FUTURE_DATED_REPORTS = (
    f"SELECT {_SIX}, ingestion_timestamp, "
    f"CAST({_date('report_date')} - CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS INTEGER) AS days_ahead "
    f"FROM ae_processed WHERE {_date('report_date')} > CAST(timezone('UTC', ingestion_timestamp) AS DATE)"
)

CROSS_STUDY_SUBJECTS = (
    "SELECT subject_id, count(DISTINCT study_id)::BIGINT AS study_count, "
    "list_sort(list(DISTINCT study_id)) AS studies, count(*)::BIGINT AS events "
    "FROM ae_processed GROUP BY subject_id HAVING count(DISTINCT study_id) >= 2"
)

STUDY_ID_VARIANTS = (
    f"SELECT upper({_strip('study_id')}) AS canonical, list_sort(list(DISTINCT study_id)) AS variants, "
    "count(*)::BIGINT AS records FROM ae_processed GROUP BY 1 HAVING count(DISTINCT study_id) >= 2"
)

DUPLICATE_REPORT_GROUPS = (
    f"SELECT {_SIX}, count(*)::BIGINT AS copies, count(DISTINCT ingestion_timestamp)::BIGINT AS loads "
    f"FROM ae_processed GROUP BY {_SIX} HAVING count(*) >= 2"
)

PII_AUDIT = (
    "SELECT zone, ingestion_timestamp, count(*)::BIGINT AS rows_with_name, "
    "count(DISTINCT study_id)::BIGINT AS studies FROM ("
    "SELECT 'processed' AS zone, ingestion_timestamp, study_id, patient_name FROM ae_processed "
    "UNION ALL SELECT 'quarantine', ingestion_timestamp, study_id, patient_name FROM ae_quarantine) "
    f"WHERE NOT {_blank('patient_name')} GROUP BY zone, ingestion_timestamp"
)

PROCESSED_REVALIDATION = (
    f"SELECT {_SIX}, ingestion_timestamp, {VALIDATION_ERROR} AS validation_error FROM ae_processed "
    f"WHERE {VALIDATION_ERROR} IS NOT NULL"
)

INVALID_VALUE_PROFILE = (
    "WITH bad AS ("
    f"SELECT 'subject_id' AS column_name, subject_id AS bad_value FROM ae_quarantine WHERE {_SUBJECT_BAD} "
    f"UNION ALL SELECT 'severity', severity FROM ae_quarantine WHERE {_SEVERITY_BAD} "
    f"UNION ALL SELECT 'onset_date', onset_date FROM ae_quarantine WHERE {_ONSET_BAD} "
    f"UNION ALL SELECT 'report_date', report_date FROM ae_quarantine WHERE {_REPORT_BAD}) "
    "SELECT column_name, bad_value, count(*)::BIGINT AS record_count, "
    "EXISTS (SELECT 1 FROM value_fixes f WHERE f.column_name = bad.column_name "
    "AND f.bad_value = bad.bad_value) AS has_fix FROM bad GROUP BY column_name, bad_value"
)

HEADER_CHECK = (
    "SELECT upload_id, "
    "list_filter(['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'], "
    "lambda x: NOT list_contains(string_split(header, ','), x)) AS missing_columns, "
    "list_filter(string_split(header, ','), "
    "lambda x: NOT list_contains(['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', "
    "'report_date'], x)) AS extra_columns FROM landed_files WHERE header IS NOT NULL"
)

REUPLOAD_DETECTION = (
    "SELECT upload_id, file_key, previous_upload_id, copies_before, same_size FROM ("
    "SELECT upload_id, file_key, "
    "lag(upload_id) OVER w AS previous_upload_id, "
    "(row_number() OVER w - 1)::BIGINT AS copies_before, "
    "n_bytes = lag(n_bytes) OVER w AS same_size "
    "FROM landed_files WINDOW w AS (PARTITION BY file_key ORDER BY landed_at, upload_id)) "
    "WHERE copies_before > 0"
)


_RUNS = (
    "ev AS (SELECT DISTINCT * FROM pipeline_events WHERE source = 'jobs' AND detail_type = 'Job State Change' "
    "AND job_name = 'ae-validate-load'), "
    "r AS (SELECT job_run_id, arg_min(object_key, (event_time, event_id)) AS k, min(event_time) AS s "
    "FROM ev WHERE state = 'RUNNING' GROUP BY 1), "
    "e AS (SELECT job_run_id, arg_max(state, (event_time, event_id)) AS st, max(event_time) AS en "
    "FROM ev WHERE state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED') GROUP BY 1), "
    "ids AS (SELECT DISTINCT job_run_id FROM ev), "
    "runs AS (SELECT ids.job_run_id, r.k AS object_key, r.s AS started_at, e.en AS ended_at, e.st AS final_state, "
    "epoch(e.en) - epoch(r.s) AS duration_seconds FROM ids "
    "LEFT JOIN r ON r.job_run_id IS NOT DISTINCT FROM ids.job_run_id "
    "LEFT JOIN e ON e.job_run_id IS NOT DISTINCT FROM ids.job_run_id)"
)

ETL_RUN_OUTCOMES = f"WITH {_RUNS} SELECT * FROM runs"

TRIGGER_DISPATCH = (
    "WITH ev AS (SELECT DISTINCT * FROM pipeline_events), "
    "cr AS (SELECT event_time, event_id, state FROM ev WHERE detail_type = 'Crawler State Change' "
    "AND job_name = 'ae-processed-crawler'), "
    "t AS (SELECT *, coalesce(source = 'storage' AND detail_type = 'Object Created' AND bucket = 'ae-landing-7f3c' "
    "AND starts_with(object_key, 'raw/adverse_events/'), false) AS is_new, "
    "coalesce(source = 'jobs' AND detail_type = 'Job State Change' AND job_name = 'ae-validate-load' "
    "AND state = 'SUCCEEDED', false) AS is_done FROM ev) "
    "SELECT t.event_id, t.event_time, CASE WHEN is_new THEN 'start_load' WHEN is_done THEN "
    "CASE WHEN (SELECT c.state FROM cr c WHERE c.event_time <= t.event_time "
    "ORDER BY c.event_time DESC, c.event_id DESC LIMIT 1) = 'Started' THEN 'skip_crawl' ELSE 'start_crawl' END "
    "ELSE 'ignore' END AS action, CASE WHEN is_new THEN object_key END AS object_key FROM t"
)

UNLOADED_UPLOADS = (
    f"WITH {_RUNS}, "
    "u AS (SELECT upload_id, file_key, landed_at, lead(landed_at) OVER (PARTITION BY file_key "
    "ORDER BY landed_at, upload_id) AS next_at FROM landed_files), "
    "s AS (SELECT u.upload_id, runs.job_run_id, runs.started_at, runs.final_state FROM u JOIN runs "
    "ON runs.object_key = u.file_key AND runs.started_at >= u.landed_at "
    "AND (u.next_at IS NULL OR runs.started_at < u.next_at)), "
    "g AS (SELECT upload_id, count(*)::BIGINT AS runs, count_if(final_state = 'SUCCEEDED') AS ok, "
    "arg_max(final_state, (started_at, job_run_id)) AS last_state FROM s GROUP BY upload_id) "
    "SELECT u.upload_id, u.file_key, u.landed_at, coalesce(g.runs, 0)::BIGINT AS runs, g.last_state "
    "FROM u LEFT JOIN g USING (upload_id) WHERE coalesce(g.ok, 0) = 0"
)

HOURLY_OBJECT_ARRIVALS = (
    "SELECT date_trunc('hour', timezone('UTC', event_time)) AS window_start, count(*)::BIGINT AS objects, "
    "sum(coalesce(object_size, 0))::BIGINT AS bytes FROM (SELECT DISTINCT * FROM pipeline_events "
    "WHERE source = 'storage' AND detail_type = 'Object Created' AND bucket = 'ae-landing-7f3c' "
    "AND starts_with(object_key, 'raw/adverse_events/')) GROUP BY 1"
)

SITE_REJECTION_REPORT = (
    "WITH counts AS (SELECT upload_id, count(*) AS n FROM ae_landed GROUP BY 1), "
    "loaded AS (SELECT f.upload_id, f.file_key FROM landed_files f JOIN counts c USING (upload_id) "
    "WHERE c.n > 0 AND list_has_all(string_split(coalesce(f.header, ''), ','), "
    "['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'])) "
    "SELECT nullif(regexp_extract(l.file_key, '^raw/adverse_events/([^/]+)/', 1), '') AS site, l.file_key, "
    f"a.upload_id, a.line_no, {VALIDATION_ERROR} AS validation_error "
    f"FROM ae_landed a JOIN loaded l USING (upload_id) WHERE {VALIDATION_ERROR} IS NOT NULL"
)

REPORT_EXPORT = "SELECT study_id, severity, count(*)::BIGINT AS event_count FROM ae_processed GROUP BY ALL"

APPROX_DISTINCT_SUBJECTS_EXACT = (
    "SELECT study_id, count(DISTINCT subject_id)::DOUBLE AS subjects_estimate FROM ae_processed GROUP BY 1"
)

SITE_QUALITY = (
    "WITH counts AS (SELECT upload_id, count(*) AS n FROM ae_landed GROUP BY 1), "
    "loaded AS (SELECT f.upload_id, nullif(regexp_extract(f.file_key, '^raw/adverse_events/([^/]+)/', 1), '') "
    "AS site FROM landed_files f JOIN counts c USING (upload_id) "
    "WHERE c.n > 0 AND list_has_all(string_split(coalesce(f.header, ''), ','), "
    "['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'])), "
    "per AS (SELECT upload_id, count(*) AS n, "
    f"count_if({VALIDATION_ERROR} IS NULL) AS v FROM ae_landed GROUP BY 1) "
    "SELECT site, count(*)::BIGINT AS uploads, sum(n)::BIGINT AS total_records, sum(v)::BIGINT AS valid_records, "
    "(sum(n) - sum(v))::BIGINT AS invalid_records, "
    "((20000 * sum(v) + sum(n)) // (2 * sum(n))) / 100.0 AS valid_pct "
    "FROM per JOIN loaded USING (upload_id) GROUP BY site"
)


def _backlog() -> str:
    parts = [
        f"SELECT {rule} AS rule, {col} AS column_name, ingestion_timestamp FROM ae_quarantine WHERE {cond}"
        for rule, col, cond in _RULE_FLAGS
    ]
    return (
        "SELECT rule, column_name, count(*)::BIGINT AS record_count, min(ingestion_timestamp) AS oldest_ingestion, "
        f"max(ingestion_timestamp) AS newest_ingestion FROM ({' UNION ALL '.join(parts)}) GROUP BY 1, 2"
    )


QUARANTINE_BACKLOG = _backlog()


_REQUIRED_LIST = "['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date']"


def _load_report(where: str = "") -> str:
    return (
        f"WITH c AS (SELECT upload_id, count(*) AS n, count_if({VALIDATION_ERROR} IS NULL) AS v "
        "FROM ae_landed GROUP BY 1), "
        "s AS (SELECT f.upload_id, coalesce(c.n, 0) AS n, c.v, "
        "CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' "
        f"WHEN NOT list_has_all(string_split(coalesce(f.header, ''), ','), {_REQUIRED_LIST}) THEN 'failed' "
        f"ELSE 'loaded' END AS status FROM landed_files f LEFT JOIN c USING (upload_id) {where}) "
        "SELECT upload_id, status, n::BIGINT AS total_records, "
        "(CASE status WHEN 'loaded' THEN v WHEN 'empty' THEN 0 END)::BIGINT AS valid_records, "
        "(CASE status WHEN 'loaded' THEN n - v WHEN 'empty' THEN 0 END)::BIGINT AS invalid_records FROM s"
    )


BATCH_INGEST = _load_report()

LOAD_ONE_UPLOAD = _load_report(
    "WHERE f.upload_id = (SELECT upload_id FROM landed_files ORDER BY landed_at, upload_id LIMIT 1)"
)

LANDED_CSV_SCAN = (
    "SELECT upload_id, line_no, "
    + ", ".join(
        f"CASE WHEN list_contains(string_split(coalesce(header, '{','.join(_FIELDS)}'), ','), '{c}') THEN nullif({c}, '') END AS {c}"
        for c in [*_FIELDS, "patient_name"]
    )
    + " FROM ae_landed JOIN landed_files USING (upload_id)"
)

COLUMN_ALLOW_LIST = (
    "WITH d AS (SELECT upload_id, list_filter(string_split(header, ','), "
    f"lambda x: NOT list_contains({_REQUIRED_LIST}, x)) AS dropped FROM landed_files WHERE header IS NOT NULL), "
    f"r AS (SELECT upload_id, count_if(NOT {_blank('patient_name')})::BIGINT AS rows_with_values "
    "FROM ae_landed GROUP BY 1) "
    "SELECT d.upload_id, d.dropped AS dropped_columns, r.rows_with_values FROM d JOIN r USING (upload_id) "
    "WHERE len(d.dropped) > 0"
)

# Chains walked one fix at a time until no fix applies or a value repeats.
_CLOSURE = (
    "f AS (SELECT DISTINCT ON (column_name, bad_value) column_name, bad_value, good_value FROM value_fixes), "
    "walk(column_name, bad_value, cur, steps, path) AS ("
    "SELECT column_name, bad_value, good_value, 1, [bad_value] FROM f "
    "UNION ALL SELECT w.column_name, w.bad_value, f.good_value, w.steps + 1, list_append(w.path, w.cur) "
    "FROM walk w JOIN f ON f.column_name = w.column_name AND f.bad_value = w.cur "
    "WHERE NOT list_contains(w.path, w.cur)), "
    "last AS (SELECT column_name, bad_value, arg_max(cur, steps) AS cur, max(steps) AS steps FROM walk GROUP BY 1, 2), "
    "closure AS (SELECT l.column_name, l.bad_value, CASE WHEN f2.bad_value IS NULL THEN l.cur END AS final_value, "
    "CAST(CASE WHEN f2.bad_value IS NULL THEN l.steps END AS INTEGER) AS steps FROM last l "
    "LEFT JOIN f f2 ON f2.column_name = l.column_name AND f2.bad_value = l.cur)"
)

FIX_CHAIN_CLOSURE = f"WITH RECURSIVE {_CLOSURE} SELECT column_name, bad_value, final_value, steps FROM closure"

_CORRECTED = (
    "corr AS (SELECT "
    + ", ".join(f"coalesce(c{i}.final_value, q.{c}) AS {c}" for i, c in enumerate(_FIELDS))
    + ", q.validation_error AS previous_error, q.ingestion_timestamp FROM ae_quarantine q "
    + " ".join(
        f"LEFT JOIN closure c{i} ON c{i}.column_name = '{c}' AND c{i}.bad_value = q.{c} AND c{i}.final_value IS NOT NULL"
        for i, c in enumerate(_FIELDS)
    )
    + ")"
)

REPROCESS_QUARANTINE = (
    f"WITH RECURSIVE {_CLOSURE}, {_CORRECTED} "
    f"SELECT {_SIX}, {VALIDATION_ERROR} AS validation_error, previous_error, ingestion_timestamp FROM corr"
)

FIX_COVERAGE = (
    f"WITH RECURSIVE {_CLOSURE}, {_CORRECTED}, r AS (SELECT previous_error, {VALIDATION_ERROR} AS e FROM corr) "
    "SELECT previous_error, count(*)::BIGINT AS record_count, count_if(e IS NULL)::BIGINT AS released, "
    "count_if(e IS NOT NULL)::BIGINT AS still_invalid FROM r GROUP BY previous_error"
)

# Jobs with a DuckDB statement, keyed by job name.
SUBJECT_EVENT_TIMELINE = (
    f"WITH r AS (SELECT {_SIX}, count(*)::BIGINT AS copies, {_date('onset_date')} AS d FROM ae_processed GROUP BY ALL) "
    f"SELECT {_SIX}, copies, CASE WHEN d IS NOT NULL THEN row_number() OVER w END::INTEGER AS event_no, "
    "(d - lag(d) OVER w)::INTEGER AS days_since_previous FROM r "
    "WINDOW w AS (PARTITION BY study_id, subject_id, d IS NULL ORDER BY onset_date, adverse_event, severity, report_date)"
)

SAFETY_SIGNALS = (
    f"WITH c AS (SELECT study_id, {_TERM} AS term, count(*) AS n FROM ae_processed GROUP BY ALL) "
    "SELECT c.study_id, c.term, c.n::BIGINT AS reports, (t.n - c.n)::BIGINT AS other_reports, "
    "CASE WHEN t.n > c.n THEN (c.n / s.n) / ((t.n - c.n) / ((SELECT count(*) FROM ae_processed) - s.n)) END AS reporting_ratio "
    "FROM c JOIN (SELECT term, sum(n) AS n FROM c GROUP BY 1) t ON t.term = c.term "
    "JOIN (SELECT study_id, sum(n) AS n FROM c GROUP BY 1) s ON s.study_id = c.study_id"
)

_SOUND = {
    f: f"NOT ({' OR '.join([_blank(f), *bad])})"
    for f, bad in {
        "subject_id": [_SUBJECT_BAD], "study_id": [], "adverse_event": [], "severity": [_SEVERITY_BAD],
        "onset_date": [_ONSET_BAD], "report_date": [_REPORT_BAD, _ORDER_BAD],
    }.items()
}
REJECTED_REPORT_FOLLOWUP = (
    "WITH q AS (SELECT row_number() OVER () AS i, *, "
    + ", ".join(f"{sound} AS ok_{f}" for f, sound in _SOUND.items())
    + " FROM ae_quarantine), a AS (SELECT q.i, min(p.ingestion_timestamp) AS answered_at FROM q JOIN ae_processed p "
    "ON q.subject_id = p.subject_id AND q.study_id = p.study_id AND ok_subject_id AND ok_study_id "
    "AND p.ingestion_timestamp > q.ingestion_timestamp "
    + "".join(f"AND (NOT ok_{f} OR q.{f} = p.{f}) " for f in _FIELDS[2:])
    + f"GROUP BY 1) SELECT {_SIX}, validation_error, ingestion_timestamp, answered_at FROM q LEFT JOIN a USING (i)"
)

LATE_SERIOUS_REPORTS_BY_SITE = (
    "WITH loaded AS (SELECT upload_id, nullif(regexp_extract(file_key, '^raw/adverse_events/([^/]+)/', 1), '') AS site "
    "FROM landed_files WHERE list_has_all(string_split(coalesce(header, ''), ','), "
    "['subject_id', 'study_id', 'adverse_event', 'severity', 'onset_date', 'report_date'])) "
    f"SELECT site, count(*)::BIGINT AS serious_events, count_if({_LAG} > 15)::BIGINT AS late_events, "
    f"count_if({_LAG} > 15) / count(*) AS late_share FROM ae_landed JOIN loaded USING (upload_id) "
    f"WHERE severity IN ('SEVERE', 'LIFE_THREATENING') AND {VALIDATION_ERROR} IS NULL GROUP BY site"
)

LOAD_RUN_SUMMARY = (
    f"WITH {_RUNS}, entries AS (SELECT DISTINCT * FROM load_log), "
    "run_ids AS (SELECT job_run_id FROM runs UNION SELECT job_run_id FROM entries), "
    "s AS (SELECT job_run_id, "
    + ", ".join(
        f"coalesce(sum(records) FILTER (step = '{step}'), 0)::BIGINT AS {name}"
        for step, name in [("read", "r"), ("write_processed", "p"), ("write_quarantine", "q")]
    )
    + " FROM run_ids LEFT JOIN entries USING (job_run_id) GROUP BY 1) "
    "SELECT job_run_id, object_key, final_state, r AS records_read, p AS written_processed, q AS written_quarantine, "
    "coalesce(final_state = 'SUCCEEDED', false) AND p = 0 AND q = 0 AS wrote_nothing "
    "FROM s LEFT JOIN runs USING (job_run_id) WHERE job_run_id IS NOT NULL"
)

CATALOG_REFRESH_LAG = (
    f"WITH {_RUNS}, c AS (SELECT DISTINCT event_time AS t, state FROM pipeline_events WHERE source = 'crawler' "
    "AND detail_type = 'Crawler State Change' AND job_name = 'ae-processed-crawler'), "
    "ends AS (SELECT s.t AS started, min(e.t) AS ended FROM c s JOIN c e ON e.t > s.t AND e.state IN ('Succeeded', 'Failed') "
    "WHERE s.state = 'Started' GROUP BY 1), "
    "good AS (SELECT ends.* FROM ends JOIN c ON c.t = ended AND c.state = 'Succeeded'), "
    "v AS (SELECT job_run_id, object_key, ended_at, (SELECT min(ended) FROM good WHERE started >= ended_at) AS visible_at "
    "FROM runs WHERE final_state = 'SUCCEEDED') "
    "SELECT *, (epoch_us(visible_at) - epoch_us(ended_at)) / 1e6 AS wait_seconds FROM v"
)

BY_JOB: dict[str, str] = {
    "validate_records": VALIDATE_RECORDS,
    "valid_records": VALID_RECORDS,
    "invalid_records": INVALID_RECORDS,
    "missing_field_check": MISSING_FIELD_CHECK,
    "subject_id_format_check": SUBJECT_ID_FORMAT_CHECK,
    "severity_value_check": SEVERITY_VALUE_CHECK,
    "date_format_check": DATE_FORMAT_CHECK,
    "date_order_check": DATE_ORDER_CHECK,
    "run_counts": RUN_COUNTS,
    "quality_by_study": QUALITY_BY_STUDY,
    "rule_failures_by_upload": RULE_FAILURES_BY_UPLOAD,
    "rule_failure_summary": RULE_FAILURE_SUMMARY,
    "repeated_landed_lines": REPEATED_LANDED_LINES,
    "recent_records": RECENT_RECORDS,
    "severity_counts": SEVERITY_COUNTS,
    "high_severity_lag": HIGH_SEVERITY_LAG,
    "late_high_severity_reports": LATE_HIGH_SEVERITY_REPORTS,
    "study_profile": STUDY_PROFILE,
    "quarantine_audit": QUARANTINE_AUDIT,
    "error_summary": ERROR_SUMMARY,
    "error_summary_by_study": ERROR_SUMMARY_BY_STUDY,
    "quality_ratio": QUALITY_RATIO,
    "quality_ratio_daily": QUALITY_RATIO_DAILY,
    "life_threatening_events": LIFE_THREATENING_EVENTS,
    "monthly_onset_counts": MONTHLY_ONSET_COUNTS,
    "reporting_lag_by_severity": REPORTING_LAG_BY_SEVERITY,
    "top_adverse_events": TOP_ADVERSE_EVENTS,
    "adverse_event_term_counts": ADVERSE_EVENT_TERM_COUNTS,
    "subject_event_counts": SUBJECT_EVENT_COUNTS,
    "future_dated_reports": FUTURE_DATED_REPORTS,
    "cross_study_subjects": CROSS_STUDY_SUBJECTS,
    "study_id_variants": STUDY_ID_VARIANTS,
    "duplicate_report_groups": DUPLICATE_REPORT_GROUPS,
    "pii_audit": PII_AUDIT,
    "processed_revalidation": PROCESSED_REVALIDATION,
    "invalid_value_profile": INVALID_VALUE_PROFILE,
    "header_check": HEADER_CHECK,
    "reupload_detection": REUPLOAD_DETECTION,
    "etl_run_outcomes": ETL_RUN_OUTCOMES,
    "trigger_dispatch": TRIGGER_DISPATCH,
    "unloaded_uploads": UNLOADED_UPLOADS,
    "hourly_object_arrivals": HOURLY_OBJECT_ARRIVALS,
    "streaming_severity_counts": SEVERITY_COUNTS,
    "streaming_error_summary": ERROR_SUMMARY,
    "streaming_quality_ratio": QUALITY_RATIO,
    "site_rejection_report": SITE_REJECTION_REPORT,
    "report_export": REPORT_EXPORT,
    "site_quality": SITE_QUALITY,
    "quarantine_backlog": QUARANTINE_BACKLOG,
    "batch_ingest": BATCH_INGEST,
    "ingest_on_arrival": BATCH_INGEST,
    "load_one_upload": LOAD_ONE_UPLOAD,
    "landed_csv_scan": LANDED_CSV_SCAN,
    "column_allow_list": COLUMN_ALLOW_LIST,
    "fix_chain_closure": FIX_CHAIN_CLOSURE,
    "reprocess_quarantine": REPROCESS_QUARANTINE,
    "fix_coverage": FIX_COVERAGE,
    "subject_event_timeline": SUBJECT_EVENT_TIMELINE,
    "safety_signals": SAFETY_SIGNALS,
    "rejected_report_followup": REJECTED_REPORT_FOLLOWUP,
    "late_serious_reports_by_site": LATE_SERIOUS_REPORTS_BY_SITE,
    "load_run_summary": LOAD_RUN_SUMMARY,
    "catalog_refresh_lag": CATALOG_REFRESH_LAG,
}
