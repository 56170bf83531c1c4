"""Reference SQL (DuckDB) for the file-level jobs; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import CONTRACT_LIST, date_sql, load_ctes

_CHAIN = load_ctes("parity")

# Deliveries following the report naming rule.
DISCOVER_FILES_SQL = """
SELECT file_id, file_name, fetched_on, modified_at, size_bytes FROM report_files
WHERE starts_with(file_name, 'report') AND ends_with(file_name, '.txt')
"""

_DISCOVERED = "(SELECT * FROM report_files WHERE starts_with(file_name, 'report') AND ends_with(file_name, '.txt'))"

# Headers without exactly 15 fields.
CHECK_COLUMN_COUNT_SQL = f"""
SELECT file_id, file_name, len(header)::BIGINT AS header_fields FROM {_DISCOVERED}
WHERE header IS NOT NULL AND len(header) <> 15
"""

# Contract names absent from the header, in contract order.
CHECK_REQUIRED_COLUMNS_SQL = f"""
SELECT file_id, file_name, missing FROM (
  SELECT file_id, file_name, list_filter({CONTRACT_LIST}, lambda n: NOT list_contains(header, n)) AS missing
  FROM {_DISCOVERED} WHERE header IS NOT NULL
) WHERE len(missing) > 0
"""

# Contract names present in another order than the contract's.
CHECK_COLUMN_ORDER_SQL = f"""
SELECT file_id, file_name, found AS found_order FROM (
  SELECT file_id, file_name, list_filter(header, lambda h: list_contains({CONTRACT_LIST}, h)) AS found
  FROM {_DISCOVERED} WHERE header IS NOT NULL
) WHERE found <> list_transform(
  list_sort(list_transform(found, lambda h: {{'p': list_position({CONTRACT_LIST}, h), 'n': h}})), lambda s: s.n)
"""

# Distinct header lists.
HEADER_VARIANTS_SQL = f"""
SELECT header, count(*)::BIGINT AS files, min(fetched_on) AS first_fetched,
  header = {CONTRACT_LIST} AS matches_contract
FROM {_DISCOVERED} WHERE header IS NOT NULL GROUP BY header
"""

# Names delivered more than once.
REDELIVERED_FILES_SQL = """
SELECT file_name, count(*)::BIGINT AS deliveries,
  count(DISTINCT (size_bytes, modified_at))::BIGINT AS identities,
  min(fetched_on) AS first_fetched, max(fetched_on) AS last_fetched
FROM report_files GROUP BY file_name HAVING count(*) > 1
"""

# Discovered deliveries whose identity is not in the ledger.
PENDING_FILES_SQL = f"""
WITH p AS (
  SELECT d.* FROM {_DISCOVERED} d
  WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = d.file_name
                    AND l.size_bytes = d.size_bytes AND l.modified_at = d.modified_at)
)
SELECT file_id, file_name, fetched_on, size_bytes,
  file_id = min(file_id) OVER (PARTITION BY file_name, size_bytes, modified_at) AS first_delivery
FROM p
"""

# Earlier runs in the ledger.
LEDGER_RUN_SUMMARY_SQL = """
SELECT run_id, min(as_of) AS as_of, count(*)::BIGINT AS files, sum(size_bytes)::BIGINT AS bytes,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
  count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM report_files f WHERE f.file_name = l.file_name
                   AND f.size_bytes = l.size_bytes AND f.modified_at = l.modified_at))::BIGINT AS missing_sources
FROM load_ledger l GROUP BY run_id
"""

# Whether each discovered delivery loads.
ACCEPT_FILES_SQL = _CHAIN + """
SELECT file_id, file_name, duplicate_of, accepted FROM decisions
"""

# Deliveries, verdicts and accepted rows per fetch day.
FILE_ACCEPTANCE_DAILY_SQL = _CHAIN + """
, sizes AS (SELECT file_id, count(*) AS n FROM report_rows GROUP BY file_id)
SELECT fetched_on, count(*)::BIGINT AS found,
  count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
  count(*) FILTER (WHERE duplicate_of IS NOT NULL)::BIGINT AS duplicates,
  count(*) FILTER (WHERE duplicate_of IS NULL AND NOT accepted)::BIGINT AS rejected,
  coalesce(sum(CASE WHEN accepted THEN s.n END), 0)::BIGINT AS accepted_rows
FROM decisions d LEFT JOIN sizes s USING (file_id) GROUP BY fetched_on
"""

# Inferred types per file and header position.
INFER_COLUMN_TYPES_SQL = _CHAIN.replace("candidate_marked AS (", "candidate_marked_unused AS (", 1).replace(
    "firsts AS (SELECT * EXCLUDE (duplicate_of) FROM candidate_marked WHERE duplicate_of IS NULL)",
    "candidate_marked AS (SELECT *, NULL::BIGINT AS duplicate_of FROM discovered),\n"
    "firsts AS (SELECT * EXCLUDE (duplicate_of) FROM candidate_marked)") + """
, positions AS (
  SELECT t.*, unnest(range(1, len(t.header) + 1)) AS position
  FROM typed t WHERE t.header IS NOT NULL
),
extra_cells AS (
  SELECT file_id, unnest(range(16, 16 + len(extra))) AS position, unnest(extra) AS v
  FROM report_rows r WHERE len(extra) > 0 AND file_id IN (SELECT file_id FROM discovered)
),
extra_profile AS (
  SELECT file_id, position,
    count(*) FILTER (WHERE NOT (v IS NULL OR v IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan',
      'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'))) AS nn,
    count(*) FILTER (WHERE regexp_full_match(v, '[+-]?[0-9]+')) AS ints,
    count(*) FILTER (WHERE regexp_full_match(v, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity)')) AS nums,
    count(*) FILTER (WHERE v IN ('True', 'False', 'true', 'false', 'TRUE', 'FALSE')) AS bools
  FROM extra_cells GROUP BY ALL
),
rowcount AS (SELECT file_id, count(*) AS n FROM report_rows GROUP BY file_id)
SELECT p.file_id, p.position::INTEGER AS position, p.header[p.position] AS column_name,
  CASE WHEN p.position <= 15 THEN [p.t1, p.t2, p.t3, p.t4, p.t5, p.t6, p.t7, p.t8, p.t9, p.t10, p.t11, p.t12,
                                   p.t13, p.t14, p.t15][p.position]
  ELSE (CASE WHEN coalesce(rc.n, 0) = 0 THEN 'object' WHEN coalesce(e.nn, 0) = 0 THEN 'float64'
        WHEN e.ints = rc.n THEN 'int64' WHEN e.nums = e.nn THEN 'float64'
        WHEN e.bools = rc.n THEN 'bool' ELSE 'object' END) END AS inferred_type
FROM positions p LEFT JOIN extra_profile e ON e.file_id = p.file_id AND e.position = p.position
LEFT JOIN rowcount rc ON rc.file_id = p.file_id
"""

# Files whose inferred types differ from the layout's (all discovered deliveries).
CHECK_COLUMN_TYPES_SQL = _CHAIN.replace("candidate_marked AS (", "candidate_marked_unused AS (", 1).replace(
    "firsts AS (SELECT * EXCLUDE (duplicate_of) FROM candidate_marked WHERE duplicate_of IS NULL)",
    "candidate_marked AS (SELECT *, NULL::BIGINT AS duplicate_of FROM discovered),\n"
    "firsts AS (SELECT * EXCLUDE (duplicate_of) FROM candidate_marked)") + """
SELECT file_id, file_name, bad_columns FROM typed2 WHERE header IS NOT NULL AND len(bad_columns) > 0
"""

# Deliveries fetched more than 14 days after the day of their latest send.
LATE_FILES_SQL = _CHAIN + """
, latest AS (
  SELECT file_id, max(""" + date_sql("b_fecha_envio") + """) AS latest_send FROM bound_all GROUP BY file_id
)
SELECT d.file_id, d.file_name, d.fetched_on, l.latest_send,
  (d.fetched_on - CAST(l.latest_send AS DATE))::BIGINT AS lag_days
FROM latest l JOIN discovered d USING (file_id)
WHERE l.latest_send IS NOT NULL AND d.fetched_on - CAST(l.latest_send AS DATE) > 14
"""

# The archive summary: what was fetched, line and header-field counts.
ARCHIVE_RAW_FILES_SQL = f"""
SELECT d.file_id, d.file_name, d.size_bytes,
  (SELECT count(*) FROM report_rows r WHERE r.file_id = d.file_id)::BIGINT AS data_rows,
  coalesce(len(d.header), 0)::BIGINT AS header_fields
FROM {_DISCOVERED} d
"""
