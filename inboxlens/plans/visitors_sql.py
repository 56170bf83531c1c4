"""Reference SQL (DuckDB) for the visitor jobs; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import VISITS_CTE, date_sql, load_ctes

_PARITY = load_ctes("parity") + VISITS_CTE
_AGG = """min(earliest) AS first_visit, max(latest) AS last_visit, count(*)::BIGINT AS total_visits,
  count(*) FILTER (WHERE year(sent_at) = 2025)::BIGINT AS year_visits,
  count(*) FILTER (WHERE month(sent_at) = 12)::BIGINT AS month_visits"""

# Per-address totals over accepted files, exact address, month of any year.
BUILD_VISITORS_SQL = _PARITY + f"""
SELECT b_email AS email, {_AGG}
FROM spans GROUP BY b_email
"""

# Corrected totals: corrected acceptance, lower-cased address, December 2025 only.
BUILD_VISITORS_CORRECTED_SQL = load_ctes("corrected") + VISITS_CTE + """
SELECT lower(b_email) AS email, min(earliest) AS first_visit, max(latest) AS last_visit,
  count(*)::BIGINT AS total_visits,
  count(*) FILTER (WHERE year(sent_at) = 2025)::BIGINT AS year_visits,
  count(*) FILTER (WHERE year(sent_at) = 2025 AND month(sent_at) = 12)::BIGINT AS month_visits
FROM spans GROUP BY lower(b_email)
"""

_SENT = date_sql("b_fecha_envio")

# Rows per exact address in accepted files.
COUNT_TOTAL_VISITS_SQL = load_ctes("parity") + """
SELECT b_email AS email, count(*)::BIGINT AS visits FROM accepted_rows WHERE b_email IS NOT NULL GROUP BY 1
"""

# Rows per exact address sent in 2025.
COUNT_YEAR_VISITS_SQL = load_ctes("parity") + f"""
SELECT b_email AS email, count(*)::BIGINT AS visits FROM accepted_rows
WHERE b_email IS NOT NULL AND year({_SENT}) = 2025 GROUP BY 1
"""

# Rows per exact address sent in December of any year.
COUNT_MONTH_VISITS_SQL = load_ctes("parity") + f"""
SELECT b_email AS email, count(*)::BIGINT AS visits FROM accepted_rows
WHERE b_email IS NOT NULL AND month({_SENT}) = 12 GROUP BY 1
"""

# Each address's last row in arrival order.
DEDUPE_KEEP_LAST_SQL = load_ctes("parity") + """
, ordered AS (
  SELECT a.*, f.fetched_on,
    row_number() OVER (PARTITION BY b_email ORDER BY f.fetched_on DESC, a.file_id DESC, a.row_no DESC) AS rn
  FROM accepted_rows a JOIN report_files f USING (file_id) WHERE b_email IS NOT NULL
)
SELECT b_email AS email, file_id, row_no, b_fecha_envio AS fecha_envio, b_fecha_open AS fecha_open,
  b_fecha_click AS fecha_click, b_opens AS opens, b_clicks AS clicks, b_baja AS baja, b_badmail AS badmail
FROM ordered WHERE rn = 1
"""

# Per (accepted file, address) visitor measures.
VISITORS_PER_FILE_SQL = _PARITY + f"""
SELECT file_id, b_email AS email, {_AGG}
FROM spans GROUP BY file_id, b_email
"""

# Visit rows with their address's overall first and last visit.
FIRST_LAST_VISIT_PER_ROW_SQL = _PARITY + """
SELECT file_id, row_no, b_email AS email, earliest, latest,
  min(earliest) OVER (PARTITION BY b_email) AS first_visit, max(latest) OVER (PARTITION BY b_email) AS last_visit
FROM spans
"""

# The 100 addresses with the most visits.
TOP_VISITORS_SQL = "WITH v AS (" + BUILD_VISITORS_SQL + """)
SELECT (row_number() OVER (ORDER BY total_visits DESC, email ASC))::INTEGER AS rank, email, total_visits, last_visit
FROM v ORDER BY total_visits DESC, email ASC LIMIT 100
"""

# Visitors and visits per lower-cased domain.
VISITORS_BY_DOMAIN_SQL = "WITH v AS (" + BUILD_VISITORS_SQL + """)
SELECT lower(string_split(email, '@')[-1]) AS domain, count(*)::BIGINT AS visitors,
  sum(total_visits)::BIGINT AS total_visits, count(*) FILTER (WHERE year_visits > 0)::BIGINT AS active_2025
FROM v GROUP BY 1
"""

# Distinct visitors, openers and sends per send month.
MONTHLY_ACTIVE_VISITORS_SQL = _PARITY + """
SELECT year(sent_at)::INTEGER AS year, month(sent_at)::INTEGER AS month,
  count(DISTINCT b_email)::BIGINT AS visitors,
  count(DISTINCT CASE WHEN TRY_CAST(b_opens AS BIGINT) > 0 THEN b_email END)::BIGINT AS openers,
  count(*)::BIGINT AS sends
FROM spans WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

_NEW = """(SELECT d.* FROM report_files d
  WHERE starts_with(d.file_name, 'report') AND ends_with(d.file_name, '.txt')
  AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = d.file_name
                  AND l.size_bytes = d.size_bytes AND l.modified_at = d.modified_at))"""

# Stored counters of every address in the new batch.
LOOKUP_VISITOR_STATE_SQL = load_ctes("parity", candidates=_NEW) + VISITS_CTE + """
, batch AS (SELECT DISTINCT b_email AS email FROM spans)
SELECT b.email, s.id AS stored_id, s.total_visits AS stored_total, s.year_visits AS stored_year,
  s.month_visits AS stored_month
FROM batch b LEFT JOIN visitor_state s ON s.email = b.email
"""

_CANON = "lower(regexp_replace(regexp_replace(email, '^\\s+', ''), '\\s+$', ''))"

# Stored rows breaking the table's invariants.
VISITOR_STATE_ANOMALIES_SQL = f"""
WITH s AS (SELECT *, {_CANON} AS canon, count(*) OVER (PARTITION BY {_CANON}) AS n FROM visitor_state)
SELECT id, email, 'last_before_first' AS issue FROM s WHERE last_visit < first_visit
UNION ALL SELECT id, email, 'no_times' FROM s WHERE first_visit IS NULL OR last_visit IS NULL
UNION ALL SELECT id, email, 'year_over_total' FROM s WHERE year_visits > total_visits
UNION ALL SELECT id, email, 'month_over_total' FROM s WHERE month_visits > total_visits
UNION ALL SELECT id, email, 'negative_count' FROM s WHERE total_visits < 0 OR year_visits < 0 OR month_visits < 0
UNION ALL SELECT id, email, 'not_canonical' FROM s WHERE email <> canon
UNION ALL SELECT id, email, 'case_duplicate' FROM s WHERE n > 1
"""
