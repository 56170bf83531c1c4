"""Reference SQL (DuckDB) for the statistics jobs; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import clean_sql, date_sql, load_ctes, violation_items

_CHAIN = load_ctes("parity")

# Numeric cells of accepted rows, typed with blanks as zero.
FILL_NUMERIC_BLANKS_SQL = _CHAIN + f"""
SELECT file_id, row_no, coalesce(TRY_CAST({clean_sql('b_jyv')} AS DOUBLE), 0.0) AS jyv,
  coalesce(TRY_CAST({clean_sql('b_opens')} AS BIGINT), 0) AS opens,
  coalesce(TRY_CAST({clean_sql('b_opens_virales')} AS BIGINT), 0) AS opens_virales,
  coalesce(TRY_CAST({clean_sql('b_clicks')} AS BIGINT), 0) AS clicks,
  coalesce(TRY_CAST({clean_sql('b_clicks_virales')} AS BIGINT), 0) AS clicks_virales
FROM accepted_rows
"""

# Dates of accepted rows (none fails on accepted files).
PARSE_DATES_STRICT_SQL = _CHAIN + f"""
SELECT file_id, row_no, {date_sql(clean_sql('b_fecha_envio'))} AS sent_at,
  {date_sql(clean_sql('b_fecha_open'))} AS opened_at, {date_sql(clean_sql('b_fecha_click'))} AS clicked_at
FROM accepted_rows
"""

_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT file_id, row_no, '{col}' AS \"column\", '{rule}' AS rule, ({length})::BIGINT AS length "
    f"FROM accepted_rows WHERE {cond}"
    for col, rule, cond, length in violation_items()
)

# One row per (row, column) limit broken by a cleaned accepted row.
CHECK_CONSTRAINTS_SQL = _CHAIN + f"""
, v AS ({_VIOLATIONS})
SELECT file_id, row_no, "column", rule FROM v
"""

# Violations per column and rule.
CONSTRAINT_VIOLATION_SUMMARY_SQL = _CHAIN + f"""
, v AS ({_VIOLATIONS})
SELECT "column", rule, count(*)::BIGINT AS violations, count(DISTINCT file_id)::BIGINT AS files,
  max(length)::BIGINT AS max_length
FROM v GROUP BY "column", rule
"""

# The loaded statistics rows.
LOAD_STATISTICS_SQL = _CHAIN + """
SELECT file_id, row_no, email, jyv, badmail, unsubscribed, sent_at, opened_at, opens, viral_opens,
  clicked_at, clicks, viral_clicks, links, ips, browsers, platforms
FROM stats
"""
