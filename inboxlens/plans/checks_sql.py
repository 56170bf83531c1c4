"""Reference SQL (DuckDB) for the row-level check jobs; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import CELLS, clean_sql, date_sql, load_ctes, reason_sql

_CHAIN = load_ctes("parity")
_BOUND_COLS = ", ".join(f"b_{c} AS {c}" for c in CELLS)

# Every row of every discovered file, bound by header name.
SCAN_REPORTS_SQL = _CHAIN + f"""
SELECT file_id, row_no, {_BOUND_COLS} FROM bound_all
"""

# Bound rows with missing-value markers as NULL.
NORMALIZE_NULLS_SQL = _CHAIN + "\nSELECT file_id, row_no, " + ", ".join(
    f"{clean_sql('b_' + c)} AS {c}" for c in CELLS) + " FROM bound_all\n"

# Lenient dates of every bound row.
PARSE_DATES_LENIENT_SQL = _CHAIN + f"""
SELECT file_id, row_no, {date_sql('b_fecha_envio')} AS sent_at, {date_sql('b_fecha_open')} AS opened_at,
  {date_sql('b_fecha_click')} AS clicked_at FROM bound_all
"""

# Earliest and latest activity of every bound row.
ROW_TIME_SPAN_SQL = _CHAIN + f"""
SELECT file_id, row_no,
  least({date_sql('b_fecha_envio')}, {date_sql('b_fecha_open')}, {date_sql('b_fecha_click')}) AS earliest,
  greatest({date_sql('b_fecha_envio')}, {date_sql('b_fecha_open')}, {date_sql('b_fecha_click')}) AS latest
FROM bound_all
"""

# Malformed addresses in files with an exact email header.
EMAIL_ERRORS_SQL = _CHAIN + f"""
SELECT file_id, row_no, b_email AS email, {reason_sql('b_email')} AS reason
FROM bound_all WHERE p1 > 0 AND {reason_sql('b_email')} IS NOT NULL
"""

# Non-empty date cells that are not report dates.
DATE_ERRORS_SQL = _CHAIN + "\n" + "\nUNION ALL\n".join(
    f"SELECT file_id, row_no, '{h}' AS column_name, b_{c} AS raw FROM bound_all "
    f"WHERE {clean_sql('b_' + c)} IS NOT NULL AND {date_sql(clean_sql('b_' + c))} IS NULL"
    for h, c in (("Fecha envio", "fecha_envio"), ("Fecha open", "fecha_open"), ("Fecha click", "fecha_click"))
) + "\n"


def _validation(mode: str) -> str:
    return load_ctes(mode) + f"""
SELECT file_id, file_name, NULL::BIGINT AS row_no, unnest(rules) AS rule, len(rules) = 0 AS accepted
FROM verdict WHERE len(rules) > 0
UNION ALL
SELECT b.file_id, v.file_name, b.row_no, 'email' AS rule, len(v.rules) = 0 AS accepted
FROM bound b JOIN verdict v USING (file_id)
WHERE b.p1 > 0 AND {reason_sql('b.b_email')} IS NOT NULL
"""


# The validation error table (parity).
VALIDATE_REPORTS_SQL = _validation("parity")

# The validation error table (corrected: order enforced, castability types).
VALIDATE_REPORTS_CORRECTED_SQL = _validation("corrected")

# Errors per fetch day and rule.
ERRORS_BY_RULE_DAILY_SQL = "WITH errs AS (" + VALIDATE_REPORTS_SQL + """)
SELECT f.fetched_on, e.rule, count(*)::BIGINT AS errors, count(DISTINCT e.file_id)::BIGINT AS files
FROM errs e JOIN report_files f USING (file_id) GROUP BY f.fetched_on, e.rule
"""

# Groups of identical bound rows within a file.
DUPLICATE_REPORT_ROWS_SQL = _CHAIN + f"""
SELECT file_id, min(row_no) AS first_row, b_email AS email, count(*)::BIGINT AS copies
FROM bound_all GROUP BY file_id, {", ".join('b_' + c for c in CELLS)} HAVING count(*) > 1
"""

# Reason per distinct address string.
EMAIL_SYNTAX_CHECK_SQL = f"""
SELECT email, {reason_sql('email')} AS reason FROM (SELECT DISTINCT email FROM report_rows)
"""

# Deliverability per well-formed distinct address.
EMAIL_DOMAIN_CHECK_SQL = f"""
WITH bad AS (SELECT lower(domain) AS domain FROM mail_domains GROUP BY 1 HAVING bool_or(NOT deliverable)),
e AS (SELECT DISTINCT email FROM report_rows)
SELECT email, lower(string_split(email, '@')[-1]) AS domain,
  lower(string_split(email, '@')[-1]) NOT IN (SELECT domain FROM bad) AS deliverable
FROM e WHERE {reason_sql('email')} IS NULL
"""

_CANON = "lower(regexp_replace(regexp_replace(email, '^\\s+', ''), '\\s+$', ''))"

# Addresses written several ways, across reports and the stored table.
CASE_VARIANT_ADDRESSES_SQL = f"""
WITH r AS (SELECT email, count(*) AS n FROM report_rows GROUP BY email),
s AS (SELECT DISTINCT email FROM visitor_state),
u AS (SELECT coalesce(r.email, s.email) AS email, r.n, s.email IS NOT NULL AS in_s
      FROM r FULL OUTER JOIN s ON r.email = s.email)
SELECT {_CANON} AS canonical, count(*)::BIGINT AS variants,
  count(*) FILTER (WHERE n IS NOT NULL)::BIGINT AS in_reports,
  count(*) FILTER (WHERE in_s)::BIGINT AS in_state,
  coalesce(sum(n), 0)::BIGINT AS rows
FROM u GROUP BY 1 HAVING count(*) > 1
"""

# Addresses with at least 1% of all rows.
HOT_ADDRESSES_SQL = """
SELECT email, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM report_rows) AS share,
  count(DISTINCT file_id)::BIGINT AS files
FROM report_rows GROUP BY email HAVING count(*) >= 0.01 * (SELECT count(*) FROM report_rows)
"""
