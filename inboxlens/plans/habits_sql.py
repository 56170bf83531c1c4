"""Reference SQL (DuckDB) for retention and clicks by link; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import VISITS_CTE, clean_sql, load_ctes

# Share of each month's new addresses that open mails in later months.
VISITOR_RETENTION_SQL = load_ctes("parity") + VISITS_CTE + """
, cohorts AS (SELECT b_email, date_trunc('month', min(sent_at))::DATE AS cohort FROM spans GROUP BY 1 HAVING min(sent_at) IS NOT NULL),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (SELECT DISTINCT b_email, date_trunc('month', opened_at)::DATE AS month FROM spans WHERE opened_at IS NOT NULL)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_later, cohort_size, count(*) AS active,
  count(*) / cohort_size AS retention
FROM cohorts JOIN sizes USING (cohort) JOIN active USING (b_email) WHERE month >= cohort GROUP BY 1, 2, 3
"""

# Rows and addresses per file and link name.
CLICKS_BY_LINK_SQL = load_ctes("parity") + f"""
, named AS (
  SELECT file_id, {clean_sql('b_email')} AS email,
    list_distinct([trim(n) FOR n IN string_split({clean_sql('b_links')}, ',') IF trim(n) != '']) AS names
  FROM accepted_rows),
totals AS (SELECT file_id, count(*) AS whole FROM named WHERE len(names) > 0 GROUP BY 1),
entries AS (SELECT file_id, email, unnest(names) AS link FROM named)
SELECT file_id, link, count(*) AS rows, count(DISTINCT email) AS clickers, count(*) / whole AS share
FROM entries JOIN totals USING (file_id) GROUP BY file_id, link, whole
"""
