"""Reference SQL: what erasure requests match before anything is erased."""

from inboxlens.plans.checks_sql import EMAIL_ERRORS_SQL
from inboxlens.plans.statistics_sql import LOAD_STATISTICS_SQL

_PERSON = "lower(trim(email, e' \\t\\r\\n'))"

ERASE_VISITORS_SQL = f"""
WITH named AS (SELECT request_id, CASE WHEN email LIKE '%@%' THEN {_PERSON} END AS person FROM erasure_requests),
reports AS (SELECT {_PERSON} AS person, count(*) AS n FROM report_rows GROUP BY 1),
loaded AS (SELECT {_PERSON} AS person, count(*) AS n FROM ({LOAD_STATISTICS_SQL}) GROUP BY 1),
bad AS (SELECT {_PERSON} AS person, count(*) AS n FROM ({EMAIL_ERRORS_SQL}) GROUP BY 1),
visitors AS (SELECT {_PERSON} AS person, count(*) AS n FROM visitor_state GROUP BY 1)
SELECT request_id, coalesce(r.n, 0) AS report_rows, coalesce(l.n, 0) AS statistics_rows,
       coalesce(b.n, 0) AS error_rows, coalesce(v.n, 0) AS visitor_rows
FROM named LEFT JOIN reports r USING (person) LEFT JOIN loaded l USING (person)
LEFT JOIN bad b USING (person) LEFT JOIN visitors v USING (person)
"""
