"""Reference SQL (DuckDB) for mailing lists, address repairs, and mails after an opt-out or after many others."""

from inboxlens.plans.common_sql import reason_sql
from inboxlens.plans.statistics_sql import LOAD_STATISTICS_SQL

_PERSON = r"lower(trim(email, e' \t\r\n'))"
_MAILS = """mails AS (
  SELECT min(mail_id) AS mail_id, lower(email) AS email, sent_at, opened_at, opens, clicked_at, clicks, badmail, unsubscribed, reported_on
  FROM mail_history GROUP BY ALL)"""

# Every known recipient and why they may not be mailed.
NEXT_MAILING_LIST_SQL = f"""
WITH known AS (
  SELECT email, NULL AS unsubscribed, NULL AS badmail FROM visitor_state
  UNION ALL SELECT email, unsubscribed, badmail FROM mail_history
  UNION ALL SELECT email, unsubscribed, badmail FROM ({LOAD_STATISTICS_SQL})),
people AS (
  SELECT {_PERSON} AS person, coalesce(bool_or(unsubscribed = 'SI'), false) AS opted_out, coalesce(bool_or(badmail = 'HARD'), false) AS bounced
  FROM known WHERE email IS NOT NULL GROUP BY 1)
SELECT person AS email, CASE
  WHEN person IN (SELECT {_PERSON} FROM erasure_requests WHERE email LIKE '%@%') THEN 'erased'
  WHEN {reason_sql('person')} IS NOT NULL THEN 'malformed'
  WHEN split_part(person, '@', -1) IN (SELECT lower(domain) FROM mail_domains WHERE NOT deliverable) THEN 'undeliverable'
  WHEN opted_out THEN 'opted_out' WHEN bounced THEN 'hard_bounce' END AS blocked
FROM people
"""

# Mails sent after the day on which an opt-out was on record.
MAILS_AFTER_OPT_OUT_SQL = f"""
WITH {_MAILS}, outs AS (SELECT lower(email) AS email, min(reported_on) AS day FROM mail_history WHERE unsubscribed = 'SI' GROUP BY 1)
SELECT mail_id, email, sent_at, day AS opted_out_on, date_diff('day', day, sent_at::DATE)::INT AS days_after
FROM mails JOIN outs USING (email) WHERE sent_at::DATE > day
"""

# Response by the number of mails in the 30 days before.
MAIL_PRESSURE_SQL = f"""
WITH {_MAILS}, counted AS (
  SELECT *, count(*) OVER (PARTITION BY email ORDER BY sent_at RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS recent
  FROM mails WHERE sent_at IS NOT NULL)
SELECT least(recent, 10)::INT AS recent_mails, count(*) AS mails, count(*) FILTER (opens > 0) / count(*) AS open_rate,
  count(*) FILTER (clicks > 0) / count(*) AS click_rate, count(*) FILTER (unsubscribed = 'SI') / count(*) AS opt_out_rate
FROM counted GROUP BY 1
"""
