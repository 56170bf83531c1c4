"""Reference SQL (DuckDB) for the engagement reports; see :mod:`inboxlens.plans.common_sql`."""

from inboxlens.plans.common_sql import load_ctes, reason_sql

_CHAIN = load_ctes("parity")

# Per send day engagement counts.
DAILY_ENGAGEMENT_SQL = _CHAIN + """
SELECT CAST(sent_at AS DATE) AS send_day, count(*)::BIGINT AS sends,
  count(*) FILTER (WHERE opens > 0)::BIGINT AS opened, count(*) FILTER (WHERE clicks > 0)::BIGINT AS clicked,
  sum(opens)::BIGINT AS opens, sum(clicks)::BIGINT AS clicks,
  count(*) FILTER (WHERE badmail IS NOT NULL)::BIGINT AS bounces,
  count(*) FILTER (WHERE unsubscribed = 'SI')::BIGINT AS unsubscribes
FROM stats WHERE sent_at IS NOT NULL GROUP BY 1
"""

# Rates per recipient domain.
ENGAGEMENT_BY_DOMAIN_SQL = _CHAIN + f"""
, bad AS (SELECT lower(domain) AS domain FROM mail_domains GROUP BY 1 HAVING bool_or(NOT deliverable)),
d AS (SELECT *, lower(string_split(email, '@')[-1]) AS domain FROM stats WHERE {reason_sql('email')} IS NULL)
SELECT domain, count(*)::BIGINT AS sends,
  count(*) FILTER (WHERE opens > 0) / count(*) AS open_rate,
  count(*) FILTER (WHERE clicks > 0) / count(*) AS click_rate,
  count(*) FILTER (WHERE badmail IS NOT NULL) / count(*) AS bounce_rate,
  domain IN (SELECT domain FROM bad) AS listed_undeliverable
FROM d GROUP BY domain
"""

# Campaign report per loaded file.
ENGAGEMENT_BY_FILE_SQL = _CHAIN + """
SELECT file_id, count(*)::BIGINT AS sends, count(DISTINCT email)::BIGINT AS recipients,
  count(*) FILTER (WHERE opens > 0)::BIGINT AS opened, count(*) FILTER (WHERE clicks > 0)::BIGINT AS clicked,
  sum(viral_opens)::BIGINT AS viral_opens, sum(viral_clicks)::BIGINT AS viral_clicks,
  CASE WHEN count(*) FILTER (WHERE opens > 0) > 0
       THEN count(*) FILTER (WHERE clicks > 0) / count(*) FILTER (WHERE opens > 0) END AS click_to_open,
  min(sent_at) AS first_send, max(sent_at) AS last_send
FROM stats GROUP BY file_id
"""

_DELAYS = """
, delays AS (
  SELECT file_id, date_diff('minute', sent_at, opened_at) AS delay FROM stats
  WHERE sent_at IS NOT NULL AND opened_at IS NOT NULL AND opened_at >= sent_at
)"""

# Send-to-open delay per loaded file.
OPEN_DELAY_BY_FILE_SQL = _CHAIN + _DELAYS + """
SELECT file_id, count(*)::BIGINT AS opened_rows, median(delay)::DOUBLE AS median_minutes,
  avg(delay) AS mean_minutes, max(delay)::BIGINT AS max_minutes
FROM delays GROUP BY file_id
"""

# Browser and platform strings of opened mails.
BROWSER_PLATFORM_SHARE_SQL = _CHAIN + """
, o AS (SELECT * FROM stats WHERE opens > 0)
SELECT browsers, platforms, count(*)::BIGINT AS rows, count(*) / (SELECT count(*) FROM o) AS share
FROM o GROUP BY browsers, platforms
"""

# Viral activity per send month.
VIRAL_ACTIVITY_BY_MONTH_SQL = _CHAIN + """
SELECT year(sent_at)::INTEGER AS year, month(sent_at)::INTEGER AS month,
  sum(viral_opens)::BIGINT AS viral_opens, sum(viral_clicks)::BIGINT AS viral_clicks,
  count(*) FILTER (WHERE viral_opens > 0 OR viral_clicks > 0)::BIGINT AS rows_with_viral,
  sum(opens)::BIGINT AS opens, sum(clicks)::BIGINT AS clicks
FROM stats WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

# Opt-out and bounce rates per send month.
UNSUBSCRIBE_RATE_BY_MONTH_SQL = _CHAIN + """
SELECT year(sent_at)::INTEGER AS year, month(sent_at)::INTEGER AS month, count(*)::BIGINT AS sends,
  count(*) FILTER (WHERE unsubscribed = 'SI')::BIGINT AS unsubscribes,
  count(*) FILTER (WHERE badmail = 'HARD')::BIGINT AS hard_bounces,
  count(*) FILTER (WHERE badmail = 'SOFT')::BIGINT AS soft_bounces,
  count(*) FILTER (WHERE unsubscribed = 'SI') / count(*) AS unsubscribe_rate
FROM stats WHERE sent_at IS NOT NULL GROUP BY 1, 2
"""

# Addresses opted out or hard-bounced.
SUPPRESSION_LIST_SQL = _CHAIN + """
SELECT email, bool_or(coalesce(unsubscribed = 'SI', false)) AS unsubscribed,
  bool_or(coalesce(badmail = 'HARD', false)) AS hard_bounce, max(sent_at) AS last_seen
FROM stats WHERE coalesce(unsubscribed = 'SI', false) OR coalesce(badmail = 'HARD', false) GROUP BY email
"""
