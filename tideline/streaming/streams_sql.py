"""Independent SQL (DuckDB dialect) for streaming jobs whose final result is a batch result.

Whatever the micro-batches, these streams end with the rows stated here.
"""

from tideline.plans.ingest_sql import (
    DELIVERIES_CTE,
    KEYED_RECORDS_SQL,
    PAGE_ELEMENTS_CTE,
    TIMELINE_SCAN_SQL,
    VALID_POST_SQL,
)
from tideline.plans.log_sql import LOG_DECODE_SQL

TIMELINE_STREAM_SQL = TIMELINE_SCAN_SQL
INGEST_PAGES_STREAM_SQL = KEYED_RECORDS_SQL
LOG_PUBLISH_ATOMIC_SQL = KEYED_RECORDS_SQL
LOG_DECODE_STREAM_SQL = LOG_DECODE_SQL

LIST_VOLUME_STREAM_SQL = f"""WITH {PAGE_ELEMENTS_CTE},
nv AS (SELECT fetch_id, count(*) AS n_valid FROM el WHERE {VALID_POST_SQL} GROUP BY fetch_id),
pv AS (SELECT g.fetch_id, g.list_id, g.polled_at, coalesce(nv.n_valid, 0) AS n_valid
       FROM pages1 g LEFT JOIN nv ON nv.fetch_id = g.fetch_id
       WHERE g.error IS NULL AND g.list_id IS NOT NULL AND g.polled_at IS NOT NULL
         AND g.data IS NOT NULL),
w AS (SELECT list_id, to_timestamp(floor(epoch_us(polled_at) / 600000000) * 600) AS window_start,
             n_valid FROM pv)
SELECT list_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS polls,
       sum(n_valid)::BIGINT AS deliveries
FROM w GROUP BY 1, 2"""

POLL_FAILURE_ALERTS_STREAM_SQL = """
WITH pages1 AS (SELECT DISTINCT ON (fetch_id) * FROM timeline_pages),
w AS (SELECT list_id, date_trunc('hour', polled_at) AS window_start FROM pages1
      WHERE list_id IS NOT NULL AND polled_at IS NOT NULL AND error IS NOT NULL)
SELECT list_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS failures
FROM w GROUP BY 1, 2 HAVING count(*) >= 2"""

NEW_AUTHOR_STREAM_SQL = f"""WITH {DELIVERIES_CTE}
SELECT author_id, landed_at, polled_at, list_id, screen_name FROM (
  SELECT user_id AS author_id, landed_at, polled_at, list_id, user_screen_name AS screen_name,
         row_number() OVER (PARTITION BY user_id ORDER BY landed_at, fetch_id, pos) AS rn
  FROM vd WHERE has_user AND user_id <> '')
WHERE rn = 1"""

RECEIPT_MATCH_STREAM_SQL = """
WITH due AS (SELECT topic, "partition", "offset", min(polled_at) AS polled_at FROM publish_receipts
             WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL
               AND polled_at IS NOT NULL GROUP BY ALL)
SELECT d.topic, d."partition", d."offset", d.polled_at, min(l.timestamp) AS logged_at
FROM due d LEFT JOIN log_records l
  ON l.topic = d.topic AND l."partition" = d."partition" AND l."offset" = d."offset"
WHERE d.polled_at + INTERVAL 5 MINUTE < (SELECT max(timestamp) FROM log_records)
GROUP BY ALL
HAVING min(l.timestamp) IS NULL OR min(l.timestamp) > d.polled_at + INTERVAL 5 MINUTE"""

QUIET_LIST_ALERTS_STREAM_SQL = """
WITH span AS (SELECT min(landed_at) AS opened, max(landed_at) AS newest FROM timeline_pages),
lists AS (SELECT list_id, greatest(added_at, opened) AS start, newest,
                 to_seconds(2 * poll_interval_s) AS allowed FROM followed_lists, span WHERE active),
signs AS (SELECT list_id, start AS quiet_since FROM lists
          UNION
          SELECT l.list_id, p.landed_at FROM lists l JOIN timeline_pages p
            ON p.list_id = l.list_id AND p.landed_at >= l.start)
SELECT s.list_id, s.quiet_since, s.quiet_since + l.allowed AS alert_at
FROM signs s JOIN lists l ON l.list_id = s.list_id
WHERE l.newest > s.quiet_since + l.allowed AND NOT EXISTS (
  SELECT 1 FROM timeline_pages p WHERE p.list_id = s.list_id
    AND p.landed_at > s.quiet_since AND p.landed_at <= s.quiet_since + l.allowed)"""
