"""Independent SQL (DuckDB dialect) stating what the publisher audits return."""

_RECEIPTS = """
r AS (SELECT topic, "partition", "offset", min(polled_at) AS polled_at FROM publish_receipts
      WHERE topic IS NOT NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL GROUP BY ALL)"""

PUBLISH_RECONCILIATION_SQL = f"""WITH {_RECEIPTS}
SELECT topic, "partition", "offset", 'lost' AS problem, NULL AS key, polled_at
FROM r ANTI JOIN log_records USING (topic, "partition", "offset")
UNION ALL
SELECT topic, "partition", "offset", 'unacknowledged', key, NULL
FROM log_records ANTI JOIN r USING (topic, "partition", "offset")"""

LOG_LAG_BY_PARTITION_SQL = f"""WITH {_RECEIPTS},
t AS (SELECT l.topic, l."partition", date_trunc('hour', l."timestamp") AS hour,
             (epoch_us(l."timestamp") - epoch_us(r.polled_at)) / 1e6 AS lag
      FROM log_records l LEFT JOIN r USING (topic, "partition", "offset"))
SELECT topic, "partition", hour, count(*) AS records, count(lag) AS timed_records,
       quantile_disc(lag, 0.5) AS median_lag_s, quantile_disc(lag, 0.95) AS p95_lag_s,
       max(lag) AS max_lag_s
FROM t GROUP BY 1, 2, 3"""
