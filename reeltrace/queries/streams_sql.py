"""DuckDB queries that compute the final results of the monitoring streams."""

from reeltrace.queries.common_sql import CLASSIFIED_RUNS, JSON_MESSAGES

STREAM_MATCHER_RESULTS = (
    f"WITH {CLASSIFIED_RUNS} SELECT * EXCLUDE (ever_answered) FROM per_url"
)

STREAM_QUEUE_VOLUME = """
WITH messages AS (SELECT message_id, queue_name, sent_at, body, count(*) AS n FROM task_messages GROUP BY ALL)
SELECT queue_name, date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
       sum(n)::BIGINT AS n_deliveries, count(*) AS n_messages, sum(n - 1)::BIGINT AS n_redelivered,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM messages GROUP BY 1, 2"""

STREAM_HANDOFF_LATENCY = f"""
WITH {JSON_MESSAGES}
SELECT d.message_id AS download_message_id, m.message_id AS match_message_id, url_id, d.queue_name,
       (epoch_us(m.sent_at) - epoch_us(d.sent_at)) // 1000 AS latency_ms
FROM messages d JOIN messages m USING (url_id)
WHERE d.queue_name IN ('download', 'download_retry') AND m.queue_name = 'match'
  AND epoch_us(m.sent_at) - epoch_us(d.sent_at) BETWEEN 0 AND 3600000000"""

WORKER_REUSE_LOOKUP = """
SELECT w.id, w.status, o.id AS owner_id, o.file_md5, NULL AS donor_id, NULL AS match_meta
FROM (FROM url_ledger WHERE status = 'downloading') w
LEFT JOIN (FROM url_ledger WHERE brother_id = id AND strlen(file_name) > 10 AND domain != '') o
  ON w.file_name = o.file_name AND w.domain = o.domain AND w.url_date <= o.url_date + 60
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY o.id) = 1
UNION ALL
SELECT id, status, NULL, file_md5, donor_id, label
FROM url_ledger LEFT JOIN (
    SELECT file_md5, min(id) AS donor_id, arg_min(match_meta, id) AS label
    FROM url_ledger WHERE status = 'query_success' AND match_meta IS NOT NULL GROUP BY 1
) USING (file_md5)
WHERE status IN ('download_success', 'query')"""
