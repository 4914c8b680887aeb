"""DuckDB queries for task selection and validation."""

from reeltrace.queries.common_sql import (
    IN_SCOPE,
    JSON_MESSAGES,
    LACKS_FILE,
    RESULT_NAME,
)

_TASK_COLUMNS = "url, domain, csv_file, csv_file_number, file_name AS filename, strftime(url_date, '%Y%m%d') task_date"

DISPATCH_NEW_DOWNLOADS = f"""
SELECT id, (row_number() OVER (ORDER BY url_date, id) - 1) // 1000 + 1 AS batch_no, {_TASK_COLUMNS},
       0 AS download_count, 'downloading' AS status
FROM url_ledger WHERE url_ledger.status = 'new' AND {IN_SCOPE}"""

DISPATCH_DOWNLOAD_RETRIES = f"""
WITH considered AS (
    SELECT * EXCLUDE (status, download_count), status AS was, coalesce(download_count, 0) AS download_count
    FROM url_ledger
    WHERE {IN_SCOPE} AND file_size <= 52428800 AND url_date >= (SELECT max(url_date) - 10 FROM url_ledger)
)
SELECT id, (row_number() OVER (ORDER BY download_count, url_date, id))::INT AS task_no, {_TASK_COLUMNS},
       download_count, 'downloading' AS status
FROM considered
WHERE was = 'download_failed'
  AND (SELECT count(*) FROM considered WHERE was = 'downloading' AND download_count > 0) <= 10000
QUALIFY task_no <= 1000"""

DISPATCH_MATCH_RETRIES = """
SELECT id, (row_number() OVER (ORDER BY id) - 1) // 100 + 1 AS batch_no, file_md5, csv_file, csv_file_number,
       video_path, feature_dir, strftime(url_date, '%Y%m%d') AS task_date, 'query' AS status
FROM url_ledger
WHERE url_ledger.status = 'query_failed'
  AND epoch_us(TIMESTAMP '2024-04-30 12:00:00') - epoch_us(created_at) < 5184000000000"""

TASK_QUARANTINE = f"""
WITH {JSON_MESSAGES},
typed AS (
    SELECT *,
           [key FOR key IN ['csv_file', 'csv_file_number', 'date', 'domain', 'filename', 'id', 'url']
                IF NOT list_contains(json_keys(task), key)] AS lacking,
           if(json_type(task, '$.date') = 'VARCHAR' AND regexp_full_match(task ->> 'date', '[0-9]{{8}}'),
              try_strptime(task ->> 'date', '%Y%m%d')::DATE, NULL) AS day,
           if(json_type(task, '$.download_count') IN ('BIGINT', 'UBIGINT'),
              try_cast(task ->> 'download_count' AS INT), NULL) AS attempts
    FROM messages WHERE queue_name IN ('download', 'download_retry')
), checked AS (
    SELECT *, CASE WHEN task IS NULL THEN 'not_object' WHEN len(lacking) > 0 THEN 'missing_key'
                   WHEN url_id IS NULL OR day IS NULL THEN 'bad_value' ELSE 'valid' END AS verdict
    FROM typed
)
SELECT message_id, queue_name, verdict,
       if(verdict = 'missing_key', array_to_string(lacking, ','), NULL) AS missing_keys,
       if(verdict = 'valid', url_id, NULL) AS url_id, if(verdict = 'valid', day, NULL) AS task_date,
       if(verdict = 'valid', coalesce(attempts, 0), NULL) AS download_count
FROM checked"""

RETRY_BACKLOG = f"""
WITH marked AS (
    SELECT url_date, download_count, if({IN_SCOPE}, status, NULL) AS status,
           url_date >= max(url_date) OVER () - 10 AS recent, coalesce(file_size <= 52428800, false) AS small
    FROM url_ledger
)
SELECT max(url_date) AS newest_day, max(url_date) - 10 AS horizon_day,
       count(*) FILTER (status = 'downloading' AND download_count > 0 AND recent AND small) AS n_in_flight,
       count(*) FILTER (status = 'download_failed' AND recent AND small) AS n_retryable,
       count(*) FILTER (status = 'download_failed' AND recent AND NOT small) AS n_too_large,
       count(*) FILTER (status = 'download_failed' AND NOT recent) AS n_expired,
       n_in_flight <= 10000 AS may_retry
FROM marked"""

SCOPE_FILTER = f"""
WITH reasons AS (
    SELECT coalesce(domain, '') AS publisher, CASE
        WHEN NOT is_valid_url THEN 'invalid' WHEN ({IN_SCOPE}) IS NOT TRUE THEN 'publisher'
        WHEN url_date NOT BETWEEN '2024-02-01' AND '2024-04-28' THEN 'range' ELSE 'none' END AS reason
    FROM url_ledger
)
SELECT publisher AS domain, count(*) AS n_urls, count(*) FILTER (reason = 'invalid') AS n_invalid,
       count(*) FILTER (reason = 'publisher') AS n_not_allowed,
       count(*) FILTER (reason = 'range') AS n_out_of_range, count(*) FILTER (reason = 'none') AS n_in_scope
FROM reasons GROUP BY 1"""

STORAGE_LAYOUT = f"""
WITH waiting AS (
    SELECT id, url_date, csv_file_number, strftime(url_date, '/%Y_%m/%Y%m%d/') AS folder,
           if(csv_file IN ('', '.', '..') OR contains(csv_file, '/'), NULL, csv_file) AS csv_file
    FROM url_ledger WHERE {LACKS_FILE}
)
SELECT id,
       'video/' || strftime(url_date, '%Y%m%d') || '/' || csv_file || '/'
           || floor(csv_file_number / 10000)::BIGINT || '/' || id AS asset_dir,
       'DailyInput' || folder || csv_file AS feed_path, 'DailyReturn' || folder || {RESULT_NAME} AS result_path
FROM waiting"""
