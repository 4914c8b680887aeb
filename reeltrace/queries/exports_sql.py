"""DuckDB queries for the expected contents of the exported files."""

from reeltrace.queries.common_sql import RESULT_NAME

_RESULT_COLUMNS = """row_number() OVER (PARTITION BY url_date, csv_file ORDER BY csv_file_number, id) record_no,
       ad_idc, url, coalesce(file_name, '') AS filename, coalesce(domain, '') AS publisher_name,
       coalesce(match_meta, 'Fail') AS meta_id"""

URL_MATCH_REPORT = (
    f"SELECT url_date, {RESULT_NAME} AS result_name, {_RESULT_COLUMNS} FROM url_ledger"
)

CREATIVE_MATCH_REPORT = """
SELECT strftime(video_date, 'AdsIngestion/%Y_%m/%Y%m%d/ads_%Y%m%d-1.csv.gz') AS result_path,
       row_number() OVER (PARTITION BY video_date ORDER BY number, id) AS record_no,
       video_date, filename, coalesce(match_meta, 'Fail') AS meta_id
FROM creative_ledger WHERE video_date IS NOT NULL"""

_STORED_NAME = f"""IF(regexp_matches(csv_file, '[/\\x00]') OR strlen({RESULT_NAME}) > 255,
       md5({RESULT_NAME}) || '-' || right(regexp_replace({RESULT_NAME}, '[^A-Za-z0-9._-]', '_', 'g'), 100),
       {RESULT_NAME})"""

DAILY_RETURN = f"""
SELECT strftime(url_date, 'DailyReturn/%Y_%m/%Y%m%d/') || {_STORED_NAME} AS result_path, {_RESULT_COLUMNS},
       daily IS NOT NULL AS resumed
FROM url_ledger LEFT JOIN (SELECT daily, status AS stage FROM return_days) ON daily = url_date
WHERE (daily >= '2024-03-05' AND stage IN ('export_ok', 'upload_err'))
   OR (daily IS NULL AND url_date BETWEEN '2024-03-06' AND '2024-03-12')"""

GROUPED_CSV_EXPORT = """
SELECT coalesce(domain, '') AS group_key,
       row_number() OVER (PARTITION BY coalesce(domain, '') ORDER BY url_date, id) AS record_no,
       ad_idc, url_date, url, status
FROM url_ledger"""

LEDGER_SCAN = """
SELECT * REPLACE (make_timestamp(epoch_us(updated_at)) AS updated_at) FROM (
    SELECT 'url' AS ledger, id, url_date AS ledger_day, csv_file_number AS item_no, file_name AS item_name,
           status, match_meta, updated_at
    FROM url_ledger
    UNION ALL
    SELECT 'creative', id, video_date, number, filename, status, match_meta, updated_at FROM creative_ledger
) WHERE ledger_day IN ('2024-02-20', '2024-03-10', '2024-03-12', '2024-04-28')"""
