"""DuckDB queries for download outcomes and reuse by file name."""

from reeltrace.queries.common_sql import LACKS_FILE

ASSET_FETCH = f"""
SELECT id, coalesce(exit_code = 0 AND octet_length(content) > 0, false) AS fetched, exit_code,
       coalesce(octet_length(content), 0) AS file_size, if(fetched, md5(content), NULL) AS file_md5,
       if(fetched AND elapsed_ms > 0, (octet_length(content) // 1024) * 1000 // elapsed_ms, 0) download_speed
FROM url_ledger LEFT JOIN fetch_responses USING (url) WHERE {LACKS_FILE}"""

_URLS_WITHOUT_QUERY = ", ".join(
    rf"nullif(regexp_extract(url, '(.*/.+?{extension})\?', 1), '')"
    for extension in (
        r"\.mp4",
        r"\.f4v",
        r"\.flv",
        r"\.m4a",
        r"\.ogg",
        r"\.mp3",
        r"\.wav",
        r"\.swf",
        "",
    )
)

FALLBACK_URL = f"""
WITH stuck AS (
    SELECT id, coalesce({_URLS_WITHOUT_QUERY}) AS fallback_url
    FROM url_ledger WHERE status = 'download_failed' AND download_count >= 5
)
SELECT id, fallback_url, coalesce(exit_code = 0 AND octet_length(content) > 0, false) AS recovers
FROM stuck LEFT JOIN fetch_responses ON url = fallback_url"""

NAME_REUSE = f"""
WITH waiting AS (
    SELECT *, coalesce(strlen(file_name) > 10 AND domain != '', false) AS reusable
    FROM url_ledger WHERE {LACKS_FILE}
), owners AS (SELECT * FROM url_ledger WHERE brother_id = id)
SELECT w.id, reusable, o.id AS owner_id, o.file_md5, o.video_path, (w.url_date - o.url_date)::INT AS age_days
FROM waiting w LEFT JOIN owners o
  ON if(reusable, w.file_name, NULL) = o.file_name AND w.domain = o.domain AND w.url_date <= o.url_date + 60
QUALIFY row_number() OVER (PARTITION BY w.id ORDER BY o.id) = 1"""

_VALID_FILENAME_TEMPLATE = "{0} NOT IN ('', '.', '..') AND strlen({0}) <= 255 AND NOT (contains({0}, '/') OR contains({0}, chr(0)))"

RESUME_PARTIAL_DOWNLOADS = f"""
WITH failed AS (
    SELECT *, if({_VALID_FILENAME_TEMPLATE.format("csv_file")} AND {_VALID_FILENAME_TEMPLATE.format("file_name")},
                 concat_ws('/', 'video', strftime(url_date, '%Y%m%d'), csv_file,
                           floor(coalesce(csv_file_number, 0) / 10000)::BIGINT, id, file_name), NULL) AS file_path
    FROM url_ledger WHERE status = 'download_failed'
), resumed AS (
    SELECT id, download_count, exit_code, coalesce(m.content, ''::BLOB) AS held,
           held || coalesce(r.content[octet_length(held) + 1:], ''::BLOB) AS whole
    FROM failed LEFT JOIN media_files m USING (file_path) LEFT JOIN fetch_responses r USING (url)
)
SELECT id, octet_length(held) AS resumed_from, octet_length(whole) - resumed_from AS n_received,
       octet_length(whole) AS file_size,
       if(exit_code = 0 AND file_size > 0, 'download_success', 'download_failed') AS status,
       if(status = 'download_success', md5(whole), NULL) AS file_md5, coalesce(download_count, 0) + 1 AS download_count
FROM resumed"""
