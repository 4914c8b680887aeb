"""DuckDB queries for creative verification and the daily failure threshold."""

_LISTED_CTE = r"""
names AS (
    SELECT folder_day AS video_date, line_no, trim(line_text, E' \t\r\n') AS filename,
           strftime(folder_day, '/%Y_%m/%Y%m%d/') AS folder
    FROM list_lines WHERE root_dir = 'ReferenceCreative' AND filename != ''
), listed AS (
    SELECT names.*, source.content AS original, kept.content AS duplicate, filename[:32] AS promised
    FROM names
    LEFT JOIN media_files source ON source.file_path = 'ReferenceCreative' || folder || filename
    LEFT JOIN media_files kept ON kept.file_path = 'reference' || folder || 'meta/' || filename
)"""

_LATEST_CTE = """
latest AS (
    SELECT * FROM creative_ledger WHERE video_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_date, number ORDER BY id DESC) = 1
)"""

CREATIVE_VERIFY = f"""
WITH {_LISTED_CTE}
SELECT video_date, row_number() OVER (PARTITION BY video_date ORDER BY line_no) AS number, filename,
       CASE WHEN original IS NULL THEN 'no_exists'
            WHEN promised IN (md5(original), md5(duplicate)) THEN 'present' ELSE 'md5_err' END AS verdict,
       CASE WHEN original IS NULL THEN 0
            WHEN md5(duplicate) = promised THEN octet_length(duplicate) ELSE octet_length(original) END file_size
FROM listed"""

STALE_BLOB_DIFF = f"""
WITH {_LISTED_CTE}
SELECT DISTINCT video_date, filename, if(duplicate IS NULL, 'absent', 'wrong_digest') AS reason,
       octet_length(original) AS source_bytes
FROM listed WHERE original IS NOT NULL AND md5(duplicate) IS DISTINCT FROM promised"""

FAILURE_GATE = f"""
WITH {_LATEST_CTE}
SELECT video_date, count(*) AS n_files, count(*) FILTER (status = 'no_exists') AS n_missing,
       count(*) FILTER (status = 'md5_err') AS n_corrupt, count(*) FILTER (status = 'dna_err') AS n_unreadable,
       100 * (n_missing + n_corrupt + n_unreadable) / n_files AS failure_percent,
       n_files > 200 AND 100 * (n_missing + n_corrupt + n_unreadable) > 2 * n_files AS held
FROM latest GROUP BY 1"""

PROBLEM_FILE_DIGEST = f"""
WITH {_LATEST_CTE},
problems AS (SELECT *, list_position(['md5_err', 'no_exists', 'dna_err'], status) AS kind FROM latest)
SELECT video_date, count(*) AS n_problems, string_agg(filename, chr(10) ORDER BY kind, number) AS problem_files
FROM problems WHERE kind > 0 GROUP BY 1"""
