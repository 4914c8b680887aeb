"""DuckDB SQL for manifest validation."""

_ENTRIES_CTE = r"""
split AS (
    SELECT folder_day, line_no, regexp_extract_all(line_text, '[^ \t\r\n]+') AS fields
    FROM list_lines WHERE root_dir = 'DailyInput'
), listed AS (
    SELECT folder_day, line_no, if(len(fields) = 2, fields[1], NULL) AS csv_file,
           if(len(fields) = 2, fields[2], NULL) AS listed_md5
    FROM split WHERE len(fields) > 0
), entries AS (
    SELECT listed.*, md5(content) AS actual_md5, CASE
        WHEN listed.csv_file IS NULL THEN 'bad_line' WHEN content IS NULL THEN 'missing_file'
        WHEN md5(content) = listed_md5 THEN 'ok' ELSE 'md5_mismatch' END AS verdict
    FROM listed LEFT JOIN feed_files USING (folder_day, csv_file)
)"""

MANIFEST_VERIFY = f"WITH {_ENTRIES_CTE} SELECT * FROM entries"

FEED_DAY_VERDICTS = f"""
WITH {_ENTRIES_CTE},
days AS (SELECT folder_day FROM split UNION SELECT folder_day FROM feed_files),
unlisted AS (SELECT folder_day FROM feed_files ANTI JOIN entries USING (folder_day, csv_file))
SELECT folder_day,
       CASE WHEN count(line_no) = 0 THEN 'no_manifest'
            ELSE coalesce(arg_min(e.verdict, line_no) FILTER (e.verdict != 'ok'), 'ok') END AS verdict,
       min(line_no) FILTER (e.verdict != 'ok') AS first_bad_line,
       count(line_no) AS n_entries,
       count(*) FILTER (e.verdict != 'ok') AS n_bad,
       (SELECT count(*) FROM unlisted WHERE unlisted.folder_day = days.folder_day) AS n_unlisted
FROM days LEFT JOIN entries e USING (folder_day) GROUP BY folder_day"""
