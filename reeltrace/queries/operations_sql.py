"""DuckDB SQL for the day ledger queries."""

DUE_DAYS = """
WITH calendar AS (SELECT DATE '2024-04-30' - ago::INT AS day, ago FROM range(60) AS days(ago)),
due(ledger, due_day, reason) AS (
    SELECT 'input', daily, 'resume' FROM input_days WHERE daily >= '2024-04-23' AND status != 'import_ok'
    UNION ALL SELECT 'input', day, 'missing' FROM calendar
        WHERE ago BETWEEN 1 AND 7 AND day NOT IN (SELECT daily FROM input_days)
    UNION ALL SELECT 'return', daily, 'resume' FROM return_days
        WHERE daily >= '2024-03-05' AND status IN ('export_ok', 'upload_err')
    UNION ALL SELECT 'return', day, 'missing' FROM calendar
        WHERE ago BETWEEN 49 AND 55 AND day NOT IN (SELECT daily FROM return_days)
    UNION ALL SELECT 'creative', day, 'missing' FROM calendar
        WHERE ago <= 3 AND day NOT IN (SELECT video_date FROM creative_days)
)
SELECT *, (row_number() OVER (
    PARTITION BY ledger ORDER BY reason DESC, if(ledger = 'creative', due_day, NULL) DESC, due_day
))::INT AS run_order
FROM due"""

LEDGER_FILE_LISTS = r"""
WITH days AS (
    SELECT 'input' AS ledger, 'DailyInput' AS root, daily, files, im_files AS done, local_dir FROM input_days
    UNION ALL SELECT 'return', 'DailyReturn', daily, files, ul_files, local_dir FROM return_days
)
SELECT DISTINCT ledger, daily, file_name,
       local_dir || if(local_dir = '' OR ends_with(local_dir, '/'), '', '/') || root
           || strftime(daily, '/%Y_%m/%Y%m%d/') || file_name AS file_path,
       NOT list_contains(string_split(coalesce(done, ''), ','), file_name) AS pending
FROM (SELECT *, unnest(string_split(files, ',')) AS file_name FROM days)
WHERE regexp_matches(file_name, '[^ \t\r\n]')"""

STAGE_DURATIONS = """
WITH stages(daily, stage, status, started, ended) AS (
    SELECT daily, 'download', status, dl_start, dl_end FROM input_days
    UNION ALL SELECT daily, 'import', status, im_start, im_end FROM input_days
    UNION ALL SELECT daily, 'export', status, ex_start, ex_end FROM return_days
    UNION ALL SELECT daily, 'upload', status, ul_start, ul_end FROM return_days
)
SELECT daily, stage, status, ended - started AS elapsed_seconds,
       coalesce(started > 0 AND ended > 0, false) AS finished
FROM stages"""
