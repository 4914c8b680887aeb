"""SQL fragments shared by the DuckDB queries."""

IN_SCOPE = """is_valid_url
    AND domain IN ('pub0.example', 'pub1.example', 'pub2.example', 'pub3.example', 'pub4.example')"""

LACKS_FILE = "status IN ('new', 'downloading', 'download_failed')"

RESULT_NAME = r"regexp_replace(csv_file, '^([^.]*)', '\1_result')"

FINGERPRINTS = r"""
framed AS MATERIALIZED (
    SELECT md5(content) AS file_md5, regexp_extract_all(try(decode(content)), '[^ \t\r\n]+') AS frames
    FROM (SELECT DISTINCT content FROM media_files WHERE content IS NOT NULL)
), runs AS (
    SELECT file_md5, frame || ' ' || lead(frame, 1) OVER w || ' ' || lead(frame, 2) OVER w
           || ' ' || lead(frame, 3) OVER w || ' ' || lead(frame, 4) OVER w AS run
    FROM (SELECT file_md5, unnest(frames) AS frame, generate_subscripts(frames, 1) AS place FROM framed)
    WINDOW w AS (PARTITION BY file_md5 ORDER BY place)
), features AS MATERIALIZED (
    SELECT DISTINCT file_md5, md5(run) AS feature FROM runs WHERE run IS NOT NULL
), samples AS (
    SELECT file_md5, count(*)::INT AS sample_size FROM features GROUP BY 1
)"""

INDEX_OVERLAPS = f"""{FINGERPRINTS},
postings AS (
    SELECT *, (count(*) OVER (PARTITION BY label))::INT AS entry_size
    FROM (SELECT DISTINCT label, unnest(hashes) AS feature FROM fingerprint_index) WHERE feature IS NOT NULL
), shares AS (
    SELECT file_md5, sample_size, label, entry_size, count(*)::INT AS n_shared
    FROM features JOIN samples USING (file_md5) JOIN postings USING (feature) GROUP BY ALL
), best AS (
    SELECT file_md5, label, n_shared, entry_size FROM shares
    WHERE 100 * n_shared >= 22 * greatest(sample_size, entry_size)
    QUALIFY row_number() OVER (PARTITION BY file_md5 ORDER BY n_shared DESC, label) = 1
)"""

CLASSIFIED_RUNS = r"""
outcomes AS (
    SELECT DISTINCT *, CASE
        WHEN step = 'create_dna' AND exit_code = 0 THEN 'extracted'
        WHEN step = 'create_dna' THEN 'invalid_file'
        WHEN exit_code = 201 THEN 'unavailable'
        WHEN exit_code IS NULL OR exit_code NOT IN (0, 202) THEN 'error'
        WHEN output_text IS NULL OR NOT contains(output_text, 'video_name') THEN 'no_match'
        WHEN contains(output_text, 'video_name = ') THEN 'matched'
        ELSE 'error' END AS outcome
    FROM matcher_results
), classified AS (
    SELECT run_id, url_id, finished_at, outcome, outcome IN ('matched', 'no_match') AS answered,
           CASE WHEN outcome = 'matched' THEN
               split_part(substr(output_text, strpos(output_text, 'video_name = ') + 13), chr(10), 1)
           END AS label
    FROM outcomes
), per_url AS (
    SELECT url_id, count(*) AS n_attempts, bool_or(answered) AS ever_answered,
           last(run_id ORDER BY finished_at, run_id) AS last_run_id,
           last(outcome ORDER BY finished_at, run_id) AS last_outcome,
           if(last(answered ORDER BY finished_at, run_id), 'query_success', 'query_failed') AS status,
           last(label ORDER BY finished_at, run_id) FILTER (answered) AS match_meta
    FROM classified WHERE outcome != 'extracted' GROUP BY 1
)"""

JSON_MESSAGES = """
objects AS MATERIALIZED (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS task
    FROM task_messages
), messages AS MATERIALIZED (
    SELECT *, if(json_type(task, '$.id') IN ('BIGINT', 'UBIGINT'), try_cast(task ->> 'id' AS BIGINT), NULL)
           AS url_id
    FROM objects
)"""
