"""DuckDB SQL for digest reuse, label changes and plug-in matcher results."""

from reeltrace.queries.common_sql import CLASSIFIED_RUNS, INDEX_OVERLAPS

DIGEST_REUSE = """
WITH donors AS (
    SELECT file_md5, min(id) AS donor_id, first(match_meta ORDER BY id) AS match_meta,
           first(feature_dir ORDER BY id) AS feature_dir, count(DISTINCT match_meta) AS n_labels
    FROM url_ledger WHERE status = 'query_success' AND match_meta IS NOT NULL GROUP BY 1
)
SELECT id, donor_id, donors.match_meta, donors.feature_dir, coalesce(n_labels, 0) AS n_labels
FROM url_ledger LEFT JOIN donors USING (file_md5)
WHERE status IN ('download_success', 'query', 'query_failed')"""

REMATCH_HISTORY = f"""
WITH {INDEX_OVERLAPS},
files AS (
    SELECT file_path, label
    FROM media_files JOIN samples ON file_md5 = md5(content) LEFT JOIN best USING (file_md5)
)
SELECT id, match_meta AS old_label, label AS new_label, CASE
    WHEN file_path IS NULL THEN 'no_fingerprint' WHEN match_meta IS NOT DISTINCT FROM label THEN 'same'
    WHEN match_meta IS NULL THEN 'gained' WHEN label IS NULL THEN 'lost' ELSE 'moved' END AS verdict
FROM url_ledger LEFT JOIN files ON file_path = video_path WHERE status = 'query_success'"""

OLDEST_UNMATCHED = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY file_md5) AS n_rows FROM url_ledger),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY file_md5) AS n_unmatched FROM counted
    WHERE status = 'query_success' AND match_meta IS NULL AND file_md5 IS NOT NULL AND url_date <= '2024-04-30'
    QUALIFY row_number() OVER (PARTITION BY file_md5 ORDER BY url_date, id) = 1
)
SELECT file_md5, row_number() OVER (ORDER BY url_date, id) AS queue_no, id, url_date, video_path,
       n_unmatched, n_rows
FROM firsts"""

LABEL_PROPAGATE = """
WITH labels AS (
    SELECT filename[:32] AS file_md5, arg_max(match_meta, id) AS label FROM creative_ledger
    WHERE status IN ('dna_ok', 'insert_ok') AND match_meta IS NOT NULL GROUP BY 1
)
SELECT id, status, u.match_meta AS old_match_meta, coalesce(label, u.match_meta) AS match_meta,
       label IS NOT NULL AND label IS DISTINCT FROM u.match_meta AS changed
FROM url_ledger u LEFT JOIN labels USING (file_md5)"""

MATCHER_OUTCOME = (
    f"WITH {CLASSIFIED_RUNS} SELECT run_id, url_id, outcome, label FROM classified"
)

APPLY_MATCH_OUTCOME = f"""
WITH {CLASSIFIED_RUNS}
SELECT id, coalesce(r.status, u.status) AS status, if(ever_answered, r.match_meta, u.match_meta) AS match_meta,
       coalesce(last_outcome != 'invalid_file', is_valid_file) AS is_valid_file,
       coalesce(coalesce(query_count, 0) + n_attempts, query_count)::INT AS query_count,
       if(url_id IS NULL, make_timestamp(epoch_us(updated_at)), TIMESTAMP '2024-04-30 12:00:00') AS updated_at
FROM url_ledger u LEFT JOIN per_url r ON url_id = id"""
