"""DuckDB SQL for digests, fingerprints and similarity. Joins use every feature, without pruning."""

from reeltrace.queries.common_sql import FINGERPRINTS, INDEX_OVERLAPS

_CONTENT_ID = r"regexp_replace(file_md5, '(.{8})(.{4})(.{4})(.{4})', '\1-\2-\3-\4-')"

_PAIRS_CTE = f"""{FINGERPRINTS},
sized AS (SELECT * FROM features JOIN samples USING (file_md5)),
pairs AS MATERIALIZED (
    SELECT a.file_md5 AS md5_a, b.file_md5 AS md5_b, a.sample_size AS size_a, b.sample_size AS size_b,
           count(*)::INT AS n_shared
    FROM sized a JOIN sized b ON a.feature = b.feature AND a.file_md5 < b.file_md5
    GROUP BY ALL HAVING 100 * n_shared >= 22 * greatest(size_a, size_b)
)"""

BLOB_DIGEST = f"""
WITH files AS (
    SELECT file_path, coalesce(octet_length(content), 0) AS file_size, md5(content) AS file_md5 FROM media_files
)
SELECT *, {_CONTENT_ID} AS content_id, nullif(count(file_md5) OVER (PARTITION BY file_md5), 0) AS n_copies
FROM files"""

INCREMENTAL_BLOB_DIGEST = """
SELECT file_path, coalesce(octet_length(content), 0) AS file_size, md5(content) AS file_md5,
       content IS NULL OR epoch_us(modified_at) >= epoch_us(TIMESTAMP '2024-04-30') AS opened
FROM media_files"""

FINGERPRINT_EXTRACT = f"""
WITH {FINGERPRINTS},
lists AS (
    SELECT file_md5, count(*) AS n, string_agg(feature, ',' ORDER BY feature) AS hashes FROM features GROUP BY 1
)
SELECT file_md5,
       CASE WHEN frames IS NULL THEN 'not_decodable' WHEN len(frames) < 5 THEN 'too_short' ELSE 'ok' END outcome,
       len(frames)::INT AS n_frames, coalesce(n, 0)::INT AS n_hashes, hashes
FROM framed LEFT JOIN lists USING (file_md5) WHERE {_CONTENT_ID} NOT IN (SELECT label FROM fingerprint_index)"""

FINGERPRINT_MATCH = f"""
WITH {INDEX_OVERLAPS}
SELECT file_path, sample_size, label, n_shared, entry_size
FROM media_files JOIN samples ON file_md5 = md5(content) LEFT JOIN best USING (file_md5)"""

THRESHOLD_SWEEP = f"""
WITH {INDEX_OVERLAPS},
grid AS (
    SELECT *, unnest([22, 33, 50, 80]) AS entry_percent FROM (SELECT unnest([22, 33, 50, 80]) AS sample_percent)
), hits AS (
    SELECT sample_percent, entry_percent, file_md5, count(*) AS n, first(label ORDER BY n_shared DESC, label) top
    FROM grid JOIN shares
      ON 100 * n_shared >= sample_percent * sample_size AND 100 * n_shared >= entry_percent * entry_size
    GROUP BY ALL
)
SELECT sample_percent, entry_percent, (SELECT count(*) FROM samples) AS n_samples, count(file_md5) AS n_matched,
       count(*) FILTER (n > 1) AS n_ambiguous, count(DISTINCT top) AS n_labels
FROM grid LEFT JOIN hits USING (sample_percent, entry_percent) GROUP BY 1, 2"""

NEAR_DUPLICATE_PAIRS = f"WITH {_PAIRS_CTE} SELECT * FROM pairs"

CREATIVE_FAMILIES = f"""
WITH RECURSIVE {_PAIRS_CTE},
links AS MATERIALIZED (SELECT md5_a AS a, md5_b AS b FROM pairs UNION ALL SELECT md5_b, md5_a FROM pairs),
reached(file_md5, other) AS (
    SELECT file_md5, file_md5 FROM samples UNION SELECT b, other FROM reached JOIN links ON a = file_md5
), members AS (SELECT file_md5, min(other) AS family_md5 FROM reached GROUP BY 1),
copies AS (SELECT md5(content) AS file_md5, count(*) AS n_files FROM media_files GROUP BY 1),
degrees AS (SELECT a AS file_md5, count(*) AS n FROM links GROUP BY 1)
SELECT file_md5, family_md5, count(*) OVER (PARTITION BY family_md5) AS family_size,
       (sum(n_files) OVER (PARTITION BY family_md5))::BIGINT AS family_files, coalesce(n, 0) AS n_links
FROM members JOIN copies USING (file_md5) LEFT JOIN degrees USING (file_md5)"""
