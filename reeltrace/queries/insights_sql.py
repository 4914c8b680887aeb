"""DuckDB SQL for reports and audits."""

MATCH_FUNNEL = """
SELECT ['day_domain', 'day', NULL, 'all'][grouping(url_date, domain) + 1] AS grain, url_date, domain,
       count(*) AS n_urls, count(*) FILTER (status IN ('new', 'downloading')) AS n_waiting,
       count(*) FILTER (status = 'download_failed') AS n_download_failed,
       count(*) FILTER (status IN ('download_success', 'query')) AS n_awaiting_match,
       count(*) FILTER (status = 'query_failed') AS n_query_failed,
       count(*) FILTER (status = 'query_success' AND match_meta IS NULL) AS n_unmatched,
       count(match_meta) FILTER (status = 'query_success') AS n_matched,
       (count(*) - count(match_meta)) / count(*) AS fail_share
FROM (SELECT * REPLACE (coalesce(domain, '') AS domain) FROM url_ledger)
GROUP BY ROLLUP (url_date, domain) HAVING count(*) > 0"""

REUSE_SAVINGS = """
WITH owners AS (
    SELECT id, file_size,
           file_md5 IS NOT NULL AND row_number() OVER (PARTITION BY file_md5 ORDER BY url_date, id) > 1 AS again
    FROM url_ledger WHERE brother_id = id
)
SELECT url_date, count(*) FILTER (o.id = u.id) AS n_fetched,
       coalesce(sum(o.file_size) FILTER (o.id = u.id), 0)::BIGINT AS bytes_fetched,
       count(*) FILTER (o.id != u.id) AS n_name_reused,
       coalesce(sum(o.file_size) FILTER (o.id != u.id), 0)::BIGINT AS bytes_saved,
       count(*) FILTER (o.id = u.id AND again) AS n_refetched,
       count(match_meta) FILTER (status = 'query_success' AND coalesce(query_count, 0) = 0) AS n_digest_reused,
       coalesce(sum(query_count), 0)::BIGINT AS n_lookups
FROM url_ledger u LEFT JOIN owners o ON o.id = u.brother_id GROUP BY 1"""

CREATIVE_REACH = """
WITH labels AS (
    SELECT label FROM fingerprint_index UNION SELECT match_meta FROM url_ledger WHERE match_meta IS NOT NULL
)
SELECT label, count(id) AS n_urls, count(DISTINCT file_md5) AS n_files,
       count(DISTINCT domain) FILTER (domain != '') AS n_publishers, count(DISTINCT url_date) AS n_days,
       min(url_date) AS first_day, max(url_date) AS last_day,
       label IN (SELECT label FROM fingerprint_index) AS in_index,
       (SELECT arg_min(filename, c.id) FROM creative_ledger c WHERE c.match_meta = label) AS creative_filename
FROM labels LEFT JOIN url_ledger ON match_meta = label GROUP BY label"""

TOP_CREATIVES_BY_PUBLISHER = """
WITH shown AS (
    SELECT domain, date_trunc('month', url_date)::DATE AS month_start, match_meta AS label, count(*) AS n_urls
    FROM url_ledger WHERE match_meta IS NOT NULL AND domain != '' GROUP BY ALL
)
SELECT domain, month_start,
       (row_number() OVER (PARTITION BY domain, month_start ORDER BY n_urls DESC, label))::INT AS rank_no,
       label, n_urls, n_urls / sum(n_urls) OVER (PARTITION BY domain, month_start) AS url_share
FROM shown QUALIFY rank_no <= 10"""

NAME_REUSE_AUDIT = """
WITH owners AS (
    SELECT *, file_md5 != lag(file_md5) OVER (PARTITION BY file_name, domain ORDER BY url_date, id) AS changed,
           (SELECT count(*) FROM url_ledger r WHERE r.brother_id = o.id AND r.id != r.brother_id) AS reusers
    FROM url_ledger o WHERE brother_id = id AND file_md5 IS NOT NULL AND strlen(file_name) > 10 AND domain != ''
)
SELECT file_name, domain, count(*) AS n_owners, count(DISTINCT file_md5) AS n_digests,
       count(*) FILTER (changed) AS n_changes, min(url_date) FILTER (changed) AS first_change_day,
       count(DISTINCT match_meta) AS n_labels, sum(reusers)::BIGINT AS n_reusers
FROM owners GROUP BY 1, 2 HAVING n_digests > 1"""

LEDGER_INTEGRITY_AUDIT = """
WITH links AS (
    SELECT u.id, u.file_md5, o.id AS target, o.brother_id AS target_link, o.file_md5 AS target_md5
    FROM url_ledger u LEFT JOIN url_ledger o ON o.id = u.brother_id
    WHERE u.brother_id > 0 AND u.brother_id != u.id
), majorities AS (
    SELECT file_md5, match_meta AS majority FROM url_ledger WHERE match_meta IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY file_md5 ORDER BY count(*) DESC, match_meta) = 1
)
SELECT id, 'owner_missing' AS problem FROM links WHERE target IS NULL
UNION ALL SELECT id, 'owner_not_owner' FROM links WHERE target IS DISTINCT FROM target_link
UNION ALL SELECT id, 'digest_differs' FROM links
    WHERE target = target_link AND file_md5 IS DISTINCT FROM target_md5
UNION ALL SELECT id, 'digest_missing' FROM url_ledger
    WHERE status IN ('download_success', 'query', 'query_success', 'query_failed') AND file_md5 IS NULL
UNION ALL SELECT id, 'label_unknown' FROM url_ledger
    WHERE match_meta IS NOT NULL AND match_meta NOT IN (SELECT label FROM fingerprint_index)
UNION ALL SELECT id, 'label_minority' FROM url_ledger JOIN majorities USING (file_md5) WHERE match_meta != majority
UNION ALL SELECT id, 'position_repeated' FROM url_ledger
    QUALIFY count(*) OVER (PARTITION BY url_date, csv_file, csv_file_number) > 1"""

MEDIA_STORE_AUDIT = """
WITH owners AS (
    SELECT video_path AS file_path, id AS owner_id, file_md5 FROM url_ledger
    WHERE brother_id = id AND video_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY video_path ORDER BY id) = 1
), paths AS (
    SELECT file_path FROM media_files WHERE starts_with(file_path, 'video/') UNION SELECT file_path FROM owners
)
SELECT file_path, owner_id, CASE
    WHEN owner_id IS NULL THEN 'orphan' WHEN content IS NULL THEN 'lost'
    WHEN md5(content) IS DISTINCT FROM file_md5 THEN 'damaged'
    WHEN owner_id > min(owner_id) OVER (PARTITION BY md5(content), file_md5) THEN 'duplicate'
    ELSE 'ok' END AS verdict,
    coalesce(octet_length(content), 0) AS file_size,
    (SELECT count(*) FROM url_ledger WHERE video_path = paths.file_path) AS n_urls
FROM paths LEFT JOIN owners USING (file_path) LEFT JOIN media_files USING (file_path)"""

STALE_REPORTS = """
WITH delivered AS (
    SELECT u.*, epoch_us(u.updated_at) > ex_start::HUGEINT * 1000000 AS changed
    FROM url_ledger u JOIN return_days r ON daily = url_date WHERE r.status = 'upload_ok' AND ex_start > 0
)
SELECT url_date, csv_file, count(*) AS n_urls, count(*) FILTER (changed) AS n_changed,
       count(match_meta) FILTER (changed) AS n_changed_labelled,
       make_timestamp(epoch_us(max(updated_at) FILTER (changed))) AS last_change
FROM delivered GROUP BY 1, 2 HAVING n_changed > 0"""
