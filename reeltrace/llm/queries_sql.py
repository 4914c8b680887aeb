"""Naive DuckDB reference implementations of some of the corpus queries."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

WARC_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
                        FOR i IN range(1, 160, 5)], '') AS payload_digest,
       IF(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""

NGRAM_JACCARD_JOIN = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
), counts AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (SELECT lang, unnest([array_to_string(words[i:i + more], ' ') FOR i IN range(1, len(words) - more + 1)]) phrase
          FROM pieces, range(5) AS lengths(more))
    GROUP BY lang, phrase HAVING f >= 100
), inner_phrases AS (
    SELECT lang, array_to_string(words[i:j], ' ') AS phrase, max(f) AS longer
    FROM counts, range(1, 6) AS firsts(i), range(1, 6) AS lasts(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words) GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
    FROM counts LEFT JOIN inner_phrases USING (lang, phrase), range(1, 5) AS places(k)
    WHERE k < len(words) AND coalesce(longer, 0) < f
), weakest AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, n, (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c JOIN totals USING (lang)
    JOIN counts x ON x.lang = c.lang AND x.phrase = head JOIN counts y ON y.lang = c.lang AND y.phrase = rest
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""
