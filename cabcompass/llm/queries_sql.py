"""Brute-force reference implementations of some of the named queries in DuckDB SQL."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _ngram_ctes(length: int) -> str:
    """Build CTEs for each document's `words` and its n-grams (`runs`) of `length` words."""
    return f"""
    worded AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM worded),
    runs AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
        FROM placed QUALIFY place + {length} <= n
    )"""


URL_VERDICTS = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
), located AS (
    SELECT page_id, if(contains(url, '://'), regexp_extract(url[strpos(url, '://') + 3:], '^[^?#]*'), '') AS rest
    FROM pages
), parts AS (
    SELECT page_id, rest[length(split_part(rest, '/', 1)) + 1:] AS path,
        translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM located
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_PASSAGES = f"""
WITH {_ngram_ctes(35)},
repeated AS (FROM runs QUALIFY count(*) OVER (PARTITION BY run) > 1),
removed AS (SELECT DISTINCT doc_id, place + unnest(range(35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

# The columns of `quality_verdicts` that do not depend on the learned rules.
BASE_QUALITY = rf"""
WITH {_ngram_ctes(3)},
repeated AS (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, place + unnest(range(3)) AS place FROM repeated) GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(text) - length(translate(text, '#*$%&|<>', '')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
        nullif(min(page_id) OVER (PARTITION BY html), page_id) AS earlier
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 100 AND earlier IS NOT NULL, 'revisit', 'response') AS record_type,
    if(payload_bytes >= 100, earlier, NULL) AS refers_to
FROM payloads
"""
