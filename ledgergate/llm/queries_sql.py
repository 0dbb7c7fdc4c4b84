"""Brute-force DuckDB SQL for the named queries expressible in plain SQL, used as test references."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def _site_rule_sql(host: str, path: str) -> str:
    return f"""CASE
        WHEN '.' || {host} LIKE '%.www.example.com' AND {path} LIKE '/en/%' THEN 'www.example.com/en/'
        WHEN '.' || {host} LIKE '%.example.com' AND {path} LIKE '/en/%' THEN 'example.com/en/'
        WHEN '.' || {host} LIKE '%.net' AND {path} LIKE '/es/%' THEN 'net/es/'
        WHEN '.' || {host} LIKE '%.net' AND {path} LIKE '/fr/%' THEN 'net/fr/'
        WHEN '.' || {host} LIKE '%.com' AND {path} LIKE '/%' THEN 'com/'
    END"""


URL_VERDICTS_SQL = rf"""
WITH parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), canonical AS (
    SELECT *,
        trim(lower(url_decode(regexp_replace(host, '^.*@|:\d*$', '', 'g'))), '.') AS true_host,
        list_reduce(
            string_split(url_decode(path), '/'),
            lambda done, next: CASE WHEN next = '..' THEN regexp_replace(done, '[^/]+/?$', '')
                ELSE rtrim(done, '/') || '/' || CASE WHEN next = '.' THEN '' ELSE next END END,
            ''
        ) AS true_path
    FROM parsed
), matched AS (
    SELECT *, {_site_rule_sql("host", "path")} AS rule,
        CASE WHEN rule IS NULL THEN coalesce({_site_rule_sql("true_host", "true_path")}, CASE
            WHEN true_host LIKE '%casino%' THEN '*casino*'
            WHEN regexp_matches(true_path, '\.(apk|exe|iso|zip)$') THEN '**' || right(true_path, 4) || '$'
            WHEN '.' || true_host LIKE '%.adult-%' THEN 'adult-*'
            WHEN true_host LIKE '%porn%' THEN '*porn*'
            WHEN '.' || true_host LIKE '%.spam-%' THEN 'spam-*'
        END) END AS canonical_rule
    FROM canonical
)
SELECT page_id, host, path, rule,
    CASE WHEN coalesce(rule, canonical_rule, 'com/') IN ('com/', 'www.example.com/en/')
        THEN 'allow' ELSE 'block' END AS verdict,
    canonical_rule
FROM matched
"""
