"""DuckDB SQL equivalents of :mod:`pickpost.queries.store`, run against the input tables."""

_NUMBER = r"""CASE WHEN isfinite(TRY_CAST(value AS DOUBLE))
    AND regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    THEN TRY_CAST(value AS DOUBLE) END"""

STORE = f"""
catalogue AS (SELECT DISTINCT line AS item_id FROM item_master WHERE line <> ''),
evaluations AS (
    SELECT user_id, qualifier AS item_id, {_NUMBER} AS rating, written_at
    FROM rating_cells WHERE family = 'evaluation'),
users AS (SELECT DISTINCT user_id FROM evaluations),
ratings AS (FROM evaluations SEMI JOIN catalogue USING (item_id) WHERE rating IS NOT NULL),
missing AS (FROM (FROM users, catalogue) ANTI JOIN evaluations USING (user_id, item_id))
"""

# Deduplicate by (user_id, item_id), keeping the latest write. The highest put_id breaks ties.
LATEST_WRITE = """QUALIFY row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY written_at DESC, put_id DESC NULLS LAST) = 1"""

STORE_AND_LOG = f"""{STORE},
puts AS (
    SELECT DISTINCT user_id, item_id, {_NUMBER} AS rating, written_at, put_id, arrived_at
    FROM rating_puts SEMI JOIN catalogue USING (item_id)
    WHERE user_id IS NOT NULL AND written_at IS NOT NULL AND rating IS NOT NULL),
merged AS (SELECT * EXCLUDE (arrived_at) FROM (FROM puts UNION ALL BY NAME FROM ratings) {LATEST_WRITE}),
writers AS (SELECT DISTINCT user_id FROM puts),
merged_users AS (FROM users UNION FROM writers)
"""

USERS = f"WITH {STORE} SELECT user_id FROM users"

CHECKED_RATINGS = f"""
WITH {STORE}
SELECT *, CASE WHEN item_id NOT IN (FROM catalogue) THEN 'unknown_item'
    WHEN rating IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM evaluations
"""

DECODED_CELLS = """
SELECT TRY(decode(row_key)) AS user_id, c.family, TRY(decode(c.qualifier)) AS qualifier,
    TRY(decode(c.value)) AS value, c.written_at,
    CASE WHEN c.family IS NULL OR c.qualifier IS NULL OR c.value IS NULL OR c.written_at IS NULL
            THEN 'null_field'
        WHEN user_id IS NULL OR qualifier IS NULL OR value IS NULL THEN 'bad_utf8'
        ELSE 'ok' END AS status
FROM (SELECT row_key, unnest(cells) AS c FROM rating_rows)
"""

STORE_AFTER_IMPORT = f"""
SELECT * FROM (
    SELECT *, 'store' AS source FROM rating_cells
    UNION ALL BY NAME
    SELECT * EXCLUDE (status), 'import' AS source FROM ({DECODED_CELLS}) WHERE status = 'ok')
QUALIFY row_number() OVER (PARTITION BY user_id, family, qualifier
    ORDER BY written_at DESC, source = 'store' DESC, value DESC) = 1
"""

MERGED_RATINGS = f"WITH {STORE_AND_LOG} SELECT * FROM merged"

USER_PROFILES = f"""
WITH {STORE},
gaps AS (SELECT user_id, count(*) AS gaps FROM missing GROUP BY user_id)
SELECT user_id, count(rating) AS rated, coalesce(any_value(gaps), 0) AS missing,
    avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM users LEFT JOIN gaps USING (user_id) LEFT JOIN (FROM ratings WHERE rating <> 0) USING (user_id)
GROUP BY user_id
"""

CATALOGUE_AUDIT = f"""
WITH {STORE},
listed AS (SELECT line AS item_id, count(*) AS n FROM item_master WHERE line <> '' GROUP BY line),
stored AS (
    SELECT item_id, count(*) AS n, count(*) FILTER (rating IS NULL) AS bad,
        count(*) FILTER (rating <> 0) AS raters, count(DISTINCT rating) AS different
    FROM evaluations GROUP BY item_id)
SELECT item_id, coalesce(l.n, 0) AS master_lines, coalesce(s.n, 0) AS cells,
    coalesce(bad, 0) AS bad_values,
    CASE WHEN l.n IS NULL THEN 'unlisted' WHEN coalesce(raters, 0) = 0 THEN 'unrated'
        WHEN different = 1 AND raters = (SELECT count(*) FROM users) THEN 'constant'
        ELSE 'ok' END AS status
FROM listed l FULL JOIN stored s USING (item_id)
"""

MISSING_PAIRS = f"WITH {STORE} SELECT user_id, item_id FROM missing"

MISSING_COUNT = f"""
WITH {STORE} SELECT (SELECT count(*) FROM users) AS users, count(*) AS missing FROM missing
"""

ZERO_FILLED_RATINGS = f"""
WITH {STORE}
SELECT user_id, item_id, coalesce(rating, 0) AS rating
FROM (FROM users, catalogue) LEFT JOIN ratings USING (user_id, item_id)
"""

ZERO_FILLED_STORE = f"""
WITH {STORE}
SELECT user_id, family, qualifier, value, false AS added FROM rating_cells
UNION ALL
SELECT user_id, 'evaluation', item_id, '0', true FROM missing
"""

RATING_VECTORS = f"""
WITH {STORE},
numbered AS (SELECT item_id, (row_number() OVER (ORDER BY item_id) - 1)::INT AS n FROM catalogue),
lists AS (
    SELECT user_id, list(n ORDER BY n) AS indices, list(rating ORDER BY n) AS stars
    FROM ratings JOIN numbered USING (item_id) WHERE rating <> 0 GROUP BY user_id)
SELECT user_id, (SELECT count(*) FROM catalogue)::INT AS size, coalesce(indices, []) AS indices,
    coalesce(stars, []) AS ratings
FROM users LEFT JOIN lists USING (user_id)
"""
