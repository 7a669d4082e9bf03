"""DuckDB SQL equivalents of :mod:`pickpost.queries.items`, run against the input tables."""

from pickpost.queries.store_sql import STORE, STORE_AND_LOG


def correlation_sql(ratings: str, users: str) -> str:
    """Build a subquery for the full item-item Pearson matrix, treating missing ratings as 0."""
    return f"""(
    WITH given AS (FROM {ratings} WHERE rating <> 0),
    sums AS (
        SELECT item_id, (SELECT count(*) FROM {users}) AS n, coalesce(sum(rating), 0) AS s,
            sum(rating * rating) AS q,
            count(rating) = 0 OR (count(rating) = (SELECT count(*) FROM {users})
                AND min(rating) = max(rating)) AS constant
        FROM catalogue LEFT JOIN given USING (item_id) GROUP BY item_id),
    dots AS (
        SELECT a.item_id AS i, b.item_id AS j, sum(a.rating * b.rating) AS dot
        FROM given a JOIN given b USING (user_id) GROUP BY ALL),
    pairs AS (SELECT a, b, a.item_id AS i, b.item_id AS j FROM sums a, sums b)
    SELECT i AS item_i, j AS item_j,
        CASE WHEN i = j THEN 1 WHEN a.constant OR b.constant THEN 0
            ELSE (a.n * coalesce(dot, 0) - a.s * b.s)
                / sqrt((a.n * a.q - a.s * a.s) * (b.n * b.q - b.s * b.s)) END AS corr
    FROM pairs LEFT JOIN dots USING (i, j))"""


MODEL = f"{STORE}, model AS {correlation_sql('ratings', 'users')}"

TRAINING_RATINGS = (
    "early AS (FROM ratings WHERE written_at < TIMESTAMPTZ '2024-06-01 00:00:00+00')"
)

# Top 20 positively correlated neighbours per item. Requires a table or CTE named `model`.
NEIGHBOURS = """
SELECT item_i AS item_id,
    row_number() OVER (PARTITION BY item_i ORDER BY round(corr, 6) DESC, item_j) AS rank,
    item_j AS similar_item_id, corr
FROM model WHERE item_i <> item_j AND round(corr, 6) > 0 QUALIFY rank <= 20
"""

_GRID = """grid AS (
    SELECT user_id, item_id, coalesce(rating, 0) AS rating
    FROM (FROM users, catalogue) LEFT JOIN ratings USING (user_id, item_id))"""

_CORATED_PAIRS = """together AS (
    SELECT a.item_id AS item_i, b.item_id AS item_j, a.rating AS x, b.rating AS y
    FROM ratings a JOIN ratings b USING (user_id) WHERE x <> 0 AND y <> 0)"""

ITEM_MOMENTS = f"""
WITH {STORE}, {_GRID}
SELECT item_id, count(user_id) AS users, count(*) FILTER (rating <> 0) AS raters,
    coalesce(sum(rating), 0) AS total, coalesce(sum(rating * rating), 0) AS total_sq,
    avg(rating) AS mean, stddev_samp(rating) AS stddev
FROM catalogue LEFT JOIN grid USING (item_id) GROUP BY item_id
"""

PRODUCT_SUMS = f"""
WITH {STORE}, {_CORATED_PAIRS}
SELECT item_i, item_j, sum(x * y) AS dot FROM together GROUP BY ALL HAVING dot <> 0
"""

COOCCURRENCE = f"""
WITH {STORE}, {_CORATED_PAIRS},
pairs AS (SELECT item_i, item_j, count(*) AS n, sum(x * y) AS dot FROM together GROUP BY ALL),
own AS (FROM pairs WHERE item_i = item_j)
SELECT p.item_i, p.item_j, p.n AS co_raters, p.dot, p.dot / sqrt(a.dot * b.dot) AS cosine,
    p.n / (a.n + b.n - p.n) AS jaccard
FROM pairs p JOIN own a ON a.item_i = p.item_i JOIN own b ON b.item_j = p.item_j
WHERE p.item_i < p.item_j
"""

CORRELATION = f"WITH {MODEL} SELECT * FROM model"

CORRELATION_AFTER_PUTS = (
    f"WITH {STORE_AND_LOG} SELECT * FROM {correlation_sql('merged', 'merged_users')}"
)

RANK_CORRELATION = f"""
WITH {STORE}, {_GRID},
ranks AS (
    SELECT user_id, item_id, rank() OVER (PARTITION BY item_id ORDER BY rating)
        + (count(*) OVER (PARTITION BY item_id, rating) - 1) / 2 AS place
    FROM grid)
SELECT a.item_id AS item_i, b.item_id AS item_j,
    coalesce(nullif(corr(a.place, b.place), 'NaN'), 0) AS corr
FROM ranks a JOIN ranks b USING (user_id) WHERE item_i < item_j GROUP BY ALL
"""

CORATER_CORRELATION = f"""
WITH {STORE}, {_CORATED_PAIRS}
SELECT item_i, item_j, count(*) AS co_raters,
    CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS corr
FROM together WHERE item_i < item_j GROUP BY ALL HAVING co_raters >= 2
"""

SIMILAR_ITEMS = f"WITH {MODEL} {NEIGHBOURS}"

ITEM_CLUSTERS = f"""
WITH RECURSIVE {MODEL},
links AS MATERIALIZED (FROM model WHERE round(corr, 6) >= 0.3),
reached(item_id, other) AS (
    SELECT item_id, item_id FROM catalogue
    UNION
    SELECT item_id, item_j FROM reached JOIN links ON item_i = other)
SELECT item_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY item_id
"""

ASSOCIATION_RULES = f"""
WITH {STORE},
likes AS (SELECT user_id, item_id FROM ratings WHERE rating >= 4),
everyone AS (SELECT count(*) AS n, greatest(3, ceil(count(*) / 200)) AS needed FROM users),
sets1 AS (
    SELECT user_id, [item_id] AS items FROM likes
    QUALIFY count(*) OVER (PARTITION BY item_id) >= (SELECT needed FROM everyone)),
{",".join(f'''
sets{size} AS (
    SELECT user_id, list_append(s.items, item_id) AS items
    FROM sets{size - 1} s JOIN likes USING (user_id) WHERE item_id > s.items[-1]
    QUALIFY count(*) OVER (PARTITION BY s.items, item_id) >= (SELECT needed FROM everyone))'''
    for size in (2, 3, 4))},
frequent AS (
    SELECT items, count(*) AS support
    FROM (FROM sets1 UNION ALL FROM sets2 UNION ALL FROM sets3 UNION ALL FROM sets4) GROUP BY items),
splits AS (
    SELECT list_filter(items, lambda item: item <> consequent) AS antecedent, consequent, support
    FROM (SELECT *, unnest(items) AS consequent FROM frequent))
SELECT antecedent, consequent, s.support, s.support / a.support AS confidence,
    confidence / (c.support / (SELECT n FROM everyone)) AS lift
FROM splits s JOIN frequent a ON a.items = antecedent JOIN frequent c ON c.items = [consequent]
WHERE confidence >= 0.3
"""

CORRELATION_DRIFT = f"""
WITH {MODEL}, {TRAINING_RATINGS},
earlier AS {correlation_sql("early", "users")},
old_neighbours AS (WITH model AS (FROM earlier) {NEIGHBOURS})
SELECT item_i AS item_id, avg(abs(m.corr - e.corr)) AS mean_change, max(abs(m.corr - e.corr)) AS max_change,
    count(n.rank) AS neighbours, count(n.rank + o.rank) AS kept_neighbours
FROM model m JOIN earlier e USING (item_i, item_j)
LEFT JOIN ({NEIGHBOURS}) n ON n.item_id = item_i AND n.similar_item_id = item_j
LEFT JOIN old_neighbours o ON o.item_id = item_i AND o.similar_item_id = item_j
WHERE item_i <> item_j GROUP BY item_i
"""

NEXT_RATED = f"""
WITH {STORE},
steps AS (
    SELECT item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY written_at, item_id) AS next_item_id
    FROM ratings WHERE rating <> 0)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY count(*) DESC, next_item_id) AS rank,
    next_item_id, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps WHERE next_item_id IS NOT NULL GROUP BY item_id, next_item_id QUALIFY rank <= 10
"""
