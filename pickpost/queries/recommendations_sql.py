"""DuckDB SQL equivalents of :mod:`pickpost.queries.recommendations`."""

from pickpost.queries.items_sql import (
    TRAINING_RATINGS,
    ITEM_CLUSTERS,
    MODEL,
    NEIGHBOURS,
    correlation_sql,
)
from pickpost.queries.store_sql import STORE, STORE_AND_LOG


def scores_sql(model: str, ratings: str, users: str) -> str:
    """Build a subquery for each user-item pair's ``score``, ``rank`` and existing rating (``own``)."""
    return f"""(
    WITH sums AS (
        SELECT user_id, item_i AS item_id, sum(corr * rating) AS total
        FROM {ratings} JOIN {model} ON item_j = item_id GROUP BY ALL)
    SELECT user_id, item_id, coalesce(total, 0) AS score, coalesce(rating, 0) AS own,
        row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank
    FROM (FROM {users}, catalogue) LEFT JOIN sums USING (user_id, item_id)
    LEFT JOIN {ratings} USING (user_id, item_id))"""


def top_100_sql(scores: str) -> str:
    return f"SELECT user_id, rank, item_id, score FROM {scores} WHERE rank <= 100"


_SCORES = f"{MODEL}, scores AS {scores_sql('model', 'ratings', 'users')}"

_TRAINING_MODEL = (
    f"{STORE}, {TRAINING_RATINGS}, model AS {correlation_sql('early', 'users')}"
)

TOP_LISTS = f"WITH {_SCORES} {top_100_sql('scores')}"

SCORE_CELLS = f"SELECT user_id, 'score' || (rank - 1) AS qualifier, item_id, score FROM ({TOP_LISTS})"

LISTS_FROM_EARLIER_MODEL = (
    f"WITH {_TRAINING_MODEL} {top_100_sql(scores_sql('model', 'ratings', 'users'))}"
)

ALL_SCORES = f"WITH {_SCORES} SELECT user_id, item_id, score FROM scores"

UNRATED_LISTS = f"""
WITH {_SCORES},
counted AS (SELECT *, count(*) FILTER (own <> 0) OVER (PARTITION BY item_id) AS raters FROM scores),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 6) DESC, raters DESC, item_id) AS place
    FROM counted WHERE own = 0)
SELECT user_id, place AS rank, item_id, score FROM placed WHERE place <= 10
"""

NEIGHBOUR_LISTS = f"""
WITH {MODEL},
sums AS (
    SELECT user_id, similar_item_id AS item_id, sum(corr * rating) AS score
    FROM ratings JOIN ({NEIGHBOURS}) USING (item_id) WHERE rating <> 0 GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id) AS rank,
    item_id, score
FROM sums ANTI JOIN (FROM ratings WHERE rating <> 0) USING (user_id, item_id) QUALIFY rank <= 10
"""

DIVERSIFIED_LISTS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY list_rank) AS rank,
    item_id, cluster_id, list_rank, score
FROM (
    SELECT * EXCLUDE (rank), rank AS list_rank FROM ({TOP_LISTS}) JOIN ({ITEM_CLUSTERS}) USING (item_id)
    QUALIFY rank = min(rank) OVER (PARTITION BY user_id, cluster_id))
QUALIFY rank <= 10
"""

IDENTICAL_USERS = f"""
WITH {STORE},
profiles AS (
    SELECT user_id, list((item_id, rating) ORDER BY item_id) AS given
    FROM ratings WHERE rating <> 0 GROUP BY user_id)
SELECT user_id, min(user_id) OVER same AS group_id, count(*) OVER same AS group_size, len(given) AS ratings
FROM profiles WINDOW same AS (PARTITION BY given) QUALIFY group_size > 1
"""

EXPLANATIONS = f"""
WITH {_SCORES}
SELECT user_id, s.item_id,
    row_number() OVER (PARTITION BY user_id, s.item_id
        ORDER BY round(corr * rating, 6) DESC, r.item_id) AS reason_rank,
    r.item_id AS reason_item_id, corr * rating AS contribution, score
FROM scores s JOIN ratings r USING (user_id) JOIN model ON item_i = s.item_id AND item_j = r.item_id
WHERE rank <= 10 AND rating <> 0 QUALIFY reason_rank <= 3
"""

AUDIENCES = f"""
WITH {_SCORES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 6) DESC, user_id) AS place
    FROM scores WHERE own = 0 AND round(score, 6) > 0)
SELECT item_id, place AS rank, user_id, score FROM placed WHERE place <= 100
"""

COVERAGE = f"""
WITH {_SCORES}
SELECT item_id, count(rank) AS lists, count(*) FILTER (rank <= 10) AS top10_lists,
    count(*) FILTER (own <> 0) AS already_rated, avg(rank) AS mean_rank
FROM catalogue LEFT JOIN (FROM scores WHERE rank <= 100) USING (item_id) GROUP BY item_id
"""

LIST_CHANGES = f"""
WITH {STORE_AND_LOG},
old_model AS {correlation_sql("ratings", "users")},
new_model AS {correlation_sql("merged", "merged_users")},
old_lists AS (FROM {scores_sql("old_model", "ratings", "users")} WHERE rank <= 10),
new_lists AS (FROM {scores_sql("new_model", "merged", "merged_users")} WHERE rank <= 10)
SELECT user_id, item_id, o.rank AS old_rank, n.rank AS new_rank
FROM old_lists o FULL JOIN new_lists n USING (user_id, item_id) WHERE o.rank IS DISTINCT FROM n.rank
"""

HOLDOUT_METRICS = f"""
WITH {_TRAINING_MODEL},
scores AS {scores_sql("model", "early", "users")},
targets AS (FROM ratings ANTI JOIN early USING (user_id, item_id) WHERE rating >= 4),
candidates AS (
    SELECT 'correlation' AS method, user_id, item_id, own, score FROM scores
    UNION ALL
    SELECT 'popularity', user_id, item_id, own, count(*) FILTER (own <> 0) OVER (PARTITION BY item_id)
    FROM scores),
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY method, user_id ORDER BY round(score, 6) DESC, item_id) AS place
    FROM candidates WHERE own = 0),
per_user AS (
    SELECT method, user_id, count(*) AS wanted, count(*) FILTER (place <= 10) AS found,
        coalesce(1 / min(place) FILTER (place <= 10), 0) AS reciprocal
    FROM placed JOIN targets USING (user_id, item_id) GROUP BY ALL)
SELECT method, count(user_id) AS users, coalesce(sum(found), 0)::BIGINT AS hits,
    avg(found / 10) AS mean_precision, avg(found / wanted) AS mean_recall, avg(reciprocal) AS mrr
FROM (VALUES ('correlation'), ('popularity')) AS methods(method) LEFT JOIN per_user USING (method)
GROUP BY method
"""
