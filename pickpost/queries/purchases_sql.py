"""DuckDB SQL equivalents of :mod:`pickpost.queries.purchases`, computed with dense matrices."""

from pickpost.queries.items_sql import NEIGHBOURS, correlation_sql
from pickpost.queries.recommendations_sql import scores_sql, top_100_sql


def _model_sql(item_col: str) -> str:
    """Build the ratings and model CTEs, using ``item_col`` from the part table as the item ID."""
    return f"""
catalogue AS (SELECT DISTINCT {item_col} AS item_id FROM part WHERE item_id::TEXT <> ''),
users AS (SELECT DISTINCT o_custkey AS user_id FROM orders WHERE o_custkey IS NOT NULL),
ratings AS (
    SELECT o_custkey AS user_id, {item_col} AS item_id, sum(l_quantity) AS rating
    FROM lineitem JOIN orders ON o_orderkey = l_orderkey JOIN part ON p_partkey = l_partkey
    WHERE o_custkey IS NOT NULL AND isfinite(l_quantity) GROUP BY ALL),
model AS {correlation_sql("ratings", "users")}
"""


_TOP_100 = top_100_sql(scores_sql("model", "ratings", "users"))

PURCHASE_LISTS = f"WITH {_model_sql('p_partkey')} {_TOP_100}"

SIMILAR_PARTS = f"WITH {_model_sql('p_partkey')} {NEIGHBOURS}"

BRAND_LISTS = f"WITH {_model_sql('p_brand')} FROM ({_TOP_100}) WHERE rank <= 10"
