"""Batch DuckDB SQL queries that reproduce the final results of :mod:`pickpost.queries.streams`."""

from pickpost.queries.items_sql import correlation_sql
from pickpost.queries.mail_sql import MATCH_CONDITION, MAIL_FILES, utc_day
from pickpost.queries.recommendations_sql import scores_sql, top_100_sql
from pickpost.queries.store_sql import LATEST_WRITE, STORE_AND_LOG

LATEST_PUTS = (
    f"WITH {STORE_AND_LOG} SELECT * EXCLUDE (arrived_at) FROM puts {LATEST_WRITE}"
)

ITEM_TOTALS = f"""
WITH {STORE_AND_LOG}
SELECT item_id, count(*) FILTER (rating <> 0) AS raters, coalesce(sum(rating), 0) AS total,
    coalesce(sum(rating * rating), 0) AS total_sq
FROM catalogue LEFT JOIN merged USING (item_id) GROUP BY item_id
"""

RESCORED_LISTS = f"""
WITH {STORE_AND_LOG}, model AS {correlation_sql("ratings", "users")}
{top_100_sql(scores_sql("model", "merged", "writers"))}
"""

TRENDING_ITEMS = f"""
WITH {STORE_AND_LOG},
windows AS (
    SELECT to_timestamp((floor(epoch(written_at) / 21600) - back) * 21600) AS window_start, item_id,
        count(*) AS puts, avg(rating) AS mean_rating
    FROM puts, range(4) AS slides(back)
    WHERE rating > 0 AND epoch_us(arrived_at) - epoch_us(written_at) <= 24 * 3600e6 GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY puts DESC, item_id) AS rank,
    item_id, puts, mean_rating
FROM windows QUALIFY rank <= 10
"""

SESSIONS = f"""
WITH {STORE_AND_LOG},
paused AS (
    SELECT *, epoch_us(written_at) - epoch_us(lag(written_at) OVER (
        PARTITION BY user_id ORDER BY written_at)) > 30 * 60e6 AS opens
    FROM puts),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY written_at) AS sitting
    FROM paused)
SELECT user_id, min(written_at) AS first_at, max(written_at) AS last_at, count(*) AS puts,
    count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY user_id, sitting
"""

JOB_ALERTS = f"""
WITH {MAIL_FILES} SELECT DISTINCT usr_mgr_no, job_mgr_no FROM standing s JOIN postings p ON {MATCH_CONDITION}
"""

DAILY_TOP_JOBS = f"""
WITH {MAIL_FILES},
hits AS (
    SELECT usr_mgr_no, {utc_day("posted_at")} AS mail_date, job_mgr_no, max(kyubo_sort) AS sort_key
    FROM standing s JOIN postings p ON {MATCH_CONDITION} WHERE posted_at IS NOT NULL GROUP BY ALL)
SELECT usr_mgr_no, mail_date, count(*) AS jobs,
    list(job_mgr_no ORDER BY sort_key DESC, job_mgr_no)[1:5] AS top_jobs
FROM hits GROUP BY usr_mgr_no, mail_date
"""

FRESH_MATCHES = f"""
WITH {MAIL_FILES}
SELECT s.line_id AS search_line_id, p.line_id AS posting_line_id, usr_mgr_no, knsk_mgr_no, job_mgr_no
FROM searches s JOIN postings p ON {MATCH_CONDITION}
WHERE abs(epoch_us(posted_at) - epoch_us(saved_at)) <= 72 * 3600e6
"""
