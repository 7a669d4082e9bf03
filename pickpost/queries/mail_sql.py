"""DuckDB SQL equivalents of :mod:`pickpost.queries.mail`, run against the input tables."""


def _fields(table: str, separator: str) -> str:
    return f"(SELECT *, string_split(rtrim(line, {separator}), {separator}) AS f FROM {table})"


def _is_integer(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}')"


def utc_day(timestamp_expr: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp_expr})) AS DATE)"


# Join condition for search `s` and posting `p`. In a search's area codes, 'null' is a wildcard.
MATCH_CONDITION = """s.tdfk_cd = p.tdfk_cd AND s.area1_cd IN (p.area1_cd, 'null')
    AND s.area2_cd IN (p.area2_cd, 'null') AND s.sarea_cd IN (p.sarea_cd, 'null')"""

MAIL_FILES = f"""
recipient_status AS (
    SELECT *, CASE WHEN contains(line, 'management_id') THEN 'header' WHEN len(f) < 3 THEN 'short'
        WHEN {_is_integer("f[1]")} AND {_is_integer("f[3]")} THEN 'ok' ELSE 'bad_integer' END AS status
    FROM {_fields("recipient_lines", "','")}),
search_status AS (
    SELECT *, CASE WHEN len(f) < 7 THEN 'short'
        WHEN {_is_integer("trim(f[1], ' ')")} THEN 'ok' ELSE 'bad_integer' END AS status
    FROM {_fields("search_lines", "','")}),
posting_status AS (
    SELECT *, CASE WHEN len(f) < 7 THEN 'short' ELSE 'ok' END AS status
    FROM {_fields("posting_lines", "chr(9)")}),
recipients AS (
    SELECT line_id, TRY_CAST(f[1] AS BIGINT) AS usr_mgr_no, f[2] AS mail,
        TRY_CAST(f[3] AS BIGINT) AS mail_management_id
    FROM recipient_status WHERE status = 'ok'),
searches AS (
    SELECT line_id, saved_at, TRY_CAST(f[1] AS BIGINT) AS usr_mgr_no, f[2] AS knsk_mgr_no,
        f[3] AS kyub_flg, f[4] AS tdfk_cd, f[5] AS area1_cd, f[6] AS area2_cd, f[7] AS sarea_cd
    FROM search_status WHERE status = 'ok'),
postings AS (
    SELECT f[1] AS job_mgr_no, f[2] AS kyubo_sort, f[3] AS tdfk_cd, f[4] AS area1_cd,
        f[5] AS area2_cd, f[6] AS sarea_cd, f[7] AS gyo_name, posted_at, line_id
    FROM posting_status WHERE status = 'ok'),
standing AS (SELECT * FROM searches WHERE usr_mgr_no IN (SELECT usr_mgr_no FROM recipients))
"""

_MATCHES = f"recipients r JOIN searches s USING (usr_mgr_no) JOIN postings p ON {MATCH_CONDITION}"

_SEARCH_COLUMNS = """s.knsk_mgr_no AS ms_knsk_mgr_no, s.kyub_flg AS ms_kyub_flg,
    s.tdfk_cd AS ms_tdfk_cd, s.area1_cd AS ms_area1_cd, s.area2_cd AS ms_area2_cd,
    s.sarea_cd AS ms_sarea_cd"""

CHECKED_RECIPIENTS = f"""
WITH {MAIL_FILES}
SELECT line_id, status, r.* EXCLUDE (line_id)
FROM recipient_status LEFT JOIN recipients r USING (line_id)
"""

CHECKED_SEARCHES = f"""
WITH {MAIL_FILES}
SELECT line_id, status, s.* EXCLUDE (line_id, saved_at)
FROM search_status LEFT JOIN searches s USING (line_id)
"""

CHECKED_POSTINGS = f"""
WITH {MAIL_FILES}
SELECT line_id, status, p.* EXCLUDE (line_id, posted_at)
FROM posting_status LEFT JOIN postings p USING (line_id)
"""

_LATEST_POSTINGS = """SELECT * FROM postings QUALIFY
    row_number() OVER (PARTITION BY job_mgr_no ORDER BY posted_at DESC NULLS LAST, line_id DESC) = 1"""

CURRENT_JOBS = f"WITH {MAIL_FILES} {_LATEST_POSTINGS}"

JOB_VERSIONS = f"""
WITH {MAIL_FILES}
SELECT job_mgr_no, row_number() OVER in_time AS version, posted_at AS valid_from,
    lead(posted_at) OVER in_time AS valid_to, * EXCLUDE (job_mgr_no, posted_at)
FROM (FROM postings QUALIFY line_id = max(line_id) OVER (PARTITION BY job_mgr_no, posted_at))
WINDOW in_time AS (PARTITION BY job_mgr_no ORDER BY posted_at NULLS FIRST)
"""

RECIPIENT_SEARCHES = f"""
WITH {MAIL_FILES}
SELECT r.line_id AS recipient_line_id, s.line_id AS search_line_id, usr_mgr_no, mail,
    mail_management_id, {_SEARCH_COLUMNS}
FROM recipients r JOIN searches s USING (usr_mgr_no)
"""

WILDCARD_MATCHES = f"""
WITH {MAIL_FILES}
SELECT r.line_id AS recipient_line_id, s.line_id AS search_line_id, p.line_id AS posting_line_id,
    usr_mgr_no,
    row_number() OVER (PARTITION BY usr_mgr_no
        ORDER BY kyubo_sort DESC, job_mgr_no, gyo_name, p.line_id, s.line_id, r.line_id) AS rank,
    mail, mail_management_id, {_SEARCH_COLUMNS},
    job_mgr_no, kyubo_sort, p.area1_cd, p.area2_cd, p.sarea_cd, gyo_name
FROM {_MATCHES}
"""

DIGESTS = f"""
WITH {MAIL_FILES}
SELECT usr_mgr_no, count(*) AS entries,
    usr_mgr_no || ',' || string_agg(job_mgr_no || ' ' || gyo_name, chr(10)
        ORDER BY kyubo_sort DESC, job_mgr_no, gyo_name) AS digest
FROM {_MATCHES} GROUP BY usr_mgr_no
"""

CAPPED_MAILS = f"""
WITH {MAIL_FILES},
member_jobs AS (
    SELECT DISTINCT usr_mgr_no, job_mgr_no, kyubo_sort, gyo_name
    FROM searches s JOIN ({_LATEST_POSTINGS}) p ON {MATCH_CONDITION}),
bodies AS (
    SELECT usr_mgr_no, count(*) AS jobs,
        list(job_mgr_no || ' ' || gyo_name ORDER BY kyubo_sort DESC, job_mgr_no) AS entries
    FROM member_jobs GROUP BY usr_mgr_no)
SELECT usr_mgr_no, mail, jobs, array_to_string(entries[1:20], chr(10)) AS body
FROM (SELECT DISTINCT usr_mgr_no, mail FROM recipients WHERE contains(mail, '@'))
JOIN bodies USING (usr_mgr_no)
"""

DAILY_DIGESTS = f"""
WITH {MAIL_FILES},
sent AS (
    SELECT {utc_day("posted_at")} AS mail_date, usr_mgr_no, job_mgr_no, kyubo_sort, gyo_name
    FROM standing s JOIN postings p ON {MATCH_CONDITION}
    WHERE posted_at IS NOT NULL AND (saved_at IS NULL OR saved_at <= posted_at)
    QUALIFY row_number() OVER (PARTITION BY usr_mgr_no, job_mgr_no ORDER BY posted_at, p.line_id) = 1)
SELECT mail_date, usr_mgr_no, count(*) AS jobs,
    usr_mgr_no || ',' || string_agg(job_mgr_no || ' ' || gyo_name, chr(10)
        ORDER BY kyubo_sort DESC, job_mgr_no) AS digest
FROM sent GROUP BY mail_date, usr_mgr_no
"""

POSTING_REACH = f"""
WITH {MAIL_FILES},
flagged AS (SELECT *, usr_mgr_no IN (SELECT usr_mgr_no FROM recipients) AS mailable FROM searches)
SELECT job_mgr_no, count(DISTINCT s.line_id) AS searches, count(DISTINCT usr_mgr_no) AS members,
    count(DISTINCT usr_mgr_no) FILTER (mailable) AS recipients
FROM postings p LEFT JOIN flagged s ON {MATCH_CONDITION} GROUP BY job_mgr_no
"""

SEARCH_HIT_COUNTS = f"""
WITH {MAIL_FILES},
widened AS (
    SELECT line_id, step, tdfk_cd, if(step >= 3, 'null', area1_cd) AS area1_cd,
        if(step >= 2, 'null', area2_cd) AS area2_cd, if(step >= 1, 'null', sarea_cd) AS sarea_cd
    FROM searches, (VALUES (0), (1), (2), (3)) AS steps(step)),
hits AS (
    SELECT s.line_id, step, count(DISTINCT job_mgr_no) AS found
    FROM widened s JOIN postings p ON {MATCH_CONDITION} GROUP BY ALL)
SELECT line_id AS search_line_id, usr_mgr_no, coalesce(max(found) FILTER (step = 0), 0) AS jobs,
    min(step) AS widen_step, coalesce(arg_min(found, step), 0) AS widened_jobs
FROM searches LEFT JOIN hits USING (line_id) GROUP BY line_id, usr_mgr_no
"""

MEMBER_MAIL_STATUS = f"""
WITH {MAIL_FILES},
lines AS (
    SELECT usr_mgr_no, count(mail) AS subscriptions, count(tdfk_cd) AS searches
    FROM (FROM recipients UNION ALL BY NAME FROM searches) GROUP BY usr_mgr_no)
SELECT *, CASE WHEN subscriptions = 0 THEN 'not_recipient' WHEN searches = 0 THEN 'no_search'
    WHEN usr_mgr_no NOT IN (SELECT usr_mgr_no FROM searches SEMI JOIN postings USING (tdfk_cd))
        THEN 'no_posting_in_region'
    WHEN usr_mgr_no NOT IN (SELECT usr_mgr_no FROM searches s JOIN postings p ON {MATCH_CONDITION})
        THEN 'no_match'
    ELSE 'mailed' END AS status
FROM lines
"""

REDUNDANT_SEARCHES = f"""
WITH {MAIL_FILES},
covers AS (
    SELECT s.line_id AS cover, p.line_id, p.usr_mgr_no,
        (s.area1_cd, s.area2_cd, s.sarea_cd) <> (p.area1_cd, p.area2_cd, p.sarea_cd) AS wider
    FROM searches s JOIN searches p ON s.usr_mgr_no = p.usr_mgr_no AND {MATCH_CONDITION}),
redundant AS (SELECT line_id FROM covers WHERE wider OR cover < line_id)
SELECT line_id AS search_line_id, usr_mgr_no, min(cover) AS covered_by FROM covers
WHERE line_id IN (FROM redundant) AND cover NOT IN (FROM redundant) GROUP BY ALL
"""

AREA_SUPPLY_DEMAND = f"""
WITH {MAIL_FILES},
lines AS (
    SELECT * FROM (FROM postings UNION ALL BY NAME FROM searches),
        (VALUES (0), (1), (2), (3), (4)) AS levels(level)
    WHERE job_mgr_no IS NOT NULL OR NOT (level >= 2 AND area1_cd = 'null'
        OR level >= 3 AND area2_cd = 'null' OR level >= 4 AND sarea_cd = 'null'))
SELECT level, if(level >= 1, tdfk_cd, '*') AS tdfk_cd, if(level >= 2, area1_cd, '*') AS area1_cd,
    if(level >= 3, area2_cd, '*') AS area2_cd, if(level >= 4, sarea_cd, '*') AS sarea_cd,
    count(DISTINCT job_mgr_no) AS jobs, count(usr_mgr_no) AS searches,
    count(DISTINCT usr_mgr_no) AS members, members / nullif(jobs, 0) AS members_per_job
FROM lines GROUP BY 1, 2, 3, 4, 5
"""

MATCH_FUNNEL = f"""
WITH {MAIL_FILES},
triples AS (
    SELECT tdfk_cd, s.area1_cd IN (p.area1_cd, 'null') AS a, s.area2_cd IN (p.area2_cd, 'null') AS b,
        s.sarea_cd IN (p.sarea_cd, 'null') AS c
    FROM recipients JOIN searches s USING (usr_mgr_no) JOIN postings p USING (tdfk_cd))
SELECT tdfk_cd, count(a) AS region_matches, count(*) FILTER (a) AS after_area1,
    count(*) FILTER (a AND b) AS after_area2, count(*) FILTER (a AND b AND c) AS after_sarea
FROM (SELECT DISTINCT tdfk_cd FROM searches) LEFT JOIN triples USING (tdfk_cd) GROUP BY tdfk_cd
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE {MAIL_FILES},
holders AS (
    SELECT DISTINCT usr_mgr_no, translate(trim(mail, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM recipients WHERE contains(mail, '@')),
reached(usr_mgr_no, other) AS (
    SELECT usr_mgr_no, usr_mgr_no FROM recipients
    UNION
    SELECT r.usr_mgr_no, b.usr_mgr_no
    FROM reached r JOIN holders a ON a.usr_mgr_no = r.other JOIN holders b USING (address))
SELECT usr_mgr_no, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY usr_mgr_no
"""

_AREA_CORRELATION = f"""{MAIL_FILES},
searched AS (
    SELECT DISTINCT usr_mgr_no, [tdfk_cd, area1_cd] AS area FROM searches WHERE area1_cd <> 'null'),
areas AS (
    SELECT area, count(*)::DOUBLE AS k, (SELECT count(DISTINCT usr_mgr_no) FROM searches) AS n
    FROM searched GROUP BY area),
shared AS (
    SELECT a.area, b.area AS other, count(*) AS shared_members
    FROM searched a JOIN searched b USING (usr_mgr_no) GROUP BY ALL),
correlation AS (
    SELECT a.area, b.area AS other, coalesce(s.shared_members, 0) AS shared_members,
        coalesce((a.n * coalesce(s.shared_members, 0) - a.k * b.k)
            / nullif(sqrt(a.k * (a.n - a.k) * b.k * (b.n - b.k)), 0), 0) AS corr
    FROM areas a JOIN areas b ON a.area <> b.area
    LEFT JOIN shared s ON s.area = a.area AND s.other = b.area)
"""

RELATED_AREAS = f"""
WITH {_AREA_CORRELATION}
SELECT area[1] AS tdfk_cd, area[2] AS area1_cd,
    row_number() OVER (PARTITION BY area ORDER BY round(corr, 6) DESC, other) AS rank,
    other[1] AS related_tdfk_cd, other[2] AS related_area1_cd, shared_members, corr
FROM correlation WHERE round(corr, 6) > 0 QUALIFY rank <= 5
"""

SUGGESTED_JOBS = f"""
WITH {_AREA_CORRELATION},
offers AS (
    SELECT other, list(job_mgr_no ORDER BY sort_key DESC, job_mgr_no)[1:3] AS top_jobs
    FROM (SELECT [tdfk_cd, area1_cd] AS other, job_mgr_no, max(kyubo_sort) AS sort_key
        FROM postings GROUP BY ALL)
    GROUP BY other),
scored AS (
    SELECT usr_mgr_no, other, sum(corr) AS score
    FROM searched SEMI JOIN recipients USING (usr_mgr_no) JOIN correlation USING (area)
    GROUP BY ALL HAVING sum(shared_members) > 0)
SELECT c.usr_mgr_no, other[1] AS tdfk_cd, other[2] AS area1_cd, score, top_jobs
FROM scored c JOIN offers USING (other)
ANTI JOIN searched s ON s.usr_mgr_no = c.usr_mgr_no AND s.area = other
QUALIFY row_number() OVER (PARTITION BY c.usr_mgr_no ORDER BY round(score, 6) DESC, other) = 1
"""
