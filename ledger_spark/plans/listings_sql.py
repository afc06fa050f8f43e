"""DuckDB reference SQL for the fetch log queries."""

from ledger_spark.plans.terms_sql import LINKS_CTE, CRAWL_CTE

_PAGE_STATE = """CASE WHEN c.url IS NULL THEN 'unfetched'
    WHEN c.http_status IS NULL THEN 'no_answer'
    WHEN c.http_status = 200 THEN 'ok' ELSE 'error' END"""

PAGE_LINKS = f"WITH {LINKS_CTE} SELECT url, link_no, href, target, kind FROM links"

YEAR_FOLDER_STATES = f"""
WITH {CRAWL_CTE}
SELECT portal_id, ano, s.url, fetched_at, http_status, {_PAGE_STATE} AS page_state
FROM seeds s LEFT JOIN current_fetches c ON c.url = s.url
"""

CANDIDATE_ARCHIVES = f"WITH {CRAWL_CTE} SELECT * FROM walk"

GREATEST_URLS = f"WITH {CRAWL_CTE} SELECT * FROM picks"

LATEST_PERIODS = f"""
WITH {CRAWL_CTE},
named AS (
    SELECT *, regexp_extract(upper(file_name), '[0-9]T[0-9]{{4}}') AS tag
    FROM found LEFT JOIN picks USING (portal_id, url, file_name)
    WHERE ends_with(lower(file_name), '.zip') AND tag[1] BETWEEN '1' AND '4'
),
periods AS (
    SELECT portal_id, tag[3:]::INT AS ano, tag[1]::INT AS trimestre, max(url) AS url,
        count(*) AS versions, count(pick_no) = 0 AS missed_by_url_order
    FROM named GROUP BY ALL
)
SELECT portal_id,
    row_number() OVER (PARTITION BY portal_id ORDER BY ano DESC, trimestre DESC)::INT AS recency,
    * EXCLUDE (portal_id)
FROM periods QUALIFY recency <= 3
"""

REACHABLE_ARCHIVES = f"""
WITH RECURSIVE {CRAWL_CTE},
reached(portal_id, url, depth) USING KEY (portal_id, url) AS (
    SELECT portal_id, root_url, 0 FROM portals
    UNION ALL
    SELECT DISTINCT r.portal_id, l.target, r.depth + 1
    FROM reached r JOIN links l ON l.url = r.url AND l.kind = 'folder'
    ANTI JOIN recurring.reached known ON known.portal_id = r.portal_id AND known.url = l.target
)
SELECT r.portal_id, l.target AS url, r.depth, r.url AS page_url, f.url IS NOT NULL AS found_by_walk
FROM reached r JOIN links l ON l.url = r.url AND l.kind = 'archive'
LEFT JOIN found f ON f.portal_id = r.portal_id AND f.url = l.target
QUALIFY row_number() OVER (PARTITION BY r.portal_id, l.target ORDER BY r.depth, r.url) = 1
"""

DEAD_FOLDERS = f"""
WITH {LINKS_CTE},
linked AS (
    SELECT target, count(DISTINCT url) AS linking_pages
    FROM links WHERE kind = 'folder' GROUP BY ALL
)
SELECT target, {_PAGE_STATE} AS reason, c.http_status, linking_pages,
    (SELECT max(fetched_at) FROM fetches f WHERE f.url = target AND f.http_status = 200)
        AS last_ok_at
FROM linked LEFT JOIN current_fetches c ON c.url = target
WHERE c.http_status IS DISTINCT FROM 200
"""

LISTING_CHANGES = f"""
WITH {LINKS_CTE},
pairs AS (
    SELECT fetch_id, url, fetched_at,
        lag(fetch_id) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS previous_fetch_id
    FROM fetches WHERE http_status = 200 AND html IS NOT NULL QUALIFY previous_fetch_id IS NOT NULL
),
shown AS (SELECT DISTINCT fetch_id, target FROM fetch_links WHERE kind = 'archive'),
sides AS (
    SELECT p.*, target, 'added' AS change_kind FROM pairs p JOIN shown s ON s.fetch_id = p.fetch_id
    UNION ALL
    SELECT p.*, target, 'removed' FROM pairs p JOIN shown s ON s.fetch_id = p.previous_fetch_id
)
SELECT fetch_id, target, url, fetched_at, previous_fetch_id, change_kind
FROM sides QUALIFY count(*) OVER (PARTITION BY fetch_id, target) = 1
"""
