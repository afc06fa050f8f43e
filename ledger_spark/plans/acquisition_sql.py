"""DuckDB SQL equivalents of the acquisition queries."""

from ledger_spark.plans.terms_sql import CRAWL_CTE

_DOWNLOADS_CTE = f"""{CRAWL_CTE},
wanted AS (
    SELECT * FROM picks
    UNION ALL
    SELECT portal_id, 4, registry_url, regexp_extract(registry_url, '[^/]*$')
    FROM portals SEMI JOIN picks USING (portal_id)
),
tried AS (
    SELECT w.*, r.http_status, r.broke_off, r.file_bytes, l.file_name IS NOT NULL AS landed
    FROM wanted w LEFT JOIN file_responses r ON r.url = w.url
    LEFT JOIN landing_files l ON l.portal_id = w.portal_id AND l.file_name = w.file_name
),
decided AS (
    SELECT *, CASE
        WHEN file_name = '' OR landed OR EXISTS (
            SELECT 1 FROM tried e WHERE e.portal_id = t.portal_id AND e.file_name = t.file_name
                AND e.pick_no < t.pick_no AND e.http_status = 200) THEN 'present'
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
        WHEN broke_off THEN 'partial' ELSE 'downloaded' END AS outcome
    FROM tried t
),
downloads AS (
    SELECT portal_id, pick_no, url, file_name, outcome,
        CASE WHEN outcome IN ('partial', 'downloaded') THEN coalesce(octet_length(file_bytes), 0)
            ELSE 0 END AS bytes_written,
        bool_or(pick_no = 4 AND outcome IN ('present', 'downloaded'))
            OVER (PARTITION BY portal_id) AS run_ok
    FROM decided
)"""

DOWNLOAD_PLAN = f"""
WITH {_DOWNLOADS_CTE}
SELECT *, 'data/raw/' || file_name AS target_path, pick_no = 4 AS required
FROM wanted ANTI JOIN landing_files USING (portal_id, file_name) WHERE file_name <> ''
QUALIFY row_number() OVER (PARTITION BY portal_id, file_name ORDER BY pick_no) = 1
"""

DOWNLOAD_OUTCOMES = f"WITH {_DOWNLOADS_CTE} SELECT * FROM downloads"

ACQUISITION_RUNS = f"""
WITH {_DOWNLOADS_CTE},
met AS (
    SELECT portal_id, count(url) AS candidates, count(DISTINCT url) AS distinct_candidates
    FROM portals LEFT JOIN walk USING (portal_id) GROUP BY ALL
)
SELECT portal_id,
    CASE WHEN candidates = 0 THEN 'no_archives' WHEN bool_and(run_ok) THEN 'ok'
        ELSE 'registry_failed' END AS run_status,
    candidates, distinct_candidates, least(distinct_candidates, 3) AS selected,
    count(*) FILTER (outcome = 'downloaded') AS downloaded,
    count(*) FILTER (outcome = 'present') AS already_present,
    count(*) FILTER (outcome IN ('failed', 'partial')) AS lost
FROM met LEFT JOIN downloads USING (portal_id) GROUP BY portal_id, candidates, distinct_candidates
"""

MISSING_ARCHIVES = f"""
WITH {CRAWL_CTE}
SELECT portal_id, file_name, max(url) AS url, count(*) AS sources,
    'data/raw/' || file_name AS target_path
FROM found ANTI JOIN landing_files USING (portal_id, file_name) WHERE file_name <> ''
GROUP BY portal_id, file_name
"""

REMOTE_COMPARISON = f"""
WITH {CRAWL_CTE},
offered AS (SELECT portal_id, file_name, max(url) AS url FROM found GROUP BY ALL)
SELECT portal_id, file_name, o.url,
    CASE WHEN r.file_bytes IS NULL THEN 'unknown' WHEN r.file_bytes = l.file_bytes THEN 'same'
        WHEN starts_with(hex(r.file_bytes), hex(l.file_bytes)) THEN 'truncated'
        ELSE 'changed' END AS verdict,
    octet_length(l.file_bytes) AS landed_bytes, octet_length(r.file_bytes) AS remote_bytes
FROM landing_files l JOIN offered o USING (portal_id, file_name)
LEFT JOIN file_responses r ON r.url = o.url AND r.http_status = 200 AND NOT r.broke_off
"""
