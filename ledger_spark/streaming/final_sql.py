"""DuckDB reference queries for the streaming output tables after all input is processed."""

from ledger_spark.plans.terms_sql import (
    BALANCES_CTE,
    LINES_CTE,
    LINKS_CTE,
    REGISTRY_CTE,
)

DISTINCT_CLAIMS = f"""
WITH {LINES_CTE}
SELECT DISTINCT line_id, received_at, ano, trimestre, operator_no, descricao, closing AS amount
FROM lines WHERE is_claim AND ano IS NOT NULL
"""

TOTALS_BY_STATE = f"""
WITH {LINES_CTE}, {REGISTRY_CTE}
SELECT ano, trimestre, coalesce(upper(trim(uf, ' ')), 'UNKNOWN') AS uf, count(*) AS claim_lines,
    sum(amount) AS total, max(received_at) AS last_received_at
FROM claims LEFT JOIN newest_records USING (operator_no) GROUP BY ALL
"""

RESTATED_TOTALS = f"""
WITH {BALANCES_CTE}
SELECT ano, trimestre, operator_no, count(*) AS accounts,
    count(*) FILTER (is_claim) AS claim_accounts,
    sum(if(is_claim, closing, 0)) AS total
FROM balances GROUP BY ALL
"""

DELIVERIES = f"""
WITH {LINES_CTE},
paused AS (
    SELECT *, received_at > lag(received_at) OVER in_time + INTERVAL 30 MINUTE AS after_pause
    FROM lines WHERE operator_no IS NOT NULL
    WINDOW in_time AS (PARTITION BY operator_no ORDER BY received_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_time AS delivery
    FROM paused WINDOW in_time AS (PARTITION BY operator_no ORDER BY received_at)
)
SELECT operator_no, min(received_at) AS started_at, max(received_at) AS ended_at,
    count(*) AS line_count, count(*) FILTER (is_claim) AS claim_lines
FROM numbered GROUP BY operator_no, delivery
"""

ARCHIVE_SIGHTINGS = f"""
WITH {LINKS_CTE}
SELECT target, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    first(url ORDER BY fetched_at, url) AS first_page
FROM fetch_links WHERE kind = 'archive' GROUP BY ALL
"""

FETCH_HEALTH = """
SELECT lower(regexp_extract(url, '://([^/]*)', 1)) AS host,
    to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (http_status = 200) AS ok_fetches,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    count(*) FILTER (http_status <> 200) AS error_fetches,
    (unanswered + error_fetches) / count(*) AS failure_rate
FROM (SELECT DISTINCT * FROM listing_pages) GROUP BY 1, 2
"""
