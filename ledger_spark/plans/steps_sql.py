"""DuckDB reference queries for the pipeline steps that do not open archives."""

from ledger_spark.functions.headers import OFFICIAL_COLUMNS
from ledger_spark.plans.terms_sql import (
    LINKS_CTE,
    CRAWL_CTE,
    claim_predicate,
    null_if_missing,
    period_from_file_name,
    parse_double,
)

DATED_ARCHIVES = """
SELECT portal_id, file_name, modified_at FROM landing_files
WHERE ends_with(lower(file_name), '.zip') AND regexp_matches(upper(file_name), '[0-9]T[0-9]{4}')
"""

NAME_PERIODS = f"SELECT portal_id, file_name, {period_from_file_name('file_name')} FROM landing_files"

LINES_WITH_NULLS = f"""
SELECT * REPLACE ({", ".join(f"{null_if_missing(name)} AS {name}" for name in OFFICIAL_COLUMNS.values())})
FROM statement_lines
"""

KEYWORD_LINES = f"SELECT * FROM statement_lines WHERE {claim_predicate('descricao')}"

BALANCE_NUMBERS = f"""
SELECT line_id, vl_saldo_inicial, vl_saldo_final, {parse_double("vl_saldo_inicial")} AS opening,
    {parse_double("vl_saldo_final")} AS closing
FROM statement_lines
"""

YEAR_FOLDERS = f"WITH {CRAWL_CTE} SELECT * FROM seeds"

RESOLVED_HREFS = f"WITH {LINKS_CTE} SELECT DISTINCT url, href, target FROM links"

ARCHIVE_LINKS = f"WITH {LINKS_CTE} SELECT url, link_no, href, target FROM links WHERE kind = 'archive'"

FOLDER_LINKS = f"WITH {LINKS_CTE} SELECT url, link_no, href, target FROM links WHERE kind = 'folder'"

PAGE_VISITS = f"""
WITH {CRAWL_CTE}
SELECT portal_id, ano, depth, url AS page_url,
    (SELECT count(*) FROM links l WHERE l.url = v.url AND kind = 'archive')::INT AS archive_links
FROM visits v JOIN current_fetches USING (url) WHERE http_status = 200 AND html IS NOT NULL
"""

DISTINCT_CANDIDATES = f"WITH {CRAWL_CTE} SELECT portal_id, url FROM found"

TARGET_PATHS = (
    f"WITH {CRAWL_CTE} SELECT *, 'data/raw/' || file_name AS target_path FROM found"
)

PENDING_FILES = f"""
{TARGET_PATHS} ANTI JOIN landing_files USING (portal_id, file_name) WHERE file_name <> ''
"""
