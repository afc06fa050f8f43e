"""Shared DuckDB SQL expressions and CTEs over views named after the input tables.

The ``*_sql`` modules define simple reference queries that tests compare with the Spark results.
"""

from ledger_spark.functions.cells import NULL_MARKERS

WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"
NULL_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)


def null_if_missing(column: str) -> str:
    """Build SQL that converts empty strings and null markers to null."""
    return f"CASE WHEN {column} NOT IN ('', {NULL_MARKERS_SQL}) THEN {column} END"


def claim_predicate(column: str) -> str:
    """Build SQL that checks whether the column contains a claim keyword."""
    return f"coalesce(regexp_matches(upper({column}), 'EVENTO|SINISTRO'), false)"


def strip_whitespace(column: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({column}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def normalize_number_text(column: str) -> str:
    """Build SQL that normalizes an amount to a castable numeric string, or null if invalid."""
    digits_pattern = "[0-9]+(_[0-9]+)*"
    normalized = f"replace(replace({strip_whitespace(column)}, '.', ''), ',', '.')"
    return f"""CASE
        WHEN regexp_full_match({strip_whitespace(column)}, '[0-9]+[.]?[0-9]*|[.][0-9]+') THEN {strip_whitespace(column)}
        WHEN contains({column}, ',') AND regexp_full_match({normalized},
            '[+-]?({digits_pattern}[.]?({digits_pattern})?|[.]{digits_pattern})([eE][+-]?{digits_pattern})?')
        THEN replace({normalized}, '_', '') END"""


def parse_money(column: str) -> str:
    """Build SQL that parses an amount as a decimal with two places, defaulting to 0."""
    return f"coalesce(TRY_CAST({normalize_number_text(column)} AS DECIMAL(17, 2)), 0)::DECIMAL(18, 2)"


def parse_double(column: str) -> str:
    """Build SQL that parses an amount as a double, defaulting to 0."""
    return f"coalesce(({normalize_number_text(column)})::DOUBLE, 0)"


def period_from_file_name(column: str) -> str:
    """Build SQL that extracts ``trimestre`` and ``ano`` as strings from a file name column."""
    extract_prefix = f"regexp_extract(upper({column}), '([0-9])T([0-9]{{4}})'"
    return f"nullif({extract_prefix}, 1), '') AS trimestre, nullif({extract_prefix}, 2), '') AS ano"


OPERATOR_NO = (
    "CASE WHEN regexp_full_match(reg_ans, ' *[0-9]{1,18} *') THEN reg_ans::BIGINT END"
)

LINES_CTE = f"""
tagged AS (SELECT *, {period_from_file_name("archive_name")} FROM statement_lines),
lines AS (
    SELECT * EXCLUDE (ano, trimestre),
        CASE WHEN trimestre BETWEEN '1' AND '4' THEN ano::INT END AS ano,
        CASE WHEN trimestre BETWEEN '1' AND '4' THEN trimestre::INT END AS trimestre,
        {OPERATOR_NO} AS operator_no,
        CASE WHEN regexp_full_match(cd_conta_contabil, '[0-9]+') THEN cd_conta_contabil END
            AS conta,
        {parse_money("vl_saldo_inicial")} AS opening,
        {parse_money("vl_saldo_final")} AS closing,
        {claim_predicate("descricao")} AS is_claim
    FROM tagged
),
filed AS (SELECT * FROM lines WHERE ano IS NOT NULL AND operator_no IS NOT NULL),
claims AS (SELECT *, closing AS amount FROM filed WHERE is_claim)"""

BALANCES_CTE = f"""{LINES_CTE},
balances AS (
    SELECT * FROM filed WHERE conta IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ano, trimestre, operator_no, conta ORDER BY received_at DESC, line_id DESC) = 1
),
leaves AS (
    SELECT * FROM balances b WHERE NOT EXISTS (
        SELECT 1 FROM balances o
        WHERE o.ano = b.ano AND o.trimestre = b.trimestre AND o.operator_no = b.operator_no
            AND o.conta <> b.conta AND starts_with(o.conta, b.conta))
),
totals AS (
    SELECT ano, trimestre, operator_no, sum(closing) AS total
    FROM balances WHERE is_claim GROUP BY ALL
)"""

REGISTRY_CTE = f"""
records AS (
    SELECT {OPERATOR_NO} AS operator_no, record_id, snapshot_date, email,
        {null_if_missing("cnpj")} AS cnpj, {null_if_missing("razao_social")} AS razao_social,
        {null_if_missing("modalidade")} AS modalidade, {null_if_missing("uf")} AS uf
    FROM operator_registry WHERE operator_no IS NOT NULL
),
newest_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY operator_no ORDER BY snapshot_date DESC, record_id DESC) = 1
)"""

LINKS_CTE = r"""
fetches AS (SELECT DISTINCT * FROM listing_pages),
current_fetches AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
anchors AS (
    SELECT fetch_id, url, fetched_at, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'),
        '(?i)<a(?:\s[^>]*?)?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1) AS quoted
    FROM fetches WHERE http_status = 200
),
hrefs AS (
    SELECT fetch_id, url, fetched_at, generate_subscripts(quoted, 1)::INT AS link_no,
        replace(trim(unnest(quoted), '"'''), '&amp;', '&') AS href
    FROM anchors
),
joined_hrefs AS (
    SELECT *, regexp_extract(CASE
        WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN ''
        WHEN starts_with(href, '//') THEN regexp_extract(url, '^[^/]*')
        WHEN starts_with(href, '/') THEN regexp_extract(url, '^[^/]*//[^/?#]*')
        WHEN starts_with(href, '?') THEN regexp_extract(url, '^[^?#]*')
        WHEN href = '' OR starts_with(href, '#') THEN regexp_extract(url, '^[^#]*')
        ELSE regexp_extract(url, '^[^?#]*/') END || href,
        '^([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(.*)', ['scheme', 'host', 'path', 'rest']) AS part
    FROM hrefs
),
fetch_links AS (
    SELECT fetch_id, url, fetched_at, link_no, href,
        CASE WHEN contains(part.host, '[') = contains(part.host, ']') THEN
            lower(part.scheme) || part.host || list_reduce(
                string_split(regexp_replace(part.path, '/[.][.]?$', '\0/'), '/'),
                lambda kept, segment: CASE segment WHEN '.' THEN kept
                    WHEN '..' THEN regexp_replace(kept, '/[^/]*$', '')
                    ELSE kept || '/' || segment END) || part.rest END AS target,
        CASE WHEN target IS NULL THEN 'other'
            WHEN contains(lower(href), '.zip') AND regexp_matches(href, '202[0-9]') THEN 'archive'
            WHEN ends_with(href, '/') AND href[1] NOT IN ('?', '/') AND href NOT IN ('../', './')
            THEN 'folder' ELSE 'other' END AS kind
    FROM joined_hrefs
),
links AS (SELECT * FROM fetch_links WHERE fetch_id IN (SELECT fetch_id FROM current_fetches))"""

CRAWL_CTE = f"""{LINKS_CTE},
seeds AS (
    SELECT portal_id, ano, regexp_extract(root_url, '^[^?#]*/') || ano || '/' AS url
    FROM (SELECT *, unnest([2025, 2024, 2023]) AS ano FROM portals)
),
visits AS (
    SELECT portal_id, ano, 0 AS depth, url FROM seeds
    UNION ALL
    SELECT portal_id, ano, 1, target FROM seeds JOIN links USING (url) WHERE kind = 'folder'
),
walk AS (
    SELECT portal_id, ano, depth, url AS page_url, target AS url
    FROM visits JOIN links USING (url) WHERE kind = 'archive'
),
found AS (SELECT DISTINCT portal_id, url, regexp_extract(url, '[^/]*$') AS file_name FROM walk),
picks AS (
    SELECT portal_id, row_number() OVER (PARTITION BY portal_id ORDER BY url DESC)::INT AS pick_no,
        url, file_name
    FROM found QUALIFY pick_no <= 3
)"""
