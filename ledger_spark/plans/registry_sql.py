"""DuckDB reference SQL for the operator registry queries."""

from ledger_spark.plans.terms_sql import (
    LINES_CTE,
    OPERATOR_NO,
    REGISTRY_CTE,
    null_if_missing,
)

_DIGITS = "regexp_replace(cnpj, '[./ -]', '', 'g')"
_TAX_ID = f"""CASE WHEN regexp_full_match({_DIGITS}, '[0-9]{{14}}')
    AND {_DIGITS} <> repeat({_DIGITS}[1], 14) THEN {_DIGITS} END"""

CURRENT_OPERATORS = f"""
WITH {REGISTRY_CTE},
entries AS (SELECT operator_no, min(snapshot_date) AS first_seen FROM records GROUP BY ALL)
SELECT operator_no, record_id, cnpj, razao_social, modalidade, uf, first_seen,
    snapshot_date AS last_seen, snapshot_date = max(snapshot_date) OVER () AS active
FROM newest_records JOIN entries USING (operator_no)
"""

OPERATOR_VERSIONS = f"""
WITH {REGISTRY_CTE},
kept AS (
    SELECT * FROM records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY operator_no, snapshot_date)
),
starts AS (
    SELECT *, row_number() OVER by_date AS place, count(*) OVER (PARTITION BY operator_no) AS places
    FROM kept WINDOW by_date AS (PARTITION BY operator_no ORDER BY snapshot_date)
    QUALIFY [razao_social, modalidade, uf]
        IS DISTINCT FROM lag([razao_social, modalidade, uf]) OVER by_date
)
SELECT operator_no, (row_number() OVER by_date)::INT AS version_no, razao_social, modalidade, uf,
    snapshot_date AS valid_from, lead(snapshot_date) OVER by_date AS valid_to,
    coalesce(lead(place) OVER by_date, places + 1) - place AS snapshots
FROM starts WINDOW by_date AS (PARTITION BY operator_no ORDER BY snapshot_date)
"""

VALIDATED_RECORDS = f"""
WITH numbered AS (
    SELECT *, {OPERATOR_NO} AS operator_no, {_TAX_ID} AS tax_id FROM operator_registry
),
summed AS (
    SELECT *,
        [list_sum([tax_id[n - i]::INT * (2 + i % 8) FOR i IN range(n)]) % 11 FOR n IN [12, 13]]
        AS remainders
    FROM numbered
)
SELECT record_id, operator_no,
    CASE WHEN {null_if_missing("cnpj")} IS NULL THEN 'missing' WHEN tax_id IS NULL THEN 'malformed'
        WHEN tax_id[13:] = array_to_string([if(r < 2, 0, 11 - r) FOR r IN remainders], '') THEN 'ok'
        ELSE 'bad_check' END AS cnpj_state,
    coalesce(trim({null_if_missing("razao_social")}, ' '), '') = '' AS nameless,
    EXISTS (
        SELECT 1 FROM numbered o
        WHERE o.operator_no = s.operator_no AND o.snapshot_date = s.snapshot_date
            AND (o.cnpj IS DISTINCT FROM s.cnpj OR o.razao_social IS DISTINCT FROM s.razao_social)
    ) AS conflicting
FROM summed s
"""

ENRICHED_CLAIMS = f"""
WITH {LINES_CTE}, {REGISTRY_CTE},
registered AS (
    SELECT ano, trimestre, r.*
    FROM (SELECT DISTINCT ano, trimestre, operator_no FROM claims)
    JOIN records r USING (operator_no)
    WHERE snapshot_date <= last_day(make_date(ano, trimestre * 3, 1))
    QUALIFY row_number() OVER (
        PARTITION BY ano, trimestre, operator_no ORDER BY snapshot_date DESC, record_id DESC) = 1
)
SELECT line_id, ano, trimestre, operator_no, amount, cnpj, razao_social, modalidade, uf,
    CASE WHEN record_id IS NOT NULL THEN 'matched'
        WHEN operator_no IN (SELECT operator_no FROM records) THEN 'later_only'
        ELSE 'unregistered' END AS registry_match
FROM claims LEFT JOIN registered USING (ano, trimestre, operator_no)
"""

UNREGISTERED_OPERATORS = f"""
WITH {LINES_CTE}, {REGISTRY_CTE}
SELECT operator_no, snapshot_date AS last_registered, count(*) AS claim_lines,
    count(DISTINCT (ano, trimestre)) AS periods, sum(amount) AS total
FROM claims LEFT JOIN newest_records USING (operator_no)
WHERE snapshot_date IS NULL OR snapshot_date < (SELECT max(snapshot_date) FROM operator_registry)
GROUP BY ALL
"""

OPERATOR_GROUPS = f"""
WITH RECURSIVE {REGISTRY_CTE},
held AS (
    SELECT operator_no, {_TAX_ID} AS identifier FROM records
    UNION
    SELECT operator_no, lower(trim(email, ' ')) FROM records WHERE contains(email, '@')
),
connected(operator_no, other) AS (
    SELECT operator_no, operator_no FROM records
    UNION
    SELECT c.operator_no, b.operator_no
    FROM connected c JOIN held a ON a.operator_no = c.other JOIN held b USING (identifier)
)
SELECT operator_no, min(other) AS group_no, count(*) AS group_size FROM connected GROUP BY ALL
"""
