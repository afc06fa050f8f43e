"""DuckDB reference SQL for the statement line queries."""

from ledger_spark.plans.terms_sql import (
    BALANCES_CTE,
    LINES_CTE,
    NULL_MARKERS_SQL,
    WHITE_SPACE,
    claim_predicate,
    null_if_missing,
    parse_money,
    parse_double,
    normalize_number_text,
    strip_whitespace,
)

_IS_PARSEABLE = f"({normalize_number_text('vl_saldo_final')}) IS NOT NULL"

PARSED_AMOUNTS = f"""
SELECT line_id,
    CASE WHEN {null_if_missing("vl_saldo_final")} IS NULL THEN 'missing' WHEN NOT {_IS_PARSEABLE} THEN 'invalid'
        WHEN contains(vl_saldo_final, ',') THEN 'comma' ELSE 'plain' END AS form,
    {parse_double("vl_saldo_final")} AS valor, {parse_money("vl_saldo_final")} AS money
FROM statement_lines
"""

CLAIM_LINES = f"""
WITH {LINES_CTE}
SELECT line_id, trimestre, ano, {null_if_missing("data_contabil")} AS data_contabil,
    {null_if_missing("reg_ans")} AS reg_ans, {null_if_missing("cd_conta_contabil")} AS conta, descricao,
    {parse_double("vl_saldo_final")} AS valor
FROM tagged WHERE ano IS NOT NULL AND {claim_predicate("descricao")}
"""

VALIDATED_LINES = f"""
WITH {LINES_CTE},
typed AS (
    SELECT DISTINCT line_id, ano, trimestre, operator_no, conta, descricao,
        CASE WHEN regexp_full_match(
            data_contabil, '(19|20)[0-9]{{2}}(-[0-9]{{2}}){{2}}( 00:00:00)?')
                THEN try_strptime(data_contabil[:10], '%Y-%m-%d')
            WHEN regexp_full_match(data_contabil, '([0-9]{{2}}/){{2}}(19|20)[0-9]{{2}}')
                THEN try_strptime(data_contabil, '%d/%m/%Y') END::DATE AS booked,
        CASE WHEN {_IS_PARSEABLE} THEN closing END AS valor
    FROM lines
)
SELECT line_id, ano, trimestre, operator_no, conta, booked AS data_contabil, valor,
    concat_ws(',',
        CASE WHEN ano IS NULL THEN 'no_period' END,
        CASE WHEN operator_no IS NULL THEN 'bad_operator' END,
        CASE WHEN conta IS NULL THEN 'bad_account' END,
        CASE WHEN {null_if_missing("descricao")} IS NULL THEN 'no_description' END,
        CASE WHEN booked IS NULL THEN 'bad_date' END,
        CASE WHEN year(booked) <> ano OR quarter(booked) <> trimestre
            THEN 'date_outside_period' END,
        CASE WHEN valor IS NULL THEN 'bad_amount' END) AS problems,
    problems = '' AS accepted
FROM typed
"""

CURRENT_BALANCES = f"""
WITH {BALANCES_CTE}
SELECT ano, trimestre, operator_no, conta, line_id, received_at, {null_if_missing("descricao")} AS descricao,
    opening, closing
FROM balances
"""

MISSING_CELLS = f"""
SELECT archive_name, column_name, count(*) FILTER (cell IS NULL) AS null_cells,
    count(*) FILTER (cell = '') AS empty_cells,
    count(*) FILTER (cell IN ({NULL_MARKERS_SQL})) AS marker_cells,
    count({null_if_missing("cell")}) AS filled_cells
FROM statement_lines UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    data_contabil, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial, vl_saldo_final))
GROUP BY ALL
"""

DUPLICATE_LINES = f"""
WITH {LINES_CTE}
SELECT min(line_id) AS first_line_id, archive_name, count(*) AS copies,
    count(DISTINCT line_id) AS distinct_lines, copies - distinct_lines AS redeliveries,
    sum(closing) - min(closing) AS excess_amount, bool_or(is_claim) AS is_claim
FROM lines
GROUP BY archive_name, data_contabil, reg_ans, cd_conta_contabil, descricao, vl_saldo_inicial,
    vl_saldo_final
HAVING copies > 1
"""

AMOUNT_FORMATS = f"""
WITH {LINES_CTE},
written AS (SELECT *, {strip_whitespace("vl_saldo_final")} AS cell FROM claims)
SELECT ano, trimestre,
    CASE WHEN {null_if_missing("vl_saldo_final")} IS NULL THEN 'missing'
        WHEN regexp_full_match(cell, '-?[0-9]{{1,3}}([.][0-9]{{3}})+') THEN 'dotted'
        WHEN cell LIKE '%,%.%' THEN 'english'
        WHEN regexp_full_match(cell, '[+-]([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN 'signed'
        WHEN {_IS_PARSEABLE} THEN 'ok'
        WHEN regexp_matches(cell, '[0-9]') THEN 'decorated' ELSE 'junk' END AS category,
    count(*) AS claim_lines, count(DISTINCT operator_no) AS operators, sum(amount) AS total
FROM written GROUP BY ALL
"""

REPAIRED_DESCRIPTIONS = rf"""
WITH wordings AS (
    SELECT descricao, count(*) AS line_count,
        CASE WHEN regexp_full_match(descricao, '[\x00-\xFF]*[\x80-\xFF][\x00-\xFF]*') THEN
            try(decode(unhex(array_to_string(
                [printf('%02X', unicode(letter)) FOR letter IN string_split(descricao, '')], ''))))
        END AS reread
    FROM statement_lines WHERE {null_if_missing("descricao")} IS NOT NULL GROUP BY descricao
)
SELECT descricao,
    trim(regexp_replace(
        nfc_normalize(coalesce(reread, descricao)), '{WHITE_SPACE}+', ' ', 'g'), ' ')
        AS repaired,
    reread IS NOT NULL AS was_garbled, line_count
FROM wordings
"""

RESTATED_BALANCES = f"""
WITH {LINES_CTE}
SELECT ano, trimestre, operator_no, conta,
    first(archive_name ORDER BY received_at, line_id) AS first_archive,
    last(archive_name ORDER BY received_at, line_id) AS latest_archive,
    first(closing ORDER BY received_at, line_id) AS first_closing,
    last(closing ORDER BY received_at, line_id) AS latest_closing,
    (latest_closing - first_closing)::DECIMAL(38, 2) AS difference,
    count(DISTINCT archive_name) AS versions
FROM filed WHERE conta IS NOT NULL GROUP BY ano, trimestre, operator_no, conta
HAVING first_archive <> latest_archive AND first_closing <> latest_closing
"""

CONTINUITY_BREAKS = f"""
WITH {BALANCES_CTE}
SELECT b.ano, b.trimestre, b.operator_no, b.conta, b.opening,
    CASE WHEN b.trimestre = 1 AND b.conta[1] IN ('3', '4') THEN 0 ELSE a.closing END AS expected,
    (b.opening - expected)::DECIMAL(38, 2) AS difference
FROM balances a JOIN balances b ON a.operator_no = b.operator_no AND a.conta = b.conta
    AND a.ano * 4 + a.trimestre + 1 = b.ano * 4 + b.trimestre
WHERE difference <> 0
"""

RECONCILED_SUBTOTALS = f"""
WITH {BALANCES_CTE}
SELECT ano, trimestre, operator_no, b.conta, b.closing AS reported, count(*) AS leaves,
    sum(l.closing) AS leaf_total, reported - leaf_total AS difference, difference = 0 AS balanced
FROM balances b JOIN leaves l USING (ano, trimestre, operator_no)
WHERE l.conta <> b.conta AND starts_with(l.conta, b.conta)
GROUP BY ano, trimestre, operator_no, b.conta, b.closing
"""

FILING_GAPS = f"""
WITH {LINES_CTE},
filings AS (SELECT DISTINCT operator_no, ano * 4 + trimestre - 1 AS n FROM filed),
gaps AS (
    SELECT operator_no, n + 1 AS low, lead(n) OVER (PARTITION BY operator_no ORDER BY n) - 1 AS high
    FROM filings
)
SELECT operator_no, low // 4 AS from_ano, low % 4 + 1 AS from_trimestre, high // 4 AS to_ano,
    high % 4 + 1 AS to_trimestre, high - low + 1 AS quarters
FROM gaps WHERE high >= low
"""
