"""DuckDB reference SQL for the reports with exact results."""

from ledger_spark.plans.registry_sql import OPERATOR_GROUPS
from ledger_spark.plans.terms_sql import (
    BALANCES_CTE,
    LINES_CTE,
    REGISTRY_CTE,
    claim_predicate,
    null_if_missing,
)

_POSTINGS_CTE = """
postings AS (
    SELECT conta, arg_max(account_code, length(account_code)) AS account_code
    FROM (SELECT DISTINCT conta FROM lines) JOIN account_chart ON starts_with(conta, account_code)
    GROUP BY conta
)"""


def _trigrams(text: str) -> str:
    normalized = (
        f"trim(regexp_replace(lower(strip_accents({text})), '[^a-z0-9]+', ' ', 'g'))"
    )
    return f"[list_distinct([t[i:i + 2] FOR i IN range(1, length(t) - 1)]) FOR t IN [{normalized}]][1]"


ACCOUNT_ROLLUP = f"""
WITH RECURSIVE {BALANCES_CTE}, {_POSTINGS_CTE},
lineage(account_code, ancestor) AS (
    SELECT account_code, account_code FROM account_chart
    UNION
    SELECT l.account_code, c.parent_code
    FROM lineage l JOIN account_chart c ON c.account_code = ancestor
)
SELECT ano, trimestre, c.account_code, title, count(*) AS leaves,
    count(DISTINCT operator_no) AS operators, sum(closing) AS total
FROM leaves JOIN postings USING (conta) JOIN lineage USING (account_code)
JOIN account_chart c ON c.account_code = ancestor
GROUP BY ALL
"""

KEYWORD_COVERAGE = f"""
WITH {LINES_CTE}, {_POSTINGS_CTE},
titles AS (SELECT account_code, {claim_predicate("title")} AS title_matches FROM account_chart)
SELECT account_code, title_matches, count(line_id) AS line_count,
    count(*) FILTER (is_claim) AS matched_lines,
    count(*) FILTER (is_claim <> title_matches) AS disagreeing_lines,
    coalesce(sum(closing) FILTER (is_claim <> title_matches), 0) AS disagreeing_amount
FROM titles LEFT JOIN (lines JOIN postings USING (conta)) USING (account_code) GROUP BY ALL
"""

NEAREST_TITLES = f"""
WITH wordings AS (
    SELECT descricao, {_trigrams("descricao")} AS grams
    FROM (SELECT DISTINCT descricao FROM statement_lines WHERE {null_if_missing("descricao")} IS NOT NULL)
),
titles AS (SELECT account_code, {_trigrams("title")} AS grams FROM account_chart),
best AS (
    SELECT descricao, account_code, count(*) / (w.size + t.size - count(*)) AS similarity
    FROM (SELECT descricao, len(grams) AS size, unnest(grams) AS gram FROM wordings) w
    JOIN (SELECT account_code, len(grams) AS size, unnest(grams) AS gram FROM titles) t USING (gram)
    GROUP BY descricao, account_code, w.size, t.size HAVING similarity >= 0.6::DOUBLE
    QUALIFY row_number() OVER (PARTITION BY descricao ORDER BY similarity DESC, account_code) = 1
)
SELECT descricao, account_code, similarity FROM wordings LEFT JOIN best USING (descricao)
"""

CLAIMS_PER_FILING = f"""
WITH {LINES_CTE}
SELECT ano, trimestre, operator_no, count(*) AS claim_lines,
    count(*) FILTER (amount = 0) AS zero_lines,
    count(*) FILTER (amount < 0) AS negative_lines, sum(amount) AS total, max(amount) AS largest
FROM claims GROUP BY ALL
"""

NET_CLAIMS = f"""
WITH {BALANCES_CTE},
so_far AS (
    SELECT ano, trimestre, operator_no, sum(closing) AS year_to_date
    FROM leaves WHERE is_claim AND conta[1] = '4' GROUP BY ALL
),
alone AS (
    SELECT s.*, s.year_to_date - if(s.trimestre = 1, 0, b.year_to_date) AS quarter_amount
    FROM so_far s LEFT JOIN so_far b
        ON b.operator_no = s.operator_no AND b.ano = s.ano AND b.trimestre = s.trimestre - 1
)
SELECT a.*, a.quarter_amount - b.quarter_amount AS change_on_year
FROM alone a LEFT JOIN alone b
    ON b.operator_no = a.operator_no AND b.ano = a.ano - 1 AND b.trimestre = a.trimestre
"""

CLAIMS_BY_STATE_AND_TYPE = f"""
WITH {BALANCES_CTE}, {REGISTRY_CTE},
placed AS (
    SELECT ano, trimestre, total, coalesce(upper(trim(uf, ' ')), 'UNKNOWN') AS state,
        coalesce(modalidade, 'UNKNOWN') AS kind
    FROM totals LEFT JOIN newest_records USING (operator_no)
)
SELECT ano, trimestre, ['both', 'state', 'kind', 'all'][grouping(state, kind) + 1] AS breakdown,
    coalesce(state, 'ALL') AS uf, coalesce(kind, 'ALL') AS modalidade, count(*) AS operators,
    sum(total) AS total, avg(placed.total) AS mean_per_operator
FROM placed GROUP BY ano, trimestre, CUBE (state, kind)
"""

LARGEST_OPERATORS = f"""
WITH {BALANCES_CTE}
SELECT ano, trimestre, (row_number() OVER ranking)::INT AS rank_no, operator_no, total,
    total / nullif(sum(total) OVER market, 0) AS share,
    sum(total) OVER ranking / nullif(sum(total) OVER market, 0) AS cumulative_share
FROM totals
WINDOW market AS (PARTITION BY ano, trimestre),
    ranking AS (PARTITION BY ano, trimestre ORDER BY total DESC, operator_no)
QUALIFY rank_no <= 10
"""

GROWTH_LEADERS = f"""
WITH {BALANCES_CTE},
compared AS (
    SELECT t.*, b.total AS previous_total, ((t.total - b.total) * 100) / (b.total * 100) AS growth
    FROM totals t JOIN totals b
        ON b.operator_no = t.operator_no AND b.ano = t.ano - 1 AND b.trimestre = t.trimestre
    WHERE b.total > 0
)
SELECT ano, trimestre,
    row_number() OVER (PARTITION BY ano, trimestre ORDER BY growth DESC, operator_no)::INT
        AS rank_no,
    operator_no, previous_total, total, growth
FROM compared QUALIFY rank_no <= 10
"""

LATEST_QUARTERS = f"""
WITH {BALANCES_CTE},
recent AS (
    SELECT *, dense_rank() OVER (ORDER BY ano DESC, trimestre DESC) AS age,
        total * count(*) OVER market > sum(total) OVER market AS above_mean
    FROM totals WINDOW market AS (PARTITION BY ano, trimestre) QUALIFY age <= 3
)
SELECT operator_no, max(total) FILTER (age = 1) AS latest_total,
    max(total) FILTER (age = 2) AS second_total, max(total) FILTER (age = 3) AS third_total,
    avg(total) AS mean_total, stddev_samp(total) AS stddev_total,
    count(*) FILTER (above_mean)::INT AS quarters_above_mean
FROM recent GROUP BY ALL
"""

LOSS_RATIOS = f"""
WITH {BALANCES_CTE},
filings AS (
    SELECT ano, trimestre, operator_no, sum(if(conta[:2] = '41', closing, 0)) AS care_costs,
        sum(if(conta[:2] = '31', closing, 0)) AS premiums
    FROM leaves WHERE conta[:2] IN ('31', '41') GROUP BY ALL
)
SELECT *, CASE WHEN premiums > 0 THEN care_costs / premiums END AS loss_ratio,
    sum(care_costs) FILTER (premiums > 0) OVER market
        / sum(premiums) FILTER (premiums > 0) OVER market AS market_ratio
FROM filings WINDOW market AS (PARTITION BY ano, trimestre)
"""

CLAIM_OUTLIERS = f"""
WITH {BALANCES_CTE},
centred AS (
    SELECT *, (total * 100)::DOUBLE AS cents, median(cents) OVER own AS middle
    FROM totals WINDOW own AS (PARTITION BY operator_no) QUALIFY count(*) OVER own >= 5
),
measured AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY operator_no) AS usual FROM centred
)
SELECT operator_no, ano, trimestre, total, middle / 100 AS median_total, usual / 100 AS spread,
    (cents - middle) / usual AS score
FROM measured WHERE usual > 0 AND abs(cents - middle) > 5 * usual
"""

MONETARY_UNIT_SAMPLE = f"""
WITH {LINES_CTE},
laid_out AS (
    SELECT *, sum(abs(amount)) OVER (PARTITION BY ano, trimestre) AS whole,
        sum(abs(amount)) OVER (PARTITION BY ano, trimestre ORDER BY received_at, line_id) AS reach
    FROM (SELECT DISTINCT * FROM claims)
)
SELECT line_id, ano, trimestre, operator_no, amount,
    len([k FOR k IN range(1, 101)
        IF (2 * k - 1) * whole > 200 * (reach - abs(amount))
            AND (2 * k - 1) * whole <= 200 * reach])::INT AS hits
FROM laid_out WHERE hits > 0
"""

CONCENTRATION = f"""
WITH {BALANCES_CTE}, {REGISTRY_CTE},
owned AS (
    SELECT ano, trimestre, coalesce(upper(trim(uf, ' ')), 'UNKNOWN') AS state,
        coalesce(group_no, operator_no) AS holder, sum(total) AS held
    FROM totals LEFT JOIN newest_records USING (operator_no)
    LEFT JOIN ({OPERATOR_GROUPS}) USING (operator_no)
    WHERE total > 0 GROUP BY ALL
),
shares AS (SELECT *, held / sum(held) OVER (PARTITION BY ano, trimestre, state) AS part FROM owned)
SELECT ano, trimestre, state AS uf, count(*) AS "groups", sum(held) AS total,
    sum(part * part) AS herfindahl, first(holder ORDER BY held DESC, holder) AS leading_group,
    max(part) AS leading_share
FROM shares GROUP BY ALL
"""

FILING_DELAYS = f"""
WITH {LINES_CTE},
delays AS (
    SELECT *, timezone('UTC', received_at)::DATE - last_day(make_date(ano, trimestre * 3, 1)) AS n
    FROM filed
)
SELECT ano, trimestre, operator_no, min(n)::INT AS days_to_first_line,
    max(n)::INT AS days_to_last_line, min(n) > 60 AS late
FROM delays GROUP BY ALL
"""

FIRST_DIGITS = f"""
WITH {BALANCES_CTE},
latest AS (
    SELECT operator_no, arg_max(closing, 10 * ano + trimestre) AS closing
    FROM leaves WHERE closing <> 0 GROUP BY operator_no, conta
),
tallies AS (
    SELECT operator_no, digit, count(*) AS amounts, log10(1 + 1 / digit) AS share,
        count(*) FILTER (starts_with(abs(closing * 100)::VARCHAR, digit::VARCHAR)) AS seen
    FROM (SELECT *, unnest(range(1, 10))::INT AS digit FROM latest)
    GROUP BY operator_no, digit
)
SELECT operator_no, amounts,
    sum(lgamma(seen + 1) - seen * ln(share)) + lgamma(9) - lgamma(amounts + 9) AS evidence,
    arg_max(digit, (seen - amounts * share) / sqrt(share)) AS overused_digit,
    CASE WHEN amounts >= 5 THEN evidence >= ln(1000) END AS suspect
FROM tallies GROUP BY operator_no, amounts
"""

MONTHLY_DEVELOPMENT = f"""
WITH {LINES_CTE},
versions AS (
    SELECT *, date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS received_in,
        min(received_in) OVER (PARTITION BY ano, trimestre, operator_no, conta) AS first_in
    FROM filed WHERE conta IS NOT NULL
),
known AS (
    SELECT * FROM (SELECT DISTINCT ano, trimestre, received_in AS month_start FROM versions)
    JOIN versions USING (ano, trimestre) WHERE received_in <= month_start
    QUALIFY row_number() OVER (PARTITION BY ano, trimestre, month_start, operator_no, conta
        ORDER BY received_at DESC, line_id DESC) = 1
),
months AS (
    SELECT ano, trimestre, month_start, count(DISTINCT operator_no) FILTER (is_claim) AS operators,
        coalesce(sum(closing) FILTER (is_claim), 0) AS total,
        coalesce(sum(closing) FILTER (is_claim AND first_in = month_start), 0) AS newly_filed
    FROM known GROUP BY ALL
)
SELECT *, total - newly_filed - lag(total, 1, 0) OVER (quarter ORDER BY month_start) AS revised,
    total::DOUBLE / nullif(arg_max(total, month_start) OVER quarter, 0)::DOUBLE AS share_of_latest
FROM months WINDOW quarter AS (PARTITION BY ano, trimestre)
"""
