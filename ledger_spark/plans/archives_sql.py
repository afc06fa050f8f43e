"""DuckDB SQL equivalents of the queries that do not open the archives."""

from ledger_spark.plans.terms_sql import period_from_file_name

ARCHIVE_LISTING = f"""
SELECT portal_id, file_name, octet_length(file_bytes) AS size_bytes, {period_from_file_name("file_name")},
    ano IS NOT NULL AS dated,
    row_number() OVER (PARTITION BY portal_id ORDER BY file_name) AS load_order
FROM landing_files WHERE ends_with(lower(file_name), '.zip')
"""

DUPLICATE_ARCHIVES = """
SELECT portal_id, file_name, count(*) OVER (PARTITION BY file_bytes) AS copies,
    count(*) OVER (PARTITION BY file_bytes, portal_id) AS copies_in_portal,
    first_value(portal_id) OVER arrival AS original_portal_id,
    first_value(file_name) OVER arrival AS original_file_name,
    row_number() OVER arrival = 1 AS is_original
FROM landing_files WHERE ends_with(lower(file_name), '.zip') AND octet_length(file_bytes) > 0
WINDOW arrival AS (PARTITION BY file_bytes ORDER BY modified_at, portal_id, file_name)
QUALIFY copies > 1
"""
