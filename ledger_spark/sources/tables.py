"""Read the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from ledger_spark.operators.skew import SkewAwareLookup
from ledger_spark.sources.archives import mark_oversized, filter_archives

_FILES_SCHEMA = (
    "portal_id bigint, file_name string, modified_at timestamp_ltz, file_bytes binary"
)
SCHEMAS = {
    "statement_lines": (
        "line_id bigint, received_at timestamp_ltz, archive_name string, data_contabil string, "
        "reg_ans string, cd_conta_contabil string, descricao string, vl_saldo_inicial string, "
        "vl_saldo_final string"
    ),
    "portals": "portal_id bigint, root_url string, registry_url string",
    "listing_pages": (
        "fetch_id bigint, url string, fetched_at timestamp_ltz, http_status int, html string"
    ),
    "file_responses": "url string, http_status int, broke_off boolean, file_bytes binary",
    "landing_files": _FILES_SCHEMA,
    "followup_files": _FILES_SCHEMA,
    "operator_registry": (
        "record_id bigint, snapshot_date date, reg_ans string, cnpj string, razao_social string, "
        "nome_fantasia string, modalidade string, cidade string, uf string, email string"
    ),
    "account_chart": "account_code string, parent_code string, title string",
}

_SPLITS_PER_CORE = 4


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def statement_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the statement lines that were delivered already extracted, with raw string values."""
    return read_table(spark, data_dir, "statement_lines")


def portals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of sites that publish statements."""
    return read_table(spark, data_dir, "portals")


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of fetched directory listing pages."""
    return read_table(spark, data_dir, "listing_pages")


def file_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the download response for each URL."""
    return read_table(spark, data_dir, "file_responses")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table of landing folder contents."""
    return read_table(spark, data_dir, "landing_files")


def read_updated_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing files with follow-up files upserted by portal and file name."""
    followups = read_table(spark, data_dir, "followup_files")
    join_keys = ["portal_id", "file_name"]
    lookup = SkewAwareLookup(followups.select(*join_keys), *join_keys)
    return followups.unionByName(
        lookup.join(landing_files(spark, data_dir), "left_anti")
    )


def operator_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarterly snapshots of the registry of active operators."""
    return read_table(spark, data_dir, "operator_registry")


def account_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chart of accounts."""
    return read_table(spark, data_dir, "account_chart")


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition a ``landing_files`` scan across all cores, as unpacking costs more than reading.

    Oversized files are flagged regardless of table size. The other files are shuffled only if the
    scan has too few input splits to balance the load.
    """
    size = length("file_bytes")
    total_bytes, max_bytes = files.agg(F.sum(size), F.max(size)).first()
    flagged = mark_oversized(files, size, total_bytes or 0, max_bytes or 0)
    cores = files.sparkSession.sparkContext.defaultParallelism
    splits = files.rdd.getNumPartitions()
    if splits >= _SPLITS_PER_CORE * cores:
        return flagged
    return flagged.repartition(max(cores, splits), "portal_id", "file_name")


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed ZIP archives, partitioned for unpacking: ``portal_id, file_name, file_bytes``."""
    return repartition_files(
        filter_archives(landing_files(spark, data_dir)).drop("modified_at")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob; using a glob also supports single-file tables.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(f"{escaped_dir}/{{{name}.parquet}}")
