"""Loading declared tables and conforming frames to their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchsieve import schemas as S
from launchsieve.functions import sql as _sql
from launchsieve.functions.columns import nan_to_null


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one Parquet file or directory per table)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, ddl: str, defaults: dict | None = None) -> DataFrame:
    """Project ``df`` onto a declared schema.

    Declared columns come out in declared order and type; present values pass
    unchanged (nulls included), absent columns take their declared default or
    null, and undeclared columns are dropped. Conforming twice changes nothing.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols: list[Column] = []
    for field in S.struct_of(ddl).fields:
        if field.name in present:
            value = F.col(field.name)
        else:
            value = F.lit(defaults.get(field.name))
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def observations(spark: SparkSession, folder: str, name: str = "observations") -> DataFrame:
    """The observation log with NaN read as null in every double column."""
    return clean_doubles(conform(read_table(spark, folder, name), S.OBSERVATION_DDL))


def slim_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The slim record log with NaN read as null."""
    return clean_doubles(conform(read_table(spark, folder, "slim_observations"), S.SLIM_OBSERVATION_DDL))


def tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The current token table in its declared 38-column schema."""
    return conform(read_table(spark, folder, "token_state"), S.TOKEN_DDL, S.TOKEN_DEFAULTS)


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The scored history in its declared schema."""
    return conform(read_table(spark, folder, "snapshots"), S.SNAPSHOT_DDL, S.SNAPSHOT_DEFAULTS)


def staging(spark: SparkSession, folder: str) -> DataFrame:
    """The staging table in its declared schema."""
    return conform(read_table(spark, folder, "staging_tokens"), S.STAGING_DDL, S.STAGING_DEFAULTS)


def slim_tokens_from(tokens_df: DataFrame) -> DataFrame:
    """The slim 18-column token table derived from the full one (market cap is fdv)."""
    df = tokens_df
    if "marketCap" not in df.columns and "fdv" in df.columns:
        df = df.withColumn("marketCap", F.col("fdv"))
    return conform(df, S.SLIM_TOKEN_DDL, S.TOKEN_DEFAULTS)


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double column; other columns pass unchanged."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def empty(spark: SparkSession, ddl: str) -> DataFrame:
    """An empty frame with a declared schema."""
    return spark.createDataFrame([], S.struct_of(ddl))


# SQL stating what the conform jobs return over the stored tables.
CONFORMED_TOKEN_STATE_SQL = _sql.conform_sql("token_state", S.TOKEN_DDL)
CONFORMED_SLIM_TOKENS_SQL = _sql.conform_sql("token_state", S.SLIM_TOKEN_DDL, {"marketCap": "fdv"})
CONFORMED_SNAPSHOTS_SQL = _sql.conform_sql("snapshots", S.SNAPSHOT_DDL)
CONFORMED_STAGING_SQL = _sql.conform_sql("staging_tokens", S.STAGING_DDL)
CONFORMED_BLACKLIST_SQL = _sql.conform_sql("blacklist", S.BLACKLIST_DDL)
CONFORMED_DELETE_LOGS_SQL = _sql.conform_sql("delete_logs", S.DELETE_LOG_DDL)
CONFORMED_GOLDEN_SQL = _sql.conform_sql("golden_tokens", S.GOLDEN_DDL)
CONFORMED_SILVER_SQL = _sql.conform_sql("silver_tokens", S.SILVER_DDL)
