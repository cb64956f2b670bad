"""Bucketed Parquet directories that support key lookups without shuffling the stored rows.

Spark only supports bucketing for catalog tables, so each directory is temporarily registered as
an external table. Dropping that table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from rookery.plans.checkpoints import materialize
from rookery.plans.settings import MIN_TASK_ROWS, get_setting
from rookery.sources.files import Files

_TASKS_PER_BUCKET = 8
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
_MAX_BUCKETS = 100_000
# The Parquet v2 writer uses delta encoding, which stores sorted keys compactly.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def choose_num_buckets(spark: SparkSession, num_rows: int) -> int:
    """Return a bucket count that keeps files small for up to `num_rows` rows."""
    return min(
        num_rows // (_TASKS_PER_BUCKET * get_setting(spark, MIN_TASK_ROWS)) + 1,
        _MAX_BUCKETS,
    )


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int | None = None
) -> int:
    """Write one small file per bucket, sorted by `bucket_cols`, and return the bucket count.

    Pass `num_buckets` if `df` is already repartitioned by `bucket_cols` into that many partitions.
    This skips materializing, counting and shuffling it before the write.
    """
    spark = df.sparkSession
    if num_buckets is None:
        df = materialize(df)
        num_buckets = choose_num_buckets(spark, df.count())
        df = df.repartition(num_buckets, *bucket_cols)
    writer = df.withColumn("_bucket", _bucket(bucket_cols, num_buckets)).write.options(
        **_PARQUET_WRITE_OPTIONS
    )
    writer = (
        writer.format("parquet")
        .bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(table_name, path=Files(spark).qualified(path))
    return num_buckets


def lookup_bucketed(
    keys: DataFrame, path: str, schema: StructType, num_buckets: int
) -> DataFrame:
    """Return the stored rows matching `keys`, whose columns must be the bucket columns in order.

    Only the keys are shuffled. The Parquet reader skips the files of buckets that no key hashes to.
    """
    spark = keys.sparkSession
    bucket_cols = keys.columns
    keys = keys.select(
        [col(col_name).cast(schema[col_name].dataType) for col_name in bucket_cols]
    )
    bucket_ids = keys.agg(collect_set(_bucket(bucket_cols, num_buckets))).first()[0]
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, _bucket INT) USING parquet"
            f" CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": Files(spark).qualified(path)},
        )
        stored_df = spark.table(table_name).filter(
            f"_bucket IN ({', '.join(map(str, [-1, *bucket_ids]))})"
        )
    return stored_df.join(keys.hint("shuffle_hash"), bucket_cols, "left_semi").select(
        *schema.names
    )


def _bucket(bucket_cols: Sequence[str], num_buckets: int) -> Column:
    return pmod(F.hash(*bucket_cols), lit(num_buckets))


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"rookery_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
