"""A keyed table that the batches of a stream update in place.

Rows lie in buckets by a hash of their key. A batch merges its rows into the buckets that they touch and writes
these buckets whole to a folder of its own, then notes which ones it wrote. The newest noted copy of every bucket
makes up the table. So a batch never rewrites the rest of the table, one that failed half-way is not seen, and
one that is repeated reads what earlier batches left and writes the same again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.streaming.runner import read_or_empty, write_batch

#: Buckets of a new table. A table keeps the number that it began with.
BUCKETS = 64
_NOTES = "bucket int, buckets int, batch bigint"


def _newest(spark: SparkSession, folder: str, before: int | None) -> DataFrame:
    """``bucket, buckets, batch``: the last batch that wrote each bucket; one row per bucket."""
    notes = read_or_empty(spark, f"{folder}/written", _NOTES)
    return (notes if before is None else notes.where(F.col("batch") < before)).groupBy("bucket", "buckets").agg(F.max("batch").alias("batch"))


def read_upserted(spark: SparkSession, folder: str, schema: T.StructType, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The table as it stands, or as it stood before a batch; all of it or some buckets.

    The condition names folders only, so Spark opens no file of an outdated copy or another bucket.
    """
    copies: dict[int, list[int]] = {}
    for row in _newest(spark, folder, before).collect():
        if buckets is None or row["bucket"] in buckets:
            copies.setdefault(row["batch"], []).append(row["bucket"])
    if not copies:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, *T.StructType.fromDDL("batch bigint, bucket int").fields])).parquet(f"{folder}/rows")
    newest = " OR ".join(f"(batch = {batch} AND bucket IN ({', '.join(map(str, sorted(found)))}))" for batch, found in sorted(copies.items()))
    return rows.where(newest).select(schema.names)


def upsert(rows: DataFrame, folder: str, key: str, newest: Callable[[DataFrame], DataFrame], batch_id: int, buckets: int = BUCKETS) -> None:
    """Merge ``rows`` into the table; ``newest`` leaves one row per key of old and new rows together.

    ``newest`` must group by the columns ``bucket`` and ``key`` and keep both.
    """
    spark = rows.sparkSession
    noted = _newest(spark, folder, batch_id).first()
    bucket = F.pmod(F.xxhash64(key), F.lit(noted["buckets"] if noted else buckets)).cast("int")
    touched = sorted(r["bucket"] for r in rows.select(bucket.alias("bucket")).distinct().collect())
    if not touched:
        return
    both = read_upserted(spark, folder, rows.schema, batch_id, touched).unionByName(rows).withColumn("bucket", bucket)
    # Dealt out by bucket, each bucket is one file, and grouping by key needs no further shuffle.
    newest(both.repartition("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{folder}/rows/batch={batch_id}")
    notes = [(b, noted["buckets"] if noted else buckets) for b in touched]
    write_batch(spark.createDataFrame(notes, "bucket int, buckets int").coalesce(1), f"{folder}/written", batch_id)
