"""Sinks: topics, the ledger and the clustered ledger layout.

Every sink writes through the DataFrame writer, so each write is one Spark job
whose files are committed together. Topics are at-least-once: readers dedupe
on ``tx_id``. The ledger is idempotent by key (see ``plans.ledger``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlane.config import work_dir

#: Writer options for the ledger: Bloom filters that tell which row groups can hold a transaction id. With a false
#: answer in 100,000, a batch of several hundred ids still skips nearly every row group that has none of them.
KEY_INDEX = {
    "parquet.bloom.filter.enabled#tx_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.fpp#tx_id": "0.00001",
    "parquet.bloom.filter.max.bytes": str(8 << 20),
}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost executor never
    forces the steps before it to run again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_topic(messages: DataFrame, transport: dict, topic: str) -> None:
    """Append ``key, value`` messages (plus any extra columns, for files) to a topic.

    ``transport`` is ``{"kind": "kafka", "bootstrap": ...}`` or
    ``{"kind": "files", "root": folder}``; the file form keeps one Parquet
    folder per topic.
    """
    if transport.get("kind") == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", transport["bootstrap"])
            .option("topic", topic)
            .save()
        )
        return
    messages.write.mode("append").parquet(f"{transport['root'].rstrip('/')}/{topic}")


def write_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> None:
    writer = df.write.mode(mode).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_clustered(ledger: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write the ledger partitioned by event date and decision, sorted by client, time, score.

    Range partitioning on ``(tx_date, decision, client_id)`` keeps each task to
    few output folders and splits a heavy day across several tasks, where a
    plain ``repartition("tx_date")`` would put a whole day in one task. Parquet
    min/max statistics on the sorted ``client_id`` then prune client lookups.
    """
    df = ledger.withColumn("tx_date", F.to_date("timestamp"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        df.repartitionByRange(n, "tx_date", "decision", "client_id")
        .sortWithinPartitions("tx_date", "decision", "client_id", "timestamp", "score")
        .write.mode("overwrite").options(**KEY_INDEX)
        .partitionBy("tx_date", "decision")
        .parquet(path)
    )


def read_clustered(spark: SparkSession, path: str, schema: T.StructType, start=None, end=None) -> DataFrame:
    """Rows that :func:`write_clustered` wrote with ``start <= timestamp < end``, either of them open if None.

    The days follow from the times, so Spark lists and reads the folders of these days only. Rows without
    a time are there only if both ends are open.
    """
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("tx_date", T.DateType())])).parquet(path)
    if start is not None:
        since = F.lit(start).cast("timestamp")
        rows = rows.where((F.col("timestamp") >= since) & (F.col("tx_date") >= F.to_date(since)))
    if end is not None:
        until = F.lit(end).cast("timestamp")
        rows = rows.where((F.col("timestamp") < until) & (F.col("tx_date") <= F.to_date(until)))
    return rows.select(schema.names)
