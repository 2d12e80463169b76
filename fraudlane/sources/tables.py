"""Scans of the stored tables and of the landed topics.

Tables and topics live as Parquet under one root folder, one ``<name>.parquet``
per table. A landed topic has the Kafka record shape
``partition, offset, topic, broker_ts, key, value``; on a live cluster the same
functions read the topic from Kafka instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fraudlane.sources.landed_topic import LandedTopicSource
from fraudlane.sources.manifest import HOME_SETTING, read_manifest, read_or_empty

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("amount", T.DecimalType(12, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("merchant_cat", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("decision", T.StringType()),
        T.StructField("is_fraud", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("credit_limit", T.DecimalType(12, 2)),
        T.StructField("account_age_days", T.IntegerType()),
        T.StructField("fraud_history", T.IntegerType()),
        T.StructField("country_declared", T.StringType()),
        T.StructField("risk_score", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("tx_id", T.StringType()),
        T.StructField("labeled_by", T.StringType()),
        T.StructField("labeled_at", T.TimestampType()),
        T.StructField("is_fraud", T.BooleanType()),
    ]
)

METRIC_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

SCHEMAS = {
    "tx_messages": MESSAGE_SCHEMA,
    "verdict_feed": MESSAGE_SCHEMA,
    "tx_ledger": LEDGER_SCHEMA,
    "client_profiles": PROFILE_SCHEMA,
    "verdicts": VERDICT_SCHEMA,
    "metric_points": METRIC_SCHEMA,
    "prediction_log": T.StructType(
        [
            T.StructField("tx_id", T.StringType()),
            T.StructField("model_version", T.StringType()),
            T.StructField("score", T.DoubleType()),
            T.StructField("scored_at", T.TimestampType()),
        ]
    ),
    "api_requests": T.StructType(
        [
            T.StructField("request_id", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("instance", T.StringType()),
            T.StructField("method", T.StringType()),
            T.StructField("route", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("duration_s", T.DoubleType()),
        ]
    ),
    "consumer_offsets": T.StructType(
        [
            T.StructField("ts", T.TimestampType()),
            T.StructField("consumer_group", T.StringType()),
            T.StructField("topic", T.StringType()),
            T.StructField("partition_id", T.IntegerType()),
            T.StructField("end_offset", T.LongType()),
            T.StructField("committed_offset", T.LongType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_original(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one table (or landed topic) under ``root``, whatever jobs have stored since."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of one stored table (or landed topic) under ``root``.

    Where the session setting ``spark.fraudlane.home`` names a folder, tables that jobs keep there are read as
    they stand now. The scan is lazy: Catalyst prunes columns and pushes filters into Parquet.
    """
    home = spark.conf.get(HOME_SETTING, None)
    kept = read_manifest(spark, home).tables.get(name) if home else None
    return spark.read.schema(SCHEMAS[name]).parquet(*kept) if kept else read_original(spark, root, name)


def _single_local_file(path: str) -> bool:
    import os

    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in path and os.path.isfile(local)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming scan of one table with its explicit schema.

    A table stored as a folder (``<root>/<name>.parquet/part-*``, the usual
    landing layout) is streamed file by file as files arrive. A table stored
    as one file is streamed from ``root`` narrowed to that file name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if _single_local_file(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_topic(spark: SparkSession, transport: dict, topic: str, streaming: bool = False) -> DataFrame:
    """Read a topic as a bounded replay or as a stream.

    ``transport`` is ``{"kind": "kafka", "bootstrap": "host:port", **options}`` for
    a live broker, or ``{"kind": "files", "root": folder}`` for landed topics
    stored as ``<root>/<topic>`` Parquet folders. Both give the Kafka record
    columns ``partition, offset, topic, broker_ts, key, value``, and both streams go by offsets.
    """
    kind = transport.get("kind", "files")
    if kind == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", transport["bootstrap"])
            .option("subscribe", topic)
            .option("startingOffsets", transport.get("startingOffsets", "earliest"))
            .load()
        )
        return df.selectExpr("partition", "offset", "topic", "timestamp AS broker_ts", "key", "value")
    path = f"{transport['root'].rstrip('/')}/{topic}"
    if streaming:
        spark.dataSource.register(LandedTopicSource)
        return spark.readStream.format("landed_topic").load(path)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
