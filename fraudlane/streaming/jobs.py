"""Continuous jobs on Structured Streaming.

Each job reads its source as a stream, does the stateless work in the streaming plan, and the keyed work
in ``foreachBatch`` with the same batch operators, so a stream's result equals
the batch job's. Runs use ``availableNow`` triggers and a checkpoint under the
run folder: a restart from the checkpoint resumes after the last committed
batch, and every sink write is scoped to its batch id so a replayed batch
replaces, never duplicates, its own output.

Jobs on a topic read its table under ``root``, or where ``transport`` is given, the live or landed topic that it
names (see :func:`fraudlane.sources.tables.read_topic`), and then restart from offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fraudlane.config import TOPIC_ALERTS, TOPIC_ENRICHED, TOPIC_LABELS, TOPIC_PREDICTIONS, TOPIC_RAW, tune, work_dir
from fraudlane.functions.expressions import decide_expr, label_series
from fraudlane.operators import messages as M
from fraudlane.operators import metrics as MT
from fraudlane.operators import model as ML
from fraudlane.operators.constraints import earliest_per_key, few_of, largest_before, null_safe_key, stored_among, without_stored, without_stored_few
from fraudlane.operators.feedback import latest_verdicts
from fraudlane.operators.scoring import build_features, decide, enrich_transactions, score_rules
from fraudlane.plans.feedback import known_transactions, storable_verdicts
from fraudlane.plans.ledger import ALERT_COLUMNS, alerts_for, to_ledger_rows, validated_once
from fraudlane.sources.sinks import KEY_INDEX
from fraudlane.sources.sinks import stored as stored_table
from fraudlane.sources.tables import LEDGER_SCHEMA, MESSAGE_SCHEMA, VERDICT_SCHEMA, read_table, read_table_stream, read_topic
from fraudlane.streaming.runner import earlier_batches, read_or_empty, run_available, write_batch
from fraudlane.streaming.upserts import read_upserted, upsert

#: Topic behind each landed table.
TOPICS = {"tx_messages": TOPIC_RAW, "verdict_feed": TOPIC_LABELS}

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("decision", T.StringType()),
        T.StructField("model_version", T.StringType()),
    ]
)

PARKED_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), *VERDICT_SCHEMA.fields[1:]]
)


def _topic(spark: SparkSession, root: str, name: str, max_files: int | None, transport: dict | None) -> DataFrame:
    """Messages of a topic: by offset from the broker or landing folder that ``transport`` names, else from its table."""
    return read_topic(spark, transport, TOPICS[name], streaming=True) if transport else read_table_stream(spark, root, name, max_files)


def _start(df: DataFrame, fn, checkpoint: str, decode: Callable[[DataFrame], DataFrame] = lambda df: df) -> StreamingQuery:
    """Call ``fn`` with each batch of ``df``, decoded. Within a batch, unlike in the stream, the decoding is spread over all cores."""
    return df.writeStream.foreachBatch(lambda batch, bid: fn(decode(batch), bid)).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _decode_valid(messages: DataFrame) -> DataFrame:
    return M.validated_messages(messages).where("valid")


def _publish(df: DataFrame, folder: str, batch_id: int, key_col: str | None = "tx_id") -> None:
    msgs = M.encode_messages(df, F.col(key_col) if key_col else None)
    write_batch(msgs.select("key", "value", *([key_col] if key_col else [])), folder, batch_id)


def score_batch(spark: SparkSession, root: str, out: str, batch: DataFrame, batch_id: int, scorer=None) -> None:
    """One micro-batch of the scoring stream: quarantine, dedupe, enrich, score, append, publish.

    ``batch`` is read several times, so it should hold validated messages as :func:`validated_once` stores them.
    """
    write_batch(M.quarantine_rows(batch), f"{out}/quarantine", batch_id)
    valid = batch.where("valid").select(
        "partition", "offset", "broker_ts", "tx_id", "client_id", "amount", "currency", "country", "merchant_cat", "ip_address", "timestamp"
    )
    profiles = read_table(spark, root, "client_profiles")
    enriched_all = enrich_transactions(valid, profiles)
    _publish(enriched_all.drop("partition", "offset", "broker_ts"), f"{out}/topics/{TOPIC_ENRICHED}", batch_id)
    first = earliest_per_key(valid, ["tx_id"], ["broker_ts", "partition", "offset"])
    stored = read_table(spark, root, "tx_ledger").select("tx_id").unionByName(
        earlier_batches(spark, f"{out}/ledger", LEDGER_SCHEMA, batch_id).select("tx_id")
    )
    new = enrich_transactions(without_stored_few(first, stored, "tx_id", valid), profiles)
    feats = build_features(new)
    scored = scorer(feats) if scorer else score_rules(feats)
    write_batch(to_ledger_rows(decide(scored)), f"{out}/ledger", batch_id, options=KEY_INDEX)
    appended = spark.read.parquet(f"{out}/ledger/batch={batch_id}")
    preds = appended.select("tx_id", "client_id", "timestamp", "score", "decision", F.lit("rules-v1").alias("model_version"))
    _publish(preds, f"{out}/topics/{TOPIC_PREDICTIONS}", batch_id)
    _publish(alerts_for(appended), f"{out}/topics/{TOPIC_ALERTS}", batch_id)


def score_transaction_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transport: dict | None = None,
) -> DataFrame:
    """Decode, validate, enrich, score and decide the raw topic continuously.

    No watermark: a transaction hours or days late is stored like any other.
    Returns the rows appended to the ledger.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "score_stream")
    stream = _topic(spark, root, "tx_messages", max_files_per_trigger, transport)
    q = _start(stream, lambda df, bid: score_batch(spark, root, out, df, bid), f"{out}/_checkpoint", validated_once)
    run_available(q)
    return read_or_empty(spark, f"{out}/ledger", LEDGER_SCHEMA).select([f.name for f in LEDGER_SCHEMA.fields])


def _store_verdicts(spark: SparkSession, root: str, out: str, valid: DataFrame, known: DataFrame, batch_id: int) -> None:
    """Store the verdicts of ``valid`` on known transactions that neither the table nor another batch holds."""
    others = read_or_empty(spark, f"{out}/verdicts", T.StructType([*VERDICT_SCHEMA.fields, T.StructField("batch", T.LongType())]))
    others = others.where(F.col("batch") != batch_id).drop("batch")
    stored = read_table(spark, root, "verdicts").select(VERDICT_SCHEMA.names).unionByName(others)
    start = stored.agg(F.max("id")).first()[0] or 0
    write_batch(storable_verdicts(valid, known, stored, int(start)), f"{out}/verdicts", batch_id)


def ingest_verdict_batch(spark: SparkSession, root: str, out: str, known: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """One micro-batch of verdict ingestion: quarantine, store, and park what names an unknown transaction."""
    batch = batch.persist()
    write_batch(batch.where(~F.col("valid")).select("partition", "offset", "broker_ts", "reasons", "raw"), f"{out}/quarantine", batch_id)
    valid = batch.where("valid").select(PARKED_SCHEMA.names)
    known = stored_table(stored_among(valid, few_of(known, valid, "tx_id"), "tx_id"), "judged-transactions")
    _store_verdicts(spark, root, out, valid, known, batch_id)
    write_batch(valid.where(F.col("tx_id").isNotNull()).join(known, "tx_id", "left_anti").select(PARKED_SCHEMA.names), f"{out}/parked", batch_id)
    batch.unpersist()


def ingest_verdict_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transport: dict | None = None,
) -> DataFrame:
    """Ingest the fraud-labels stream into the verdict table.

    Verdicts whose transaction is not known yet are parked. Every run first adds the transactions
    that came since to the known ones and stores the parked verdicts that they release, whether or not new verdicts came. Those without
    a transaction at the end of the run that read them are listed once below ``<out>/orphans``. Returns the stored verdicts.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "verdict_stream")
    run = f"run={uuid.uuid4().hex}"
    known = known_transactions(spark, root, f"{out}/known")
    parked = read_or_empty(spark, f"{out}/parked", PARKED_SCHEMA)
    if parked.take(1):
        # Released verdicts get batches below zero, which the stream itself never numbers.
        numbers = read_or_empty(spark, f"{out}/verdicts", "id bigint, batch bigint")
        released = stored_table(stored_among(parked, known, "tx_id"), "judged-transactions")
        _store_verdicts(spark, root, out, parked, released, min(0, numbers.agg(F.min("batch")).first()[0] or 0) - 1)
    stream = M.decode_verdicts(_topic(spark, root, "verdict_feed", max_files_per_trigger, transport))
    q = _start(stream, lambda df, bid: ingest_verdict_batch(spark, root, out, known, df, bid), f"{out}/_checkpoint")
    run_available(q)
    listed = read_or_empty(spark, f"{out}/orphans", PARKED_SCHEMA).select("partition", "offset")
    unlisted = read_or_empty(spark, f"{out}/parked", PARKED_SCHEMA).join(listed, ["partition", "offset"], "left_anti")
    orphans = without_stored(unlisted, known, "tx_id")
    orphans.select(PARKED_SCHEMA.names).write.parquet(f"{out}/orphans/{run}")
    return read_or_empty(spark, f"{out}/verdicts", VERDICT_SCHEMA).select(VERDICT_SCHEMA.names)


def stream_enrich_transactions(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transport: dict | None = None,
) -> DataFrame:
    """Enrich the valid message stream with the profile table as stored when each batch runs."""
    tune(spark)
    out = out_dir or work_dir(spark, "enrich_stream")
    stream = _topic(spark, root, "tx_messages", max_files_per_trigger, transport)

    def batch_fn(df: DataFrame, bid: int) -> None:
        e = enrich_transactions(df.select("partition", "offset", "tx_id", "client_id", "amount", "currency", "country",
                                          "merchant_cat", "ip_address", "timestamp"), read_table(spark, root, "client_profiles"))
        write_batch(e, f"{out}/enriched", bid)
        _publish(spark.read.parquet(f"{out}/enriched/batch={bid}").drop("partition", "offset"), f"{out}/topics/{TOPIC_ENRICHED}", bid)

    run_available(_start(stream, batch_fn, f"{out}/_checkpoint", _decode_valid))
    return spark.read.parquet(f"{out}/enriched").select("partition", "offset", "tx_id", "client_id", "customer_known", "credit_limit")


def stream_model_scoring(
    spark: SparkSession, root: str, version: str = "fraud-lr-v5", model_root: str | None = None,
    out_dir: str | None = None, max_files_per_trigger: int | None = None, transport: dict | None = None,
) -> DataFrame:
    """Score new transactions on the stream with a saved model version and publish predictions.

    The model is loaded once when the query starts and reused by every batch.
    """
    from fraudlane.plans.models import train_fraud_model

    tune(spark)
    out = out_dir or work_dir(spark, "model_stream")
    model_root = model_root or f"{out}/models"
    if not ML.model_saved(spark, model_root, version):
        train_fraud_model(spark, root, version, model_root=model_root)
    model = ML.load_model(model_root, version)
    stream = _topic(spark, root, "tx_messages", max_files_per_trigger, transport)

    def batch_fn(df: DataFrame, bid: int) -> None:
        first = earliest_per_key(df.select("partition", "offset", "broker_ts", "tx_id", "client_id", "amount", "currency", "country",
                                           "merchant_cat", "ip_address", "timestamp"), ["tx_id"], ["broker_ts", "partition", "offset"])
        stored = read_table(spark, root, "tx_ledger").select("tx_id").unionByName(
            earlier_batches(spark, f"{out}/scores", SCORES_SCHEMA, bid).select("tx_id"))
        new = enrich_transactions(without_stored_few(first, stored, "tx_id"), read_table(spark, root, "client_profiles"))
        scored = ML.apply_model(model, build_features(new))
        rows = scored.select("tx_id", "score", decide_expr(F.col("score")).alias("decision"), F.lit(version).alias("model_version"))
        write_batch(rows, f"{out}/scores", bid)
        _publish(spark.read.parquet(f"{out}/scores/batch={bid}"), f"{out}/topics/{TOPIC_PREDICTIONS}", bid)

    run_available(_start(stream, batch_fn, f"{out}/_checkpoint", _decode_valid))
    return read_or_empty(spark, f"{out}/scores", SCORES_SCHEMA).select("tx_id", "score", "decision", "model_version")


def stream_dedup_transactions(
    spark: SparkSession, root: str, delay: str = "10 minutes", out_dir: str | None = None,
    max_files_per_trigger: int | None = None, transport: dict | None = None,
) -> DataFrame:
    """The first message of every ``tx_id`` on the valid message stream, without late ones.

    Messages count in ``(broker_ts, partition, offset)`` order. One is late when its event time lies more than
    ``delay`` behind the largest seen before it. This feeds metrics only, never the ledger, which stores late
    rows too. The largest time seen and the ids kept are read from what earlier batches wrote, so
    a restart goes on from them.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "dedup_stream")
    kept_schema, seen_schema = "partition int, offset bigint, tx_id string, timestamp timestamp", "latest timestamp"
    order = ["broker_ts", "partition", "offset"]
    stream = _topic(spark, root, "tx_messages", max_files_per_trigger, transport)

    def batch_fn(df: DataFrame, bid: int) -> None:
        df = df.select(*order, "tx_id", "timestamp").persist()
        seen = earlier_batches(spark, f"{out}/seen", T.StructType.fromDDL(seen_schema), bid).agg(F.unix_micros(F.max("latest"))).first()[0]
        rows = largest_before(df, order, "timestamp", "_latest")
        latest = F.greatest("_latest", F.timestamp_micros(F.lit(seen).cast("long")))
        on_time = F.coalesce(F.col("timestamp") >= latest - F.expr(f"INTERVAL {delay}"), F.lit(True))
        first = earliest_per_key(rows.where(on_time).select(*order, "tx_id", "timestamp"), ["tx_id"], order)
        kept = earlier_batches(spark, f"{out}/rows", T.StructType.fromDDL(kept_schema), bid)
        write_batch(without_stored_few(first, kept, "tx_id").select("partition", "offset", "tx_id", "timestamp"), f"{out}/rows", bid)
        write_batch(df.agg(F.max("timestamp").alias("latest")), f"{out}/seen", bid)
        df.unpersist()

    run_available(_start(stream, batch_fn, f"{out}/_checkpoint", _decode_valid))
    return read_or_empty(spark, f"{out}/rows", kept_schema)


def land_topics_stream(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transport: dict | None = None,
) -> DataFrame:
    """Land the transaction and verdict topics in a replayable archive and report lost offsets.

    Every message is kept with all its columns, decodable or not, once per topic, partition and offset. A batch
    looks for messages archived before only within its own range of offsets, which Parquet finds by its
    statistics. Returns messages, first and last offset and missing offsets per topic, partition and day.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "landed")
    key = ["topic", "partition", "offset"]

    def archive(folder: str):
        def batch_fn(df: DataFrame, bid: int) -> None:
            new = earliest_per_key(df, key, ["broker_ts", "key", "value"])
            low, high = df.agg(F.min("offset"), F.max("offset")).first()
            old = earlier_batches(spark, folder, MESSAGE_SCHEMA, bid).where(F.col("offset").between(low, high)).select(key)
            write_batch(new.join(old, null_safe_key(new, old, key), "left_anti").select(MESSAGE_SCHEMA.names), folder, bid)

        return batch_fn

    names = ("tx_messages", "verdict_feed")
    for query in [
        _start(_topic(spark, root, n, max_files_per_trigger, transport), archive(f"{out}/archive/{n}"), f"{out}/_checkpoint/{n}") for n in names
    ]:
        run_available(query)
    landed = reduce(DataFrame.unionByName, [read_or_empty(spark, f"{out}/archive/{n}", MESSAGE_SCHEMA) for n in names])
    found = landed.groupBy("topic", "partition", F.to_date("broker_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")
    )
    return found.withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def stream_decision_counts(spark: SparkSession, root: str, delay: str = "10 minutes", out_dir: str | None = None) -> DataFrame:
    """Decisions of newly scored transactions per 15-minute event-time window.

    Streams the rows the scoring stream appends, windows them with a
    watermark, and appends each window once it is closed.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "decision_counts")
    score_transaction_stream(spark, root, f"{out}/score")
    rows = spark.readStream.schema(T.StructType(LEDGER_SCHEMA.fields + [T.StructField("batch", T.LongType())])).parquet(f"{out}/score/ledger")
    agg = rows.withWatermark("timestamp", delay).groupBy(F.window("timestamp", "15 minutes"), "decision").agg(F.count(F.lit(1)).alias("transactions"))
    agg = agg.select(F.col("window.end").alias("window_end"), "decision", "transactions")
    q = agg.writeStream.format("parquet").outputMode("append").option("path", f"{out}/counts").option(
        "checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start()
    run_available(q)
    return spark.read.schema("window_end timestamp, decision string, transactions bigint").parquet(f"{out}/counts")


def _start_updates(windows: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Write the rows that each batch changes, so that windows still open at the end of a run are not withheld."""
    return (
        windows.writeStream.outputMode("update").foreachBatch(lambda df, bid: write_batch(df, folder, bid))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def latest_updates(spark: SparkSession, folder: str, schema: T.StructType, key: list[str]) -> DataFrame:
    """The last version of every row that :func:`_start_updates` wrote."""
    rows = read_or_empty(spark, folder, T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*schema.names), "batch").alias("_last"))
    return last.select("_last.*")


#: Size of a latency sketch: a quantile's rank is then off by a few thousandths of the count at most, and not at all in a small window.
LATENCY_SKETCH_K = 1000


def stream_latency_quantile_approx(
    spark: SparkSession, root: str, delay: str = "10 minutes", out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Approximate p95 latency per instance and minute on the request stream.

    The stream keeps one quantile sketch per instance and minute below ``<out>/rows``; :func:`latency_over` merges
    them into longer windows without going back to the requests.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "latency_stream")
    r = read_table_stream(spark, root, "api_requests", max_files_per_trigger).where(F.col("duration_s").isNotNull())
    agg = r.withWatermark("ts", delay).groupBy(F.window("ts", "1 minute"), "instance").agg(
        F.kll_sketch_agg_double("duration_s", LATENCY_SKETCH_K).alias("sketch"))
    agg = agg.select("instance", F.col("window.end").alias("window_end"), "sketch")
    run_available(_start_updates(agg, f"{out}/rows", f"{out}/_checkpoint"))
    return latency_over(latest_updates(spark, f"{out}/rows", agg.schema, ["instance", "window_end"]), "1 minute")


def latency_over(sketches: DataFrame, every: str, quantile: float = 0.95) -> DataFrame:
    """``instance, window_end, value, count`` for windows of whole minutes, from one sketch per instance and minute."""
    minute = F.col("window_end") - F.expr("INTERVAL 1 MINUTE")
    merged = sketches.groupBy("instance", F.window(minute, every).alias("w")).agg(F.kll_merge_agg_double("sketch", LATENCY_SKETCH_K).alias("sketch"))
    value = F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
    return merged.select("instance", F.col("w.end").alias("window_end"), value.alias("value"), F.kll_sketch_get_n_double("sketch").alias("count"))


def stream_current_verdicts(
    spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None,
    transport: dict | None = None,
) -> DataFrame:
    """Maintain the current-verdict table as verdict messages stream in.

    The table starts as the stored verdicts' current ones. Of two verdicts on a transaction the one with the
    latest ``labeled_at`` counts, and on ties the later-stored. A batch rewrites only the buckets its verdicts are in.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "current_verdicts")
    table, columns = f"{out}/table", ["tx_id", "is_fraud", "labeled_at", "labeled_by"]
    # Where a verdict stands among those with the same time: stored ones by id, then messages in broker order.
    place = "struct(bigint({}) AS id, timestamp({}) AS broker_ts, int({}) AS partition, bigint({}) AS offset) AS place"
    if not read_or_empty(spark, f"{table}/written", "bucket int").take(1):
        stored = latest_verdicts(read_table(spark, root, "verdicts"))
        upsert(stored.selectExpr(*columns, place.format("id", "NULL", "NULL", "NULL")), table, "tx_id", newest_verdict, -1)
    stream = M.decode_verdicts(_topic(spark, root, "verdict_feed", max_files_per_trigger, transport)).where("valid AND tx_id IS NOT NULL")

    def batch_fn(df: DataFrame, bid: int) -> None:
        last = F.lit((1 << 63) - 1)
        verdicts = df.withColumn("_id", last).selectExpr(*columns, place.format("_id", "broker_ts", "partition", "offset"))
        upsert(verdicts, table, "tx_id", newest_verdict, bid)

    run_available(_start(stream, batch_fn, f"{out}/_checkpoint"))
    schema = T.StructType.fromDDL("tx_id string, is_fraud boolean, labeled_at timestamp, labeled_by string")
    return read_upserted(spark, table, schema)


def newest_verdict(verdicts: DataFrame) -> DataFrame:
    """The verdict of every transaction that counts; one without a time comes before all others."""
    best = F.max(F.struct("labeled_at", "place", "is_fraud", "labeled_by")).alias("best")
    return verdicts.groupBy("bucket", "tx_id").agg(best).select("bucket", "tx_id", "best.*")


def stream_metric_samples_ingest(spark: SparkSession, root: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream scraped samples into a normalised sample table, idempotently.

    A batch appends only (metric, series, ts) keys that are new or carry a
    larger value than stored; the table is read through a max per key. Samples lie in a folder per
    day, and a batch looks for stored ones only in the days it has samples of.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "samples_stream")
    key = ["metric", "series", "ts"]
    schema = T.StructType.fromDDL("metric string, series string, ts timestamp, value double, day date")
    stream = read_table_stream(spark, root, "metric_points", max_files_per_trigger)

    def batch_fn(df: DataFrame, bid: int) -> None:
        samples = df.withColumns({"series": label_series(F.col("labels")), "day": F.to_date("ts")}).groupBy("day", *key).agg(F.max("value").alias("value"))
        days = [r["day"] for r in df.select(F.to_date("ts").alias("day")).distinct().collect()]
        stored = earlier_batches(spark, f"{out}/samples", schema, bid).where(F.col("day").isin(days)).groupBy(*key).agg(F.max("value").alias("_old"))
        fresh = samples.join(stored, key, "left").where("_old IS NULL OR value > _old").select(schema.names)
        write_batch(fresh, f"{out}/samples", bid, partition_by=["day"])

    run_available(_start(stream, batch_fn, f"{out}/_checkpoint"))
    table = read_or_empty(spark, f"{out}/samples", schema)
    return table.groupBy("metric", "series", "ts").agg(F.max("value").alias("value"))


#: Metric series made from each table, the column with its event time, and the columns needed.
MONITORED = {
    "tx_ledger": (MT.score_average, "timestamp", ["timestamp", "score"]),
    "api_requests": (lambda requests: MT.latency_quantile(requests, WINDOW_S), "ts", ["ts", "request_id", "instance", "duration_s"]),
    "consumer_offsets": (MT.consumer_lag, "ts", ["ts", "consumer_group", "topic", "partition_id", "end_offset", "committed_offset"]),
}
WINDOW_S = 15


def measure_batch(out: str, name: str, delay: str, batch: DataFrame, batch_id: int) -> None:
    """Keep a batch's rows that came in time, and write all windows between its first and last event again.

    Rows count in the order of the files and of their place in them. Windows that earlier batches began are computed
    from the rows kept by all, which Parquet finds by their times.
    """
    measure, time, columns = MONITORED[name]
    spark, order = batch.sparkSession, ["file_modification_time", "file_path", "row_index"]
    schema = T.StructType([batch.schema[c] for c in columns])
    seen = earlier_batches(spark, f"{out}/seen/{name}", T.StructType.fromDDL("latest timestamp"), batch_id).agg(F.unix_micros(F.max("latest"))).first()[0]
    rows = largest_before(batch.where(F.col(time).isNotNull()), order, time, "_latest")
    latest = F.greatest("_latest", F.timestamp_micros(F.lit(seen).cast("long")))
    on_time = F.coalesce(F.col(time) >= latest - F.expr(f"INTERVAL {delay}"), F.lit(True))
    write_batch(rows.where(on_time).select(columns), f"{out}/rows/{name}", batch_id)
    write_batch(rows.agg(F.max(time).alias("latest")), f"{out}/seen/{name}", batch_id)
    kept = spark.read.schema(schema).parquet(f"{out}/rows/{name}/batch={batch_id}")
    begin = MT.window_end(F.min(time), WINDOW_S * MT.SECOND) - F.expr(f"INTERVAL {WINDOW_S} SECONDS")
    low, high = kept.agg(F.unix_micros(begin), F.unix_micros(MT.window_end(F.max(time), WINDOW_S * MT.SECOND))).first()
    whole = earlier_batches(spark, f"{out}/rows/{name}", schema, batch_id).unionByName(kept)
    at = F.col(time)
    write_batch(measure(whole.where((at >= F.timestamp_micros(F.lit(low).cast("long"))) & (at < F.timestamp_micros(F.lit(high).cast("long"))))), f"{out}/samples/{name}", batch_id)


def monitor_metrics_stream(
    spark: SparkSession, root: str, delay: str = "10 minutes", out_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The three alerted series computed continuously, appended to a metric table.

    A row that comes more than ``delay`` after the latest event time read before it is left out. The latest version
    of every window counts.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "metrics_stream")

    def start(name: str) -> StreamingQuery:
        place = ["_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"]
        rows = read_table_stream(spark, root, name, max_files_per_trigger).select(*MONITORED[name][2], *place)
        return _start(rows, lambda df, bid: measure_batch(out, name, delay, df, bid), f"{out}/_checkpoint/{name}")

    for query in [start(name) for name in MONITORED]:
        run_available(query)
    schema = T.StructType.fromDDL("metric string, series string, ts timestamp, value double")
    return reduce(DataFrame.unionByName, [latest_updates(spark, f"{out}/samples/{name}", schema, ["metric", "series", "ts"]) for name in MONITORED])


def alert_state_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    from fraudlane.streaming.alert_state import run_alert_state

    tune(spark)
    return run_alert_state(spark, root, out_dir or work_dir(spark, "alert_state"))
