"""Jobs over reviewer verdicts: current verdicts, review work, customer histories
and the ingestion of the fraud-labels topic."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlane.config import REVIEW, tune, work_dir
from fraudlane.functions.expressions import is_number
from fraudlane.operators import feedback as FB
from fraudlane.operators import messages as M
from fraudlane.operators.constraints import assign_serial_ids, earliest_per_key, null_safe_key, stored_among
from fraudlane.operators.history import case_files
from fraudlane.operators.scoring import flag_suspicious
from fraudlane.sources.manifest import new_folder, read_manifest, unread_messages, write_manifest
from fraudlane.sources.sinks import KEY_INDEX, write_table
from fraudlane.sources.sinks import stored as stored_table
from fraudlane.sources.tables import PROFILE_SCHEMA, VERDICT_SCHEMA, read_original, read_table

VERDICT_KEY = ["tx_id", "labeled_by", "labeled_at", "is_fraud"]


def _scalar(df: DataFrame):
    """One aggregate value to the driver (a single number, never table rows)."""
    row = df.first()
    return row[0] if row is not None else None


def latest_verdicts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each transaction's current verdict: latest ``labeled_at``, ties to the higher id."""
    tune(spark)
    return FB.latest_verdicts(read_table(spark, root, "verdicts"), as_of)


def apply_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger fraud flags from the current verdicts, with ``is_labeled``."""
    tune(spark)
    t = read_table(spark, root, "tx_ledger").select("tx_id", "is_fraud")
    return FB.apply_labels(t, read_table(spark, root, "verdicts")).select("tx_id", "is_fraud", "is_labeled")


def decode_verdict_feed(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer verdict messages parsed and validated, one row per message."""
    tune(spark)
    d = M.decode_verdicts(read_table(spark, root, "verdict_feed"))
    return d.select("partition", "offset", "valid", "reasons", "tx_id", "labeled_by", "labeled_at", "is_fraud")


def assign_verdict_ids(spark: SparkSession, root: str) -> DataFrame:
    """Serial ids above the stored maximum for the valid feed verdicts, in time order."""
    tune(spark)
    start = _scalar(read_table(spark, root, "verdicts").agg(F.max("id"))) or 0
    valid = M.decode_verdicts(read_table(spark, root, "verdict_feed")).where("valid").select("partition", "offset", "labeled_at")
    return assign_serial_ids(valid, ["labeled_at", "partition", "offset"], int(start)).select("partition", "offset", "id")


def review_candidates(ledger: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Ledger rows sent to review (exact precomposed spelling) with a score and no verdict."""
    judged = verdicts.where(F.col("tx_id").isNotNull()).select("tx_id")
    c = ledger.where((F.col("decision") == F.lit(REVIEW)) & is_number(F.col("score")))
    return c.join(judged, "tx_id", "left_anti")


def review_queue(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` highest-scoring unjudged review transactions.

    ``orderBy().limit(k)`` plans as a distributed top-k (each task keeps its
    own best ``k``), so nothing close to the whole table is sorted.
    """
    tune(spark)
    c = review_candidates(read_table(spark, root, "tx_ledger"), read_table(spark, root, "verdicts"))
    order = [F.col("score").desc(), F.col("timestamp").asc_nulls_last(), F.col("tx_id").asc()]
    top = c.select("tx_id", "client_id", "score", "timestamp").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "tx_id", "client_id", "score", "timestamp"
    )


def build_case_files(spark: SparkSession, root: str, recent: int = 10) -> DataFrame:
    """A file for every transaction awaiting review: profile, confirmed frauds and the client's latest earlier transactions."""
    ledger, profiles, verdicts = (read_table(tune(spark), root, name) for name in ("tx_ledger", "client_profiles", "verdicts"))
    waiting = stored_table(review_candidates(ledger, verdicts).select("tx_id", "client_id", "score"), "awaiting-review")
    return case_files(waiting, ledger, profiles, verdicts, recent)


def review_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Unjudged review transactions per event day and their age at the end of the data."""
    tune(spark)
    ledger = read_table(spark, root, "tx_ledger")
    end = _scalar(ledger.agg(F.max("created_at")))
    c = review_candidates(ledger, read_table(spark, root, "verdicts")).where(F.col("timestamp").isNotNull())
    per_day = c.groupBy(F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("pending"), F.min("timestamp").alias("oldest"))
    age = (F.lit(end).cast("timestamp").cast("double") - F.col("oldest").cast("double")) / F.lit(3600.0)
    return per_day.withColumn("max_age_hours", age if end is not None else F.lit(None).cast("double"))


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud count and mean score per profile, from the seeded profile."""
    tune(spark)
    return FB.customer_history(
        read_original(spark, root, "client_profiles"), read_table(spark, root, "tx_ledger"), read_table(spark, root, "verdicts")
    )


def refresh_customer_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write a refreshed copy of the profile table keyed by ``client_id``.

    The refresh always starts from the seeded profiles, so rerunning it gives
    the same table. Clients without a profile are not added.
    """
    tune(spark)
    profiles = read_original(spark, root, "client_profiles")
    hist = customer_history(spark, root)
    refreshed = profiles.drop("fraud_history", "risk_score").join(hist, "client_id", "left").select(
        [f.name for f in PROFILE_SCHEMA.fields]
    )
    path = out_dir or work_dir(spark, "client_profiles")
    write_table(refreshed, path, mode="overwrite")
    return spark.read.schema(PROFILE_SCHEMA).parquet(path).select("client_id", "fraud_history", "risk_score")


def reviewer_workload(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts, fraud verdicts and overturned verdicts per reviewer and day."""
    tune(spark)
    return FB.reviewer_workload(read_table(spark, root, "verdicts"))


def verdict_overturns(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose verdict flipped, with first, current and flip count."""
    tune(spark)
    return FB.verdict_overturns(read_table(spark, root, "verdicts"))


def verdict_latency_profile(spark: SparkSession, root: str) -> DataFrame:
    """How long transactions wait for a verdict, per reviewer and day, to size review staffing."""
    tune(spark)
    return FB.verdict_latency_profile(read_table(spark, root, "verdicts"), read_table(spark, root, "tx_ledger"))


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return FB.labelled_transactions(read_table(spark, root, "tx_ledger"), read_table(spark, root, "verdicts"))


def rule_precision_by_signal(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of each suspicion signal against current verdicts.

    One aggregation computes every signal's counts; ``stack`` turns the
    single result row into one row per signal.
    """
    tune(spark)
    t = flag_suspicious(_labelled(spark, root))
    signals = ["high_amount", "risky_country", "risky_merchant", "is_suspicious"]
    aggs = [F.count_if("label").alias("_frauds")]
    for s in signals:
        aggs += [F.count_if(s).alias(f"{s}_f"), F.count_if(F.col(s) & F.col("label")).alias(f"{s}_c")]
    wide = t.agg(*aggs)
    stack = "stack({n}, {items}) as (signal, flagged, confirmed)".format(
        n=len(signals), items=", ".join(f"'{s}', {s}_f, {s}_c" for s in signals)
    )
    long = wide.selectExpr("_frauds", stack)
    return long.select(
        "signal",
        "flagged",
        "confirmed",
        F.when(F.col("flagged") > 0, F.col("confirmed") / F.col("flagged")).alias("precision"),
        F.when(F.col("_frauds") > 0, F.col("confirmed") / F.col("_frauds")).alias("recall"),
    )


def fraud_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed fraud rate by merchant category and country among judged transactions."""
    tune(spark)
    t = _labelled(spark, root)
    return t.groupBy("merchant_cat", "country").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if("label").alias("frauds")
    ).withColumn("fraud_rate", F.col("frauds") / F.col("labelled"))


def score_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Fraud rate per score tenth (1.0 falls in the 0.9 band)."""
    tune(spark)
    t = _labelled(spark, root).where(is_number(F.col("score")))
    band = F.least(F.floor(F.col("score") * 10), F.lit(9)) / F.lit(10.0)
    return t.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if("label").alias("frauds"), F.avg("score").alias("mean_score")
    ).withColumn("fraud_rate", F.col("frauds") / F.col("labelled"))


def storable_verdicts(
    valid: DataFrame, known_tx: DataFrame, stored: DataFrame, start_id: int, delivery: list[str] | None = None
) -> DataFrame:
    """Verdicts to append: transaction known (or null), not stored yet, once per key.

    ``valid`` holds decoded valid verdicts with ``partition, offset``;
    ``known_tx`` the ``tx_id`` values of stored or valid raw transactions.
    Keys compare null-safely. New ids start above ``start_id`` and follow ``delivery``, by default
    the verdicts' times, then partition and offset.
    """
    known = known_tx.select("tx_id").where(F.col("tx_id").isNotNull()).distinct()
    has_tx = valid.where(F.col("tx_id").isNull()).unionByName(valid.join(known, "tx_id", "left_semi"))
    place = delivery or ["partition", "offset"]
    first = earliest_per_key(has_tx.select(*VERDICT_KEY, *place), VERDICT_KEY, place)
    prior = stored.select(*VERDICT_KEY).dropDuplicates(VERDICT_KEY)
    new = first.join(prior, null_safe_key(first, prior, VERDICT_KEY), "left_anti")
    with_ids = assign_serial_ids(new, delivery or ["labeled_at", "partition", "offset"], start_id)
    return with_ids.select("id", *VERDICT_KEY)


def known_transactions(spark: SparkSession, root: str, home: str) -> DataFrame:
    """``tx_id`` of every stored transaction and of every valid one in the raw topic.

    The topic's ids are kept below ``home``, so that a run decodes only the messages that came since the last one.
    """
    manifest = read_manifest(spark, home)
    unread, offsets = unread_messages(read_table(spark, root, "tx_messages"), "tx_messages", manifest)
    if offsets != manifest.offsets:
        folder = new_folder(home, "topic_ids")
        write_table(M.valid_transactions(unread).select("tx_id").distinct(), folder, options=KEY_INDEX)
        manifest = replace(manifest.appended("topic_ids", folder), offsets=offsets, fresh={})
        write_manifest(spark, home, manifest)
    ids = read_table(spark, root, "tx_ledger").select("tx_id")
    kept = manifest.tables.get("topic_ids")
    return ids.unionByName(spark.read.schema("tx_id string").parquet(*kept)) if kept else ids


def ingest_verdicts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Batch ingestion of the whole fraud-labels topic into the verdict table.

    Invalid messages go to ``<out>/quarantine``, verdicts naming no known
    transaction to ``<out>/orphans``; stored verdicts are appended to
    ``<out>/verdicts`` and returned.
    """
    tune(spark)
    out = out_dir or work_dir(spark, "verdict_ingest")
    decoded = M.decode_verdicts(read_table(spark, root, "verdict_feed"))
    write_table(decoded.where(~F.col("valid")).select("partition", "offset", "broker_ts", "reasons", "raw"), f"{out}/quarantine")
    valid = decoded.where("valid")
    known = stored_table(stored_among(valid, known_transactions(spark, root, f"{out}/known"), "tx_id"), "judged-transactions")
    orphans = valid.where(F.col("tx_id").isNotNull()).join(known, "tx_id", "left_anti")
    write_table(orphans.select("partition", "offset", *VERDICT_KEY), f"{out}/orphans")
    stored = read_table(spark, root, "verdicts")
    start = _scalar(stored.agg(F.max("id"))) or 0
    write_table(storable_verdicts(valid, known, stored, int(start)), f"{out}/verdicts")
    return spark.read.schema(VERDICT_SCHEMA).parquet(f"{out}/verdicts")


def current_verdicts(stored: DataFrame, streamed: DataFrame) -> DataFrame:
    """Current verdict per ``tx_id`` over stored then streamed verdicts.

    Latest ``labeled_at`` wins; on a tie the later-stored verdict wins:
    stored verdicts (by id) come before streamed ones, which follow
    ``(broker_ts, partition, offset)``.
    """
    s = stored.where(F.col("tx_id").isNotNull()).select(
        "tx_id", "is_fraud", "labeled_at", "labeled_by",
        F.struct(F.lit(0).alias("src"), F.col("id").alias("a"), F.lit(None).cast("timestamp").alias("b"),
                 F.lit(None).cast("int").alias("c"), F.lit(None).cast("long").alias("d")).alias("_pos"),
    )
    f = streamed.where(F.col("tx_id").isNotNull()).select(
        "tx_id", "is_fraud", "labeled_at", "labeled_by",
        F.struct(F.lit(1).alias("src"), F.lit(None).cast("long").alias("a"), F.col("broker_ts").alias("b"),
                 F.col("partition").alias("c"), F.col("offset").alias("d")).alias("_pos"),
    )
    both = s.unionByName(f)
    best = F.max(F.struct(F.col("labeled_at").isNotNull().alias("k0"), F.col("labeled_at").alias("k1"), F.col("_pos").alias("k2"),
                          "is_fraud", "labeled_at", "labeled_by"))
    out = both.groupBy("tx_id").agg(best.alias("_b"))
    return out.select("tx_id", "_b.is_fraud", "_b.labeled_at", "_b.labeled_by")


# Reference SQL (DuckDB, over views named like the tables) stating what each query returns.

CURRENT_VERDICT_CTE = """
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) AS rn,
           count(*) OVER (PARTITION BY tx_id) AS n
    FROM verdicts WHERE tx_id IS NOT NULL) WHERE rn = 1)
"""

LATEST_VERDICTS_SQL = "WITH" + CURRENT_VERDICT_CTE + """
SELECT tx_id, is_fraud, labeled_by, labeled_at, id, n AS verdicts FROM cur
"""

APPLY_VERDICTS_SQL = "WITH" + CURRENT_VERDICT_CTE + """
SELECT t.tx_id, CASE WHEN c.tx_id IS NOT NULL THEN c.is_fraud ELSE t.is_fraud END AS is_fraud, c.tx_id IS NOT NULL AS is_labeled
FROM tx_ledger t LEFT JOIN cur c ON t.tx_id = c.tx_id
"""

REVIEW_CANDIDATES_CTE = """
cand AS (
  SELECT * FROM tx_ledger t
  WHERE decision = 'VÉRIFIER' AND score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan'
    AND NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.tx_id = t.tx_id))
"""

REVIEW_QUEUE_SQL = "WITH" + REVIEW_CANDIDATES_CTE + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, "timestamp" ASC NULLS LAST, tx_id) AS INTEGER) AS rank,
         tx_id, client_id, score, "timestamp" FROM cand) WHERE rank <= 100
"""

REVIEW_BACKLOG_SQL = "WITH" + REVIEW_CANDIDATES_CTE + """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, count(*) AS pending, min("timestamp") AS oldest,
       (epoch_us((SELECT max(created_at) FROM tx_ledger)) - epoch_us(min("timestamp"))) / 3600000000.0 AS max_age_hours
FROM cand WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

CUSTOMER_HISTORY_SQL = "WITH" + CURRENT_VERDICT_CTE + """,
agg AS (
  SELECT t.client_id, count(*) FILTER (WHERE c.is_fraud) AS frauds,
         avg(t.score) FILTER (WHERE t.score IS NOT NULL AND lower(CAST(t.score AS VARCHAR)) <> 'nan') AS mean_score
  FROM tx_ledger t LEFT JOIN cur c ON t.tx_id = c.tx_id GROUP BY t.client_id)
SELECT p.client_id, CAST(coalesce(p.fraud_history, 0) + coalesce(a.frauds, 0) AS INTEGER) AS fraud_history,
       coalesce(a.mean_score, p.risk_score) AS risk_score
FROM client_profiles p LEFT JOIN agg a ON p.client_id = a.client_id
"""

REVIEWER_WORKLOAD_SQL = "WITH" + CURRENT_VERDICT_CTE + """
SELECT lower(trim(v.labeled_by)) AS reviewer, CAST(timezone('UTC', v.labeled_at) AS DATE) AS day, count(*) AS verdicts,
       count(*) FILTER (WHERE v.is_fraud) AS fraud_verdicts,
       count(*) FILTER (WHERE c.id IS NOT NULL AND v.id <> c.id AND v.is_fraud <> c.is_fraud) AS overturned
FROM verdicts v LEFT JOIN cur c ON v.tx_id = c.tx_id
WHERE v.labeled_at IS NOT NULL GROUP BY ALL
"""

VERDICT_OVERTURNS_SQL = """
WITH o AS (
  SELECT tx_id, is_fraud, row_number() OVER w AS rn, lag(is_fraud) OVER w AS prev
  FROM verdicts WHERE tx_id IS NOT NULL
  WINDOW w AS (PARTITION BY tx_id ORDER BY labeled_at ASC NULLS FIRST, id))
SELECT tx_id, arg_min(is_fraud, rn) AS first_is_fraud, arg_max(is_fraud, rn) AS current_is_fraud,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> is_fraud) AS changes
FROM o GROUP BY tx_id HAVING bool_or(is_fraud) AND bool_or(NOT is_fraud)
"""

LABELLED_CTE = "WITH" + CURRENT_VERDICT_CTE + """,
lab AS (SELECT t.*, c.is_fraud AS label FROM tx_ledger t JOIN cur c ON t.tx_id = c.tx_id)
"""

RULE_PRECISION_BY_SIGNAL_SQL = LABELLED_CTE + """,
f AS (
  SELECT label, coalesce(amount >= 2000, false) AS high_amount, coalesce(country IN ('RU', 'CN', 'NG'), false) AS risky_country,
         coalesce(merchant_cat = 'casino', false) AS risky_merchant FROM lab),
s AS (
  SELECT 'high_amount' AS signal, high_amount AS hit, label FROM f
  UNION ALL SELECT 'risky_country', risky_country, label FROM f
  UNION ALL SELECT 'risky_merchant', risky_merchant, label FROM f
  UNION ALL SELECT 'is_suspicious', high_amount AND risky_country AND risky_merchant, label FROM f)
SELECT signal, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND label) AS confirmed,
       CASE WHEN count(*) FILTER (WHERE hit) > 0 THEN count(*) FILTER (WHERE hit AND label) / count(*) FILTER (WHERE hit) END AS precision,
       CASE WHEN count(*) FILTER (WHERE label) > 0 THEN count(*) FILTER (WHERE hit AND label) / count(*) FILTER (WHERE label) END AS recall
FROM s GROUP BY signal
"""

FRAUD_RATE_BY_SEGMENT_SQL = LABELLED_CTE + """
SELECT merchant_cat, country, count(*) AS labelled, count(*) FILTER (WHERE label) AS frauds,
       count(*) FILTER (WHERE label) / count(*) AS fraud_rate
FROM lab GROUP BY ALL
"""

SCORE_CALIBRATION_SQL = LABELLED_CTE + """
SELECT least(floor(score * 10), 9) / 10 AS band, count(*) AS labelled, count(*) FILTER (WHERE label) AS frauds,
       avg(score) AS mean_score, count(*) FILTER (WHERE label) / count(*) AS fraud_rate
FROM lab WHERE score IS NOT NULL AND lower(CAST(score AS VARCHAR)) <> 'nan' GROUP BY 1
"""

VERDICT_LATENCY_PROFILE_SQL = """
WITH v AS (
  SELECT v.id, v.tx_id, v.labeled_by, v.labeled_at, t."timestamp" AS event_ts
  FROM verdicts v JOIN tx_ledger t ON v.tx_id = t.tx_id
  WHERE v.labeled_at IS NOT NULL AND t."timestamp" IS NOT NULL
), r AS (
  SELECT labeled_by, labeled_at,
    row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at, id) = 1 AS is_first,
    row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC, id DESC) = 1 AS is_current,
    (epoch_us(labeled_at) - epoch_us(event_ts)) / 1e6 AS lat
  FROM v
)
SELECT lower(trim(labeled_by)) AS labeled_by, CAST(labeled_at AS DATE) AS day, count(*) AS verdicts,
  count(*) FILTER (WHERE is_first) AS first_verdicts,
  count(*) FILTER (WHERE is_current) AS current_verdicts,
  avg(lat) AS mean_latency_s, max(lat) AS max_latency_s,
  avg(lat) FILTER (WHERE is_first) AS mean_first_latency_s,
  count(*) FILTER (WHERE lat >= 0 AND lat <= 3600) AS within_1h,
  count(*) FILTER (WHERE lat < 0) AS early_verdicts
FROM r GROUP BY 1, 2
"""

BUILD_CASE_FILES_SQL = """
WITH current AS (
  SELECT tx_id, is_fraud FROM verdicts WHERE tx_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY labeled_at DESC NULLS LAST, id DESC) = 1
), t AS (SELECT l.* EXCLUDE (is_fraud), c.is_fraud FROM tx_ledger l LEFT JOIN current c ON c.tx_id = l.tx_id),
candidates AS (
  SELECT * FROM t WHERE decision = 'VÉRIFIER' AND score IS NOT NULL AND NOT isnan(score) AND is_fraud IS NULL
), past AS (
  SELECT c.tx_id, row_number() OVER (PARTITION BY c.tx_id ORDER BY h."timestamp" DESC, h.tx_id DESC) AS place,
    {'tx_id': h.tx_id, 'timestamp': h."timestamp", 'amount': h.amount, 'currency': h.currency, 'country': h.country,
     'merchant_cat': h.merchant_cat, 'is_fraud': h.is_fraud} AS shown
  FROM candidates c JOIN t h ON h.client_id = c.client_id
    AND (h."timestamp" < c."timestamp" OR h."timestamp" = c."timestamp" AND h.tx_id < c.tx_id)
), recents AS (SELECT tx_id, list(shown ORDER BY place) AS recent FROM past WHERE place <= 10 GROUP BY tx_id),
frauds AS (SELECT client_id, count(*) AS frauds FROM t WHERE is_fraud GROUP BY client_id)
SELECT c.tx_id, c.client_id, score, credit_limit, country_declared, coalesce(frauds, 0) AS frauds, coalesce(recent, []) AS recent
FROM candidates c LEFT JOIN recents USING (tx_id) LEFT JOIN frauds f ON f.client_id = c.client_id
  LEFT JOIN client_profiles p ON p.client_id = c.client_id
"""
