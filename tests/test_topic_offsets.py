"""Streams over landed topics: by offset, across restarts and rewritten files."""

import shutil

from pyspark.sql import functions as F

from fraudlane.config import TOPIC_LABELS, TOPIC_RAW
from fraudlane.sources.tables import read_table, read_topic
from fraudlane.streaming import jobs as S


def _land(rows, folder, files=2):
    rows.repartitionByRange(files, "partition", "offset").sortWithinPartitions("partition", "offset").write.mode("append").option("parquet.block.size", 64 << 10).parquet(str(folder))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_goes_on_from_offsets_whatever_happens_to_the_files(spark, sf001, tmp_path):
    topic = read_table(spark, sf001, "tx_messages")
    half = topic.groupBy("partition").agg(F.expr("percentile_approx(offset, 0.5)").alias("half"))
    early = topic.join(half, "partition").where("offset <= half").select(topic.columns)
    folder, out = tmp_path / "topics" / TOPIC_RAW, tmp_path / "out"
    transport = {"kind": "files", "root": str(tmp_path / "topics")}

    def run():
        rows = read_topic(spark, transport, TOPIC_RAW, streaming=True)
        query = rows.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
        return spark.read.parquet(f"{out}/rows").select(topic.columns)

    _land(early, folder)
    assert _rows(run()) == _rows(early)
    # The old files are merged into one that mixes all partitions, and the rest of the topic lands.
    shutil.rmtree(folder)
    early.coalesce(1).write.parquet(str(folder))
    _land(topic.join(half, "partition").where("offset > half").select(topic.columns), folder)
    for _ in range(2):
        assert _rows(run()) == _rows(topic)


def test_jobs_give_the_same_rows_from_a_topic_as_from_its_table(spark, sf001, tmp_path):
    for name, topic in (("tx_messages", TOPIC_RAW), ("verdict_feed", TOPIC_LABELS)):
        _land(read_table(spark, sf001, name), tmp_path / topic)
    transport = {"kind": "files", "root": str(tmp_path)}
    for job, leave_out in ((S.score_transaction_stream, "created_at"), (S.stream_current_verdicts, ""), (S.land_topics_stream, "")):
        assert _rows(job(spark, sf001, transport=transport).drop(leave_out)) == _rows(job(spark, sf001).drop(leave_out))
