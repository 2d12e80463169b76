"""From raw documents to packed training sequences.

``run`` applies the stages in order. Every stage works on all documents that the one before it kept and
writes its result to the shared folder named by ``spark.checkpoint.dir``, where the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudlane.llm import jobs
from fraudlane.sources.sinks import stored
from fraudlane.sources.tables import read_table

STAGES = [
    ("quality classifier", jobs.keep_good),
    ("language identification", jobs.keep_known_languages),
    ("near-duplicate removal", jobs.keep_one_of_each_group),
    ("benchmark decontamination", jobs.drop_benchmark_leaks),
    ("sequence packing", jobs.pack_kept),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents under ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
