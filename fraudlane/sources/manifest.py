"""The tables that jobs keep from run to run, named by one manifest.

A job writes new files first and then adds one row to ``<home>/manifest``. That row names the folders of every
kept table and how far each topic partition was read. It is a single file, so all tables move on together;
files of a job that failed before are simply never named. One job at a time may write to a home folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: Session setting that names the home folder. Where it is set, every job reads the kept tables.
HOME_SETTING = "spark.fraudlane.home"
_SCHEMA = "version bigint, tables map<string,array<string>>, fresh map<string,array<string>>, offsets map<string,bigint>"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str, format: str = "parquet") -> DataFrame:
    """A stored folder, or an empty frame of ``schema`` when nothing was written yet."""
    try:
        return spark.read.schema(schema).format(format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Manifest:
    """``tables`` names each kept table's folders, ``fresh`` those added since the last complete cycle, and
    ``offsets`` the last offset read of each ``<topic table>/<partition>``."""

    version: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    fresh: dict[str, list[str]] = field(default_factory=dict)
    offsets: dict[str, int] = field(default_factory=dict)

    def appended(self, name: str, folder: str, *seed: str) -> Manifest:
        """``folder`` added to a table, which starts with the files at ``seed`` if there are any."""
        tables = self.tables | {name: [*self.tables.get(name, seed), folder]}
        return replace(self, tables=tables, fresh=self.fresh | {name: [*self.fresh.get(name, []), folder]})

    def replaced(self, name: str, folder: str) -> Manifest:
        return replace(self, tables=self.tables | {name: [folder]})


def read_manifest(spark: SparkSession, home: str) -> Manifest:
    """The newest manifest below ``home``, an empty one if no job has stored anything."""
    row = read_or_empty(spark, f"{home}/manifest", _SCHEMA).orderBy(F.desc("version")).first()
    return Manifest(**row.asDict()) if row else Manifest()


def write_manifest(spark: SparkSession, home: str, manifest: Manifest) -> None:
    """Make ``manifest`` the newest one."""
    row = (manifest.version + 1, manifest.tables, manifest.fresh, manifest.offsets)
    spark.createDataFrame([row], _SCHEMA).coalesce(1).write.mode("append").parquet(f"{home}/manifest")


def new_folder(home: str, name: str) -> str:
    return f"{home}/{name}/{uuid.uuid4().hex}"


def unread_messages(topic: DataFrame, name: str, manifest: Manifest) -> tuple[DataFrame, dict[str, int]]:
    """Messages of a landed topic beyond the offsets read so far, and the offsets with these messages included.

    The condition on partition and offset reaches the Parquet scan, whose statistics skip what was read before.
    """
    read = {int(key.rpartition("/")[2]): offset for key, offset in manifest.offsets.items() if key.rpartition("/")[0] == name}
    known = [f"(partition = {p} AND offset > {offset})" for p, offset in sorted(read.items())]
    if known:
        topic = topic.where(f"partition NOT IN ({', '.join(map(str, sorted(read)))}) OR " + " OR ".join(known))
    ends = {f"{name}/{r['partition']}": r["last"] for r in topic.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
    return topic, manifest.offsets | ends
