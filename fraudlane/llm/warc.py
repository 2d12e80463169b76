"""WARC archives: a writer for pages and a Spark data source that reads records back.

The reader plans partitions from file sizes. It parses a record's headers first; predicates on them
are pushed down, and the payload of a record that fails one is skipped without being read.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, IsNotNull

from fraudlane.sources.sinks import stored

SCHEMA = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload binary"
#: Column of each WARC header.
HEADERS = {
    "warc-record-id": "record_id", "warc-type": "record_type", "warc-target-uri": "target_uri",
    "warc-refers-to": "refers_to", "warc-payload-digest": "payload_digest",
}
#: Payloads from this many bytes are stored once; later captures revisit them.
REVISIT_BYTES = 1000
_LINE = "\r\n"
_BATCH_BYTES = 8 << 20


def page_records(pages: DataFrame, id_col: str, url_col: str, html_col: str, revisit_from: int = REVISIT_BYTES) -> DataFrame:
    """Type, payload and digest of each page's record: ``id``, ``url``, ``html``, ``digest``, ``refers_to``.

    Of pages with equal payloads of at least ``revisit_from`` bytes the one with the largest id is the
    response, to which the others refer. Pages without an id are always responses, and so is each row of a repeated response.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    shared = (
        rows.where(F.octet_length("html") >= revisit_from).groupBy("digest").agg(F.max("id").alias("response"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    # Few payloads are shared. Stored, their table has a known size, by which Spark can send it to the pages instead of shuffling these.
    shared = stored(shared, "shared-payloads")
    refers_to = F.when((F.octet_length("html") >= revisit_from) & (F.col("response") != F.col("id")), F.col("response"))
    return rows.join(shared, "digest", "left").withColumn("refers_to", refers_to).drop("response")


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``page_records`` as WARC 1.1 files below ``path``, in any store that Spark writes to."""

    def header(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(_LINE))).otherwise("")

    response = F.col("refers_to").isNull()
    http = _LINE.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", ""])
    block = F.concat(F.lit(http), F.when(response, F.col("html")).otherwise(""))
    record = F.concat(
        F.lit("WARC/1.1" + _LINE),
        header("WARC-Type", F.when(response, "response").otherwise("revisit")),
        header("WARC-Record-ID", F.format_string("<urn:page:%d>", "id")),
        header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        header("WARC-Profile", F.when(~response, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        header("WARC-Refers-To", F.when(~response, F.format_string("<urn:page:%d>", "refers_to"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_LINE),
        block,
    )
    records.select(record.alias("value")).write.option("lineSep", _LINE * 2).text(path)


@dataclass
class Files(InputPartition):
    """Archive files that one task reads."""

    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path, self.wanted = options["path"], {}
        self.task_bytes = int(options.get("taskbytes", 64 << 20))

    def pushFilters(self, filters: list) -> Iterator:
        """Take equality and membership tests of header columns; Spark applies the rest."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS.values() and isinstance(f, EqualTo | In):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and name == "record_type"):
                yield f

    def partitions(self) -> list[Files]:
        from pyarrow import fs

        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        plan, size = [Files([])], 0
        for info in sorted((f for f in found if f.is_file and f.size and f.base_name[0] not in "._"), key=lambda f: f.path):
            if size and size + info.size > self.task_bytes:
                plan.append(Files([]))
                size = 0
            plan[-1].paths.append(info.path)
            size += info.size
        return plan

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        store, _ = fs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw, 1 << 20)
                for row in read_records(stream, self.wanted):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if size >= _BATCH_BYTES or len(rows) >= 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [*HEADERS.values(), "payload"]
    kinds = [pa.string()] * len(HEADERS) + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_records(stream, wanted: dict[str, set]) -> Iterator[tuple]:
    """Records of one archive whose headers have the wanted values; other payloads are skipped."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers.get("content-length", 0))
        row = [headers.get(h) for h in HEADERS]
        if any(row[i] not in wanted.get(column, {row[i]}) for i, column in enumerate(HEADERS.values())):
            stream.seek(size, io.SEEK_CUR)
            continue
        block = stream.read(size)
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield (*row, block)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``: one row per record; see ``SCHEMA``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(dict(self.options))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives below ``path``, a URI or a local folder."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").load(path)


def page_number(record_id: str) -> Column:
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def archived_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record below ``path``: ``id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Size and digest come from the payload itself; a revisit takes those of the response it refers to.
    """

    def responses() -> DataFrame:  # a load of its own each time: Spark keeps one set of pushed filters per load
        return read_warc(spark, path).where("record_type = 'response'").select(
            page_number("record_id").alias("id"),
            F.octet_length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
        )

    revisits = read_warc(spark, path).where("record_type = 'revisit'").select(
        page_number("record_id").alias("page"), page_number("refers_to").alias("id"), F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest")
    )
    resolved = revisits.join(responses().distinct(), ["id", "payload_digest"], "left").select(
        F.col("page").alias("id"), "payload_bytes", "payload_digest", F.lit("revisit").alias("record_type"), F.col("id").alias("refers_to")
    )
    return responses().withColumns({"record_type": F.lit("response"), "refers_to": F.lit(None).cast("bigint")}).union(resolved)
