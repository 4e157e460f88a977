"""WARC archives as a Spark data source.

Reading plans one partition for each file. Equality and IN conditions on the
record type, and equality on other header fields, reach the reader: it parses
a record's headers first and steps over the payload of records that fail them,
without reading it. Writing makes one file for each task; the driver then
writes a list of the job's finished files. Readers of the folder see the files
of all lists, so attempts that failed or ran twice leave no records, and
archives from elsewhere, plain or gzipped. A job that overwrites deletes
nothing: its list also names what no longer counts.

Files are opened through Arrow's file systems, which all executors must reach.
"""

from __future__ import annotations

import base64
import gzip
import io
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from clicklab.llm.tables import small_side

SCHEMA = "record_type string, record_id string, target_uri string, payload_digest string, payload_bytes long, refers_to string, payload binary"
#: Header field of each column but the payload.
FIELDS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI", "payload_digest": "WARC-Payload-Digest", "payload_bytes": "X-Payload-Length", "refers_to": "WARC-Refers-To"}
FINISHED = "_finished"
PART = re.compile(r"part-[0-9a-f]{32}\.warc")
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _visible(system: pafs.FileSystem, folder: str) -> tuple[list[str], list[str]]:
    """(archives whose records count, lists of finished files) of a folder."""
    names = [x.base_name for x in system.get_file_info(pafs.FileSelector(folder))]
    lists, lines = [n for n in names if n.startswith(FINISHED)], {}
    for name in lists:
        with system.open_input_stream(f"{folder}/{name}") as f:
            lines[name] = f.read().decode().split("\n")
    gone = {x[1:] for own in lines.values() for x in own if x.startswith("-")}
    found = {n for n in names if n.endswith((".warc", ".warc.gz")) and not (lists and PART.fullmatch(n))}
    found.update(x for name, own in lines.items() if name not in gone for x in own if x and not x.startswith("-"))
    return sorted(found - gone), lists


@dataclass
class Archive(InputPartition):
    path: str


@dataclass
class Written(WriterCommitMessage):
    name: str


def _header(row: dict, date: str) -> bytes:
    http = row["record_type"] in ("response", "revisit")
    body = b"" if row["record_type"] == "revisit" else HTTP * http + (row["payload"] or b"")
    lines = [("WARC-Date", date), ("Content-Length", str(len(body))), ("Content-Type", "application/http; msgtype=response" if http else "application/octet-stream")]
    if row["record_type"] == "revisit":
        lines.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    for column, field in FIELDS.items():
        value = row[column]
        if value is None:
            continue
        if column == "payload_digest":
            value = "sha1:" + base64.b32encode(bytes.fromhex(value)).decode()
        elif column in ("record_id", "refers_to"):
            value = f"<{value}>"
        lines.append((field, re.sub(r"[\r\n]+", " ", str(value))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines).encode() + b"\r\n" + body + b"\r\n\r\n"


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, date: str, overwrite: bool) -> None:
        self.path, self.date, self.overwrite = path, date, overwrite

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        name = f"part-{uuid.uuid4().hex}.warc"
        with system.open_output_stream(f"{folder}/{name}") as out:
            for batch in batches:
                for k in range(0, batch.num_rows, 100):
                    for row in batch.slice(k, 100).to_pylist():
                        out.write(_header(row, self.date))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        names = sorted(m.name for m in messages if m)
        if self.overwrite:
            archives, lists = _visible(system, folder)
            names += [f"-{n}" for n in [*archives, *lists] if n not in names]
        with system.open_output_stream(f"{folder}/{FINISHED}-{uuid.uuid4().hex}") as out:
            out.write("\n".join(names).encode())

    def abort(self, messages: list[Written | None]) -> None:
        system, folder = _open(self.path)
        for m in filter(None, messages):
            system.delete_file(f"{folder}/{m.name}")


class WarcReader(DataSourceReader):
    def __init__(self, path: str) -> None:
        self.path = path
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in FIELDS:
                values = set(f.value) if isinstance(f, In) else {f.value}
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[Archive]:
        system, folder = _open(self.path)
        scheme = self.path.rstrip("/")
        return [Archive(f"{scheme}/{n}") for n in _visible(system, folder)[0]]

    def read(self, partition: Archive | None) -> Iterator[tuple]:
        if partition is None or not getattr(partition, "path", None):
            return
        system, path = _open(partition.path)
        with system.open_input_file(path) as raw, gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw) as file:
            while line := file.readline():
                if not line.strip():  # between records
                    continue
                fields = {}
                while (line := file.readline()).strip():
                    name, _, value = line.decode(errors="replace").partition(":")
                    fields[name.strip().lower()] = value.strip()
                length = int(fields["content-length"])
                row = {c: fields.get(f.lower()) for c, f in FIELDS.items()}
                row["payload_bytes"] = None if row["payload_bytes"] is None else int(row["payload_bytes"])
                if re.fullmatch("sha1:[A-Z2-7]{32}", row["payload_digest"] or ""):
                    row["payload_digest"] = base64.b32decode(row["payload_digest"].removeprefix("sha1:")).hex()
                for c in ("record_id", "refers_to"):
                    row[c] = row[c] and row[c].strip("<>")
                if any(row[c] not in values for c, values in self.wanted.items()):
                    file.seek(length, io.SEEK_CUR)
                    continue
                payload = file.read(length)
                if len(payload) < length:
                    raise EOFError(f"{partition.path} ends within a record")
                if fields.get("content-type", "").startswith("application/http"):
                    payload = payload.partition(b"\r\n\r\n")[2]
                yield (*row.values(), None if row["record_type"] == "revisit" else payload)


class WarcSource(DataSource):
    """``format("warc")``: path; for writing also ``date``, the WARC-Date of the records."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"), overwrite)


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known, and let Spark pass conditions to Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", least: int = 1000) -> DataFrame:
    """A WARC record for each page, in the columns of the source.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id is a response and the others are revisits that refer to it;
    smaller pages are all responses. Null html is an empty payload. Rows that
    repeat the largest id are all responses, and so are rows without an id.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.cast("binary").alias("payload"), F.sha1(payload).alias("digest"), F.octet_length(payload).cast("long").alias("size"))
    shared = pages.where(F.col("size") >= least).groupBy("digest", "size").agg(F.count("*").alias("n"), F.max("id").alias("last")).where("n > 1").drop("n")
    pages = pages.join(small_side(shared), ["digest", "size"], "left")
    again = F.coalesce(F.col("id") < F.col("last"), F.lit(False))
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    return pages.select(
        F.when(again, "revisit").otherwise("response").alias("record_type"), name("id").alias("record_id"), F.col("url").alias("target_uri"), F.col("digest").alias("payload_digest"),
        F.col("size").alias("payload_bytes"), F.when(again, name("last")).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"),
    )
