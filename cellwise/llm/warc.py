r"""Web pages as WARC archives, and an index of archives that may hold anything.

Archives are large, so tasks read parts of a file that begin anywhere.  A
record begins with the text ``WARC/1.0`` or ``WARC/1.1``, but so may a line inside a payload.
Every task therefore only reports candidates: where the text stands, and where
the next record would begin if this were one.  From the start of each file the
chain of these links is followed by pointer jumping, which doubles the stretch
it covers with every round.  Candidates off the chain are payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cellwise.llm.texts import read_table, same, saved
from cellwise.session import shared_dir
from cellwise.sources.tables import new_version

MAGIC = b"WARC/1."
VERSIONS = (b"0\r\n", b"1\r\n")  # what may follow it
END = "\r\n\r\n"
MOST_DIGITS = 18  # of a length that fits a long; longer ones are damage
STRETCH = 1 << 26  # bytes of a file whose candidates one task puts in order
PAGE_ID = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32."""
    hexadecimal = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexadecimal, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, folder: str, date: str = "2020-01-01T00:00:00Z") -> None:
    """Write ``page_id, url, html`` as records of uncompressed WARC files in a new folder.

    Of pages with equal html the one with the largest id is a response and the others are revisits of it.
    Null html is empty, and line breaks in a url are escaped.  Rows with one id and equal html are all responses
    if that id is the largest.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select("page_id", "url", payload.alias("html"), base32_sha1(payload.cast("binary")).alias("digest"))
    # Written first, so that Spark knows its size and need not shuffle the pages if few are repeated.
    repeated = saved(own.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-pages")
    own = own.join(repeated, "digest", "left").withColumn("revisit", F.col("n").isNotNull() & ~same(F.col("page_id"), F.col("latest")))

    def record_id(page_id: str) -> Column:
        return F.concat(F.lit(f"<{PAGE_ID}"), F.coalesce(F.col(page_id).cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit(END))
    block = F.when(F.col("revisit"), http).otherwise(F.concat(http, "html"))
    fields = {
        "WARC-Type": F.when(F.col("revisit"), "revisit").otherwise("response"), "WARC-Record-ID": record_id("page_id"), "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "WARC-Refers-To": F.when(F.col("revisit"), record_id("latest")),
        "WARC-Profile": F.when(F.col("revisit"), "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
        "Content-Type": F.lit("application/http; msgtype=response"), "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit("")) for name, value in fields.items()]
    own.select(F.concat(F.lit((MAGIC + VERSIONS[0]).decode()), *lines, F.lit("\r\n"), block).alias("value")).write.option("lineSep", END).text(folder)


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in data.split(b"\r\n"))
    return {name.strip().lower().decode("latin-1"): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def _length(fields: dict[str, str]) -> int | None:
    value = fields.get("content-length", "")
    return int(value) if value.isdecimal() and len(value) <= MOST_DIGITS else None


def _http_payload(block: bytes) -> tuple[int, str]:
    payload = block.partition(b"\r\n\r\n")[2]
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _pieces(spark: SparkSession, folder: str) -> DataFrame:
    """What follows each ``WARC/1.``, in the order in which a task reads a part of a file."""
    return spark.read.option("lineSep", MAGIC.decode()).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("piece"))


CANDIDATE = ("file string, part long, place long, size long, next_place long, type string, record_id string, refers_to string, uri string, "
             "payload_bytes long, payload_digest string, whole boolean")


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places count from the part's first piece; a piece without sensible headers has no next place."""
    at, place = None, 0
    for batch in batches:
        rows = []
        for file, part, piece in zip(*(batch.column(c).to_pylist() for c in ("file", "part", "piece"))):
            if (file, part) != at:
                at, place = (file, part), 0
            head, found, block = piece.partition(b"\r\n\r\n")
            fields = _headers(head) if found and head.startswith(VERSIONS) else {}
            row = dict.fromkeys(FIELDS) | {"file": file, "part": part, "place": place, "size": len(piece) + len(MAGIC)}
            if (length := _length(fields)) is not None:
                row |= {"next_place": place + len(MAGIC) + len(head) + 4 + length + len(END), "type": fields.get("warc-type"), "record_id": fields.get("warc-record-id"),
                        "refers_to": fields.get("warc-refers-to"), "uri": fields.get("warc-target-uri"), "whole": len(block) >= length}
                if row["type"] == "revisit":
                    row |= {"payload_bytes": _length(_headers(block.partition(b"\r\n\r\n")[0])), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
                elif row["whole"]:
                    row["payload_bytes"], row["payload_digest"] = _http_payload(block[:length])
            rows.append(row)
            place += row["size"]
        yield pa.RecordBatch.from_pylist(rows, ARROW_CANDIDATE)


FIELDS = [field.split()[0] for field in CANDIDATE.split(", ")]
_ARROW = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_()}
ARROW_CANDIDATE = pa.schema([(field.split()[0], _ARROW[field.split()[1]]) for field in CANDIDATE.split(", ")])


def reachable(links: DataFrame) -> DataFrame:
    """``file, start`` of the candidates that a file's beginning leads to; ``links`` has ``file, start, next``."""
    starts = links.select("file", F.col("start").alias("next"))
    jumps = saved(links.join(starts, ["file", "next"], "left_semi"), "record-jumps")
    found = [links.where("start = 0").select("file", "start")]
    while True:
        # Every record found so far is one jump before a new one; then jumps get twice as long.
        new = saved(reduce(DataFrame.unionByName, found).join(jumps, ["file", "start"]).select("file", F.col("next").alias("start")), "records-reached")
        if new.isEmpty():
            return reduce(DataFrame.unionByName, found)
        found.append(new)
        onward = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = saved(jumps.join(onward, ["file", "next"]).select("file", "start", F.col("after").alias("next")), "record-jumps")


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``file, start, type, record_id, refers_to, uri, payload_bytes, payload_digest`` of every record in WARC files.

    The payload is what follows the HTTP headers; for revisits its size and digest are those of the record
    they refer to.  A file ends where its chain breaks, and a last record that claims more than is there ends
    with the file.  Empty files have no records.
    """
    pieces = _pieces(spark, folder)
    candidates = saved(pieces.mapInArrow(_candidates, CANDIDATE), "record-candidates")
    parts = candidates.groupBy("file", "part").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(W.partitionBy("file").orderBy("part"))
    parts = parts.select("file", "part", (upto - F.col("size") - len(MAGIC)).alias("base"), (F.sum("size").over(W.partitionBy("file")) - len(MAGIC)).alias("file_end"))
    placed = candidates.join(parts, ["file", "part"]).withColumns({"start": F.col("base") + F.col("place"), "next": F.col("base") + F.col("next_place")})
    placed = placed.where("start >= 0")
    records = placed.join(reachable(placed.where("next is not null").select("file", "start", "next")), ["file", "start"])

    # Payloads that were cut at the magic text inside them are put together from all their pieces.
    cut = saved(records.where("not whole and type <> 'revisit'").select("file", F.col("start").alias("record"), F.least("next", "file_end").alias("end")), "cut-records")
    names = ["file", "start", "type", "record_id", "refers_to", "uri"]
    if cut.isEmpty():
        return records.select(*names, "payload_bytes", "payload_digest")
    joined = (pieces.mapInArrow(_with_places, "file string, part long, place long, piece binary").join(_inside(placed, cut), ["file", "part", "place"])
              .groupBy("file", "record").agg(F.array_sort(F.collect_list(F.struct("start", "piece"))).alias("pieces"))
              .mapInArrow(_joined_payloads, "file string, record long, bytes long, digest string")
              .withColumnRenamed("record", "start"))
    return records.join(joined, ["file", "start"], "left").select(
        *names, F.coalesce("bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("digest", "payload_digest").alias("payload_digest"))


def _inside(placed: DataFrame, cut: DataFrame) -> DataFrame:
    """``file, part, place, start, record`` of the candidates within records that were cut.

    Records don't overlap, so the one that a candidate lies in is the last to begin before it.  A record is
    also listed in every later stretch of the file that it reaches, so that stretches are sorted separately.
    """
    def stretch(place: Column) -> Column:
        return F.floor(place / STRETCH)

    own = cut.select("file", F.explode(F.sequence(stretch(F.col("record")), stretch(F.col("end") - 1))).alias("stretch"), "record", "end")
    own = own.withColumn("start", F.greatest("record", F.col("stretch") * STRETCH))
    both = placed.select("file", stretch(F.col("start")).alias("stretch"), "part", "place", "start").unionByName(own, allowMissingColumns=True)
    # Where both begin at one place, the record comes first.
    before = W.partitionBy("file", "stretch").orderBy("start", F.col("record").asc_nulls_last()).rowsBetween(W.unboundedPreceding, 0)
    last = F.last(F.when(F.col("record").isNotNull(), F.struct("record", "end")), ignorenulls=True).over(before)
    return (both.withColumn("last", last).where("place is not null and start < last.end")
            .select("file", "part", "place", "start", F.col("last.record").alias("record")))


def _with_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    at, place = None, 0
    for batch in batches:
        places = []
        for file, part, size in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist(), pc.binary_length(batch.column("piece")).to_pylist()):
            if (file, part) != at:
                at, place = (file, part), 0
            places.append(place)
            place += size + len(MAGIC)
        yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("part"), pa.array(places, pa.int64()), batch.column("piece")], ["file", "part", "place", "piece"])


def _joined_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = []
        for pieces in batch.column("pieces").to_pylist():
            record = MAGIC.join(p["piece"] for p in pieces)
            head, _, block = record.partition(b"\r\n\r\n")
            sizes.append(_http_payload(block[: int(_headers(head)["content-length"])]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("record"), pa.array([s for s, _ in sizes], pa.int64()), pa.array([d for _, d in sizes], pa.string())],
            ["file", "record", "bytes", "digest"])


def archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and list them as read back."""
    folder = new_version(f"{shared_dir(spark)}/cellwise-llm", "archives")
    write_archives(read_table(spark, tables_dir, "pages"), folder)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, f"<{PAGE_ID}(-?[0-9]+)>", 1).try_cast("long")

    return index_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))
