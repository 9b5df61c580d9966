"""Web archives (WARC 1.1) without repeated payloads.

Of the records with one payload, the first keeps it as a response; the others become
revisit records, which name the response they repeat. Headers alone are shuffled by
payload to find that out, so a payload that a third of all rows share is no burden.

Spark writes and reads the archives as text whose separator is the end, or the start,
of a record, so large files are read in parallel, no file is held in memory, and a
lost task is simply run again. The first header of every record is a boundary made up
for the archive, as in a multipart message, so that no payload can look like a record.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paddock.llm.text import join_spread, settled

VERSION = "WARC/1.1\r\n"
_END = "\r\n\r\n"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def digest(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32."""
    def four(value: Column) -> Column:  # five hex digits make four of base 32
        return F.concat(*(F.substring(F.lit(_BASE32), F.shiftright(value, s).bitwiseAND(F.lit(31)) + 1, F.lit(1))
                          for s in (15, 10, 5, 0)))

    # an array of one, as a function of its member works the hash out once
    parts = F.transform(F.array(F.sha1(payload)), lambda sha: F.array(
        *(F.conv(F.substring(sha, 5 * i + 1, 5), 16, 10).cast("int") for i in range(8))))
    return F.when(payload.isNotNull(), F.array_join(F.transform(parts[0], four), ""))


def _record_id(id_column: str) -> Column:
    """An id made of a row's own id and payload, the same whenever it is made."""
    name = F.md5(F.concat_ws("\n", F.coalesce(F.col(id_column).cast("string"), F.lit("-")), "digest"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(
        name, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def _now() -> Column:
    return F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())


def _line(name: str, value: Column | str) -> Column:
    """One header line; none where the value is null. A line break in a value would
    begin another header, so it becomes a space."""
    text = F.regexp_replace(F.lit(value) if isinstance(value, str) else value.cast("string"), r"[\r\n]+", " ")
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit("\r\n")), F.lit(""))


def _record(boundary: str, kind: str, first: Column, payload: Column, id_column: str, url: str) -> Column:
    """A whole record. Its block is an HTTP response, which a revisit has without
    its body but with the body's length."""
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("size")), F.lit("\r\n"))
    return F.concat(
        F.lit(VERSION), _line("Archive-Boundary", boundary), _line("WARC-Type", kind),
        _line("WARC-Record-ID", _record_id(id_column)),
        _line("WARC-Date", F.date_format(_now(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.col(url)), _line("Archive-Page", F.col(id_column)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), _line("WARC-Refers-To", first),
        _line("WARC-Profile", F.when(first.isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", F.octet_length(head) + F.octet_length(payload)), F.lit("\r\n"), head, payload)


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0, id_column: str = "page_id",
                  url: str = "url", payload: str = "html", compression: str = "none") -> str:
    """Writes one record for each row into a new folder; returns the boundary to read
    the archive with.

    Payloads of ``min_bytes`` or more are stored once, with the row of smallest id.
    Rows that share that id too are all responses. A null payload is empty; a null id
    comes after others. Other columns are left out.
    """
    boundary = uuid.uuid4().hex
    rows = pages.select(F.col(id_column).alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumns({"digest": digest(F.col("payload")), "size": F.octet_length("payload")})
    headers = settled(rows.select("id", "url", "digest", "size"))
    # a struct in front of the id puts missing ids last
    order = F.struct(F.col("id").isNull().alias("missing"), "id")
    first = (headers.where(F.col("size") >= min_bytes).groupBy("digest")
             .agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
             .select("digest", F.col("first.id").alias("first_id")))
    again = ~F.col("id").eqNullSafe(F.col("first_id"))
    revisits = join_spread(headers, first, "digest").where(again)
    referred = revisits.withColumn("refers_to", _record_id("first_id"))
    # written first, so that Spark knows its size: if small, payloads need no shuffle
    gone = settled(revisits.select("id", "digest").distinct())
    same = [F.col("r.id").eqNullSafe(F.col("g.id")), F.col("r.digest") == F.col("g.digest")]
    responses = rows.alias("r").join(gone.alias("g"), same, "left_anti")
    none = F.lit(None).cast("string")
    records = responses.select(_record(boundary, "response", none, F.col("payload").cast("string"), "id", "url")).union(
        referred.select(_record(boundary, "revisit", F.col("refers_to"), F.lit(""), "id", "url")))
    records.write.option("lineSep", _END).option("compression", compression).text(folder)
    return boundary


def _header(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?i)(?:^|\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str, boundary: str | None = None) -> DataFrame:
    """``record_type``, ``record_id``, ``page``, ``url``, ``payload_digest``,
    ``refers_to`` (a record id), ``payload`` (binary; null for revisits) and ``whole``.

    Without a boundary, as for archives from elsewhere, a record ends where the next
    line with the version stands. ``whole`` is false for one cut short by that.
    """
    start = VERSION + (f"Archive-Boundary: {boundary}\r\n" if boundary else "")
    records = spark.read.option("lineSep", start).text(folder).where("value != ''")
    parts = records.select(F.substring_index("value", _END, 1).alias("header"), "value")
    block = F.expr("substring(cast(value AS binary), octet_length(header) + 5)")
    length = _header("Content-Length").cast("long")
    sized = parts.select("header", block.alias("block"), length.alias("length"))
    body = F.expr("substring(block, 1, cast(length AS int))")
    head = F.octet_length(F.substring_index(body.cast("string"), _END, 1)) + 4
    return sized.select(
        _header("WARC-Type").alias("record_type"), _header("WARC-Record-ID").alias("record_id"),
        _header("Archive-Page").alias("page"), _header("WARC-Target-URI").alias("url"),
        F.regexp_replace(_header("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _header("WARC-Refers-To").alias("refers_to"),
        F.when(_header("WARC-Type") != "revisit", F.substring(body, head + 1, F.col("length").cast("int")))
        .alias("payload"), (F.octet_length("block") >= F.col("length")).alias("whole"))


def resolve(records: DataFrame) -> DataFrame:
    """``records`` with ``payload_bytes``, the ``payload_digest`` worked out anew, and
    ``refers_to_page``: those of a revisit come from the response it refers to, and
    are null where that is missing. Payloads themselves stay where they are."""
    found = settled(records.select(
        *(c for c in records.columns if c not in ("payload", "payload_digest")),
        F.octet_length("payload").cast("long").alias("own_bytes"), digest(F.col("payload")).alias("own_digest")))
    first = (found.where("record_type != 'revisit'").groupBy(F.col("record_id").alias("refers_to"))
             .agg(F.first("own_bytes").alias("bytes"), F.first("own_digest").alias("digest"),
                  F.first("page").alias("refers_to_page")))
    own = [c for c in found.columns if not c.startswith("own_")]
    none = {"refers_to_page": F.lit(None).cast("string"), "bytes": F.lit(None).cast("long"),
            "digest": F.lit(None).cast("string")}
    asked = found.where("refers_to IS NOT NULL").select("refers_to").distinct()
    known = first.join(asked, "refers_to", "right")
    every = join_spread(found.where("refers_to IS NOT NULL"), known, "refers_to").unionByName(
        found.where("refers_to IS NULL").withColumns(none))
    return every.select(*own, "refers_to_page", F.coalesce("own_bytes", "bytes").alias("payload_bytes"),
                        F.coalesce("own_digest", "digest").alias("payload_digest"))
