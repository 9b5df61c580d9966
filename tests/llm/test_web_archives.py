"""Web archives: what is written comes back, and each payload is stored once."""

import base64
import hashlib
import re
from pathlib import Path

from paddock.llm import web_archives

#: Made-up pages. One payload looks like a record of an archive.
FAKE = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
PAGES = [(1, "<p>é 中</p>"), (5, None), (2, ""), (3, FAKE), (7, FAKE), (4, "<p>é 中</p>"), (4, "<p>é 中</p>"),
         (6, "long " * 100_000), (8, "\r\n\r\n"), (None, FAKE), (None, "no id"), (0, "<p>é 中</p>")]


def expected(pages, min_bytes):
    rows = []
    for page, html in pages:
        data = (html or "").encode()
        first = min((p for p, h in pages if (h or "") == (html or "") and p is not None), default=None)
        again = len(data) >= min_bytes and page != first
        rows.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", first if again else None))
    return sorted(rows, key=str)


def archived(spark, pages, folder, **options):
    df = spark.createDataFrame([(p, f"http://x/{p}\nX-Y: 1", h, "x") for p, h in pages],
                               "page_id long, url string, html string, digest string").repartition(3)
    boundary = web_archives.write_archive(df, folder, **options)
    return web_archives.read_archive(spark, folder, boundary)


def test_pages_come_back_with_their_originals(spark, tmp_path):
    for min_bytes in (0, 5):
        records = archived(spark, PAGES, str(tmp_path / str(min_bytes)), min_bytes=min_bytes)
        assert records.where("whole").count() == len(PAGES)
        found = web_archives.resolve(records).select(
            "page", "payload_bytes", "payload_digest", "record_type", "refers_to_page").collect()
        rows = [(r[0] and int(r[0]), *r[1:4], r[4] and int(r[4])) for r in found]
        assert sorted(rows, key=str) == expected(PAGES, min_bytes)
    stored = {(r.page, bytes(r.payload)) for r in records.where("record_type = 'response'").collect()}
    assert ("3", FAKE.encode()) in stored and ("6", b"long " * 100_000) in stored


def test_files_follow_the_format_and_can_be_split(spark, tmp_path):
    pages = [(i, f"page {i % 50} " * (i % 7 * 20)) for i in range(300)]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        records = archived(spark, pages, str(tmp_path / "a"))
        assert records.rdd.getNumPartitions() > 20
        assert records.where("whole").select("page").distinct().count() == 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    seen = 0
    for file in Path(tmp_path / "a").glob("part-*"):
        data = file.read_bytes()
        while data:  # each record starts where the length of the one before says
            assert data.startswith(b"WARC/1.1\r\n")
            header, rest = data.split(b"\r\n\r\n", 1)
            size = int(re.search(rb"\nContent-Length: (\d+)", header)[1])
            assert rest[size:size + 4] == b"\r\n\r\n"
            data, seen = rest[size + 4:], seen + 1
    assert seen == 300


def test_an_archive_from_elsewhere(spark, tmp_path):
    # a made-up archive with a revisit whose response is elsewhere
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    (tmp_path / "x.warc").write_bytes(b"".join(
        b"WARC/1.1\r\nwarc-type: %s\r\nContent-Length: %d\r\nWARC-Record-ID: <%s>\r\nWARC-Refers-To: <r0>\r\n\r\n%s\r\n\r\n"
        % (kind, len(data), name, data) for kind, data, name in
        [(b"response", block, b"r1"), (b"revisit", b"", b"r2")]))
    found = web_archives.resolve(web_archives.read_archive(spark, str(tmp_path / "x.warc"))).orderBy("record_id")
    assert [(r.record_type, r.payload_bytes, r.whole) for r in found.collect()] == [
        ("response", 5, True), ("revisit", None, True)]


def test_no_pages(spark, tmp_path):
    assert archived(spark, [], str(tmp_path / "none")).count() == 0
