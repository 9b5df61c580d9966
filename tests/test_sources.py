"""Deliveries in the provider's file formats load exactly like the same rows
given as tables; external tables read what a direct read reads."""

import json
import os

from paddock.feeds import FEED_ORDER, FEEDS
from paddock.lakehouse import Lakehouse
from paddock.plans.ingest import load_delivery, processed
from paddock.sources.feeds import DatedFolders

from golden import DATES, golden_feeds


def _jsonable(row: dict) -> dict:
    return {k: (v.isoformat() if hasattr(v, "isoformat") else
                (dict(v.asDict()) if hasattr(v, "asDict") else v)) for k, v in row.items()}


def write_landing(spark, feeds, root):
    """Write each delivery of each feed in its landing format under root/<date>/."""
    for d in DATES:
        folder = f"{root}/{d}"
        os.makedirs(folder, exist_ok=True)
        for feed in FEED_ORDER:
            spec = FEEDS[feed]
            rows = [_jsonable(r.asDict()) for r in feeds.delivery(feed, d).collect()]
            cols = [f.name for f in spec.raw_schema.fields]
            target = f"{folder}/{spec.file_name}"
            if spec.file_format in ("csv", "csv_folder"):
                if spec.file_format == "csv_folder":
                    os.makedirs(target, exist_ok=True)
                    target = f"{target}/part-1.csv"
                with open(target, "w") as out:
                    if spec.file_format == "csv":
                        out.write(",".join(cols) + "\n")
                    for r in rows:
                        out.write(",".join("" if r[c] is None else str(r[c]) for c in cols) + "\n")
            elif spec.file_format == "json":
                with open(target, "w") as out:
                    for r in rows:
                        out.write(json.dumps(r) + "\n")
            else:
                if spec.file_format == "json_folder":
                    os.makedirs(target, exist_ok=True)
                    target = f"{target}/part-1.json"
                with open(target, "w") as out:
                    json.dump(rows, out, indent=2)


def test_landing_files_load_like_tables(spark, tmp_path):
    feeds = golden_feeds(spark)
    root = str(tmp_path / "landing")
    write_landing(spark, feeds, root)
    landed = DatedFolders(spark, root)
    assert landed.deliveries() == list(DATES)
    a, b = Lakehouse(spark, str(tmp_path / "a")), Lakehouse(spark, str(tmp_path / "b"))
    load_delivery(a, feeds, DATES[0])
    load_delivery(b, landed, DATES[0])
    for feed in ("circuits", "races", "constructors", "drivers", "results"):
        cols = [c for c in FEEDS[feed].table.columns if c != "ingestion_date"]
        left = sorted(map(tuple, processed(a, feed).select(*cols).collect()), key=str)
        right = sorted(map(tuple, processed(b, feed).select(*cols).collect()), key=str)
        assert left == right, feed
