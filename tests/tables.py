"""Small tables built by tests, written as ``<name>.parquet`` folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

POSTS_SCHEMA = ("post_id long, created_at timestamp, received_at timestamp, user_id long, lang string, "
                "text string, lon double, lat double")


def write_tables(spark, tables: dict) -> str:
    """``tables`` maps a name to ``(rows, ddl schema)``; returns the folder holding them."""
    folder = tempfile.mkdtemp(prefix="postpulse-tables-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def at(minutes: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)


def post(post_id, text, minutes=0.0, user=1, lang="en", delay=1.0, lon=None, lat=None):
    return (post_id, at(minutes), at(minutes + delay), user, lang, text, lon, lat)
