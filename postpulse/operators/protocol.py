"""The line protocol between producer and consumer.

A producer writes each post followed by a line break; for topic sentiment it
writes the raw text, five pipes and the label. Line breaks inside a post are not
escaped, so a post arrives as several lines and only the last carries the label.
The consumer keeps lines containing the delimiter and takes the second
delimiter-separated field as the label, unvalidated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import lines

# Separator between a post's text and its label on the wire: five pipes.
DELIM = "|||||"


def frame_lines(df: DataFrame, text: str = "text", keep: Sequence[str] = ("post_id",),
                line: str = "line") -> DataFrame:
    """One row per physical line: ``keep`` columns, ``line_no`` from 1 and the line.

    Null text yields no lines (exploding a null array emits nothing); there is no
    separate null filter, which the optimizer would otherwise copy, with the
    expression that computes ``text``, below the projection.
    """
    return df.select(
        *keep, F.posexplode(lines(F.col(text))).alias("_pos", line)
    ).select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"), line)


def labelled_text(text: Column, label: Column) -> Column:
    """Text, the delimiter, then the label, with no escaping."""
    return F.concat(text, F.lit(DELIM), label)


def last_line(text: Column) -> Column:
    """The final physical line of ``text``: the only one a labelled consumer keeps."""
    return F.element_at(lines(text), -1)


def has_delim(value: Column) -> Column:
    return value.contains(DELIM)


def decoded_text(value: Column) -> Column:
    return F.split_part(value, F.lit(DELIM), F.lit(1))


def decoded_label(value: Column) -> Column:
    """Second delimiter-separated field; empty when the line ends with the delimiter."""
    return F.split_part(value, F.lit(DELIM), F.lit(2))


def decode_labelled(df: DataFrame, value: str = "value", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Lines carrying the delimiter, split into ``text`` and ``label``."""
    v = F.col(value)
    return df.where(has_delim(v)).select(*keep, decoded_text(v).alias("text"),
                                         decoded_label(v).alias("label"))


def export_lines(lines: DataFrame, path: str, order: Sequence[str], value: str = "value") -> None:
    """Write ``value`` as a text folder in ``order``: a line consumer reads the part
    files in name order and gets the lines as the producer sent them.

    The global sort range-partitions by ``order``, so the work stays spread out.
    """
    lines.orderBy(*order).select(value).write.mode("overwrite").text(path)
