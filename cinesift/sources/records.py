"""Parse scraped JSON record texts into key maps, and set aside invalid ones.

A record becomes ``rec MAP<STRING, VARIANT>``: keys keep their exact spelling and a
key holding JSON null stays present (its value is a variant null, not SQL NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinesift.session import prepare_session

# Closing element appended after the record text. The JSON parser stops after the
# first complete value, so the text is parsed as the array "[<text>, END]": it is a
# two-element array ending in END exactly when the text is one JSON value with
# nothing after it (trailing junk either breaks the array or changes its length).
END_MARKER = "\u0000cinesift-record-end\u0000"
_END_JSON = '"\\u0000cinesift-record-end\\u0000"'


def record_object(record: Column) -> Column:
    """The record's key map, or NULL when the text is not exactly one JSON object."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), record, F.lit("\n," + _END_JSON + "]")))
    parts = wrapped.try_cast("array<variant>")
    closed = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)).try_cast("string") == F.lit(END_MARKER))
    first = F.try_element_at(parts, F.lit(1)).try_cast("map<string,variant>")
    return F.when(closed, first)


def parse_records(records: DataFrame, text_col: str = "record") -> DataFrame:
    """Add ``rec``: the record's key map, or NULL when the text is not one JSON object."""
    prepare_session(records.sparkSession)
    return records.withColumn("rec", record_object(F.col(text_col)))


def object_records(records: DataFrame) -> DataFrame:
    """``src_pos`` and ``rec`` of the records that are valid JSON objects.

    The map is produced by a generator (zero or one row per record) rather than a
    filter, so the optimizer cannot copy the parse into a pushed-down predicate.
    """
    parsed = parse_records(records)
    one = F.when(F.col("rec").isNotNull(), F.array(F.struct(F.col("src_pos"), F.col("rec"))))
    return parsed.select(F.inline(one))


def write_quarantine(records: DataFrame, path: str) -> None:
    """Replace the list of records that are not exactly one JSON object."""
    quarantined_records(records).write.mode("overwrite").parquet(path)


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records whose text is not exactly one JSON object, unchanged."""
    return (parse_records(records).where(F.col("rec").isNull())
            .select("src_pos", "record"))
