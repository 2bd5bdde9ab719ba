"""Strict parsing of listing CSV exports held as lines of text.

Export files arrive as ``(path, line_no, line)`` rows.  Each file must start
with the exact export header (one leading byte-order mark allowed); every
other line is split by CSV rules (comma separator, optional double-quoted
fields in which ``""`` stands for one quote) and accepted only when it is
well formed with exactly thirteen fields.  Blank lines and repeated headers
are skipped; everything else is rejected with a reason.

Parsing is plain Spark SQL: a regular expression validates the line, another
extracts the fields, and the header check is a per-file aggregate joined back
by path, so a file of any size is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.schema import CSV_HEADER, RAW_COLUMNS

# One CSV field: a quoted field with doubled quotes inside, or an unquoted run
# without commas or quotes.  Possessive quantifiers keep matching linear.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Fields of a line with one more comma in front, so that an empty first field is found like any other.
_FIELDS = rf",({_FIELD})"

BYTE_ORDER_MARK = "﻿"


def is_well_formed(line: Column) -> Column:
    """Whether a line splits into CSV fields."""
    return line.rlike(_LINE)


def split_fields(line: Column) -> Column:
    """The raw fields of a well-formed line, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), 1)


def decode_field(field: Column) -> Column:
    """Unquote one raw field: quoted -> inner text with ``""`` as ``"``; empty -> NULL."""
    quoted = field.startswith(F.lit('"'))
    inner = F.regexp_replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), '""', '"')
    return F.when(quoted, inner).when(field == F.lit(""), F.lit(None).cast("string")).otherwise(field)


def classify_lines(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Judge every export line: ``status`` is header, accepted, skipped or rejected.

    Adds ``header_valid`` (per file), ``status``, ``reason`` (for rejected
    lines) and ``fields`` (the raw field texts of well-formed lines).
    """
    first = F.col("line_no") == F.lit(1)
    header_text = F.regexp_replace(F.col("line"), rf"^{BYTE_ORDER_MARK}", "")
    headers = (
        lines.where(first)
        .groupBy("path")
        .agg(F.max(header_text == F.lit(header)).alias("header_valid"))
    )
    body = F.regexp_replace(F.col("line"), r"\r\z", "")
    judged = (
        lines.join(headers, "path", "left")
        .withColumn("header_valid", F.coalesce(F.col("header_valid"), F.lit(False)))
        .withColumn("_body", body)
        .withColumn("_well_formed", F.is_valid_utf8("line") & is_well_formed(F.col("_body")))
        .withColumn("fields", F.when(F.col("_well_formed"), split_fields(F.col("_body"))))
    )
    status = (
        F.when(first, F.lit("header"))
        .when(~F.col("header_valid"), F.lit("rejected"))
        .when((F.col("_body") == F.lit("")) | (F.col("_body") == F.lit(header)), F.lit("skipped"))
        .when(~F.col("_well_formed"), F.lit("rejected"))
        .when(F.size("fields") != F.lit(len(RAW_COLUMNS)), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    reason = (
        F.when(first, F.lit(None).cast("string"))
        .when(~F.col("header_valid"), F.lit("invalid_header"))
        .when((F.col("_body") == F.lit("")) | (F.col("_body") == F.lit(header)), F.lit(None))
        .when(~F.is_valid_utf8("line"), F.lit("invalid_utf8"))
        .when(~F.col("_well_formed"), F.lit("malformed_quotes"))
        .when(
            F.size("fields") != F.lit(len(RAW_COLUMNS)),
            F.concat(F.lit("field_count:"), F.size("fields").cast("string")),
        )
    )
    return judged.withColumn("status", status).withColumn("reason", reason).drop("_body", "_well_formed")


def accepted_rows(judged: DataFrame) -> DataFrame:
    """Accepted lines as raw listing rows with their path and line number."""
    ok = judged.where(F.col("status") == F.lit("accepted"))
    return ok.select(
        "path",
        "line_no",
        *[decode_field(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(RAW_COLUMNS)],
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """Rejected lines with path, line number, text and reason."""
    return judged.where(F.col("status") == F.lit("rejected")).select("path", "line_no", "line", "reason")


def read_listing_csv(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Parse export lines into the thirteen listing columns (accepted lines only)."""
    return accepted_rows(classify_lines(lines, header))


def csv_file_validation(lines: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Per file: header validity and how many lines were accepted, skipped and rejected."""
    judged = classify_lines(lines, header)
    data = F.col("line_no") > F.lit(1)
    return judged.groupBy("path").agg(
        F.coalesce(F.max("header_valid"), F.lit(False)).alias("header_valid"),
        F.count_if(data).alias("data_lines"),
        F.count_if(data & (F.col("status") == F.lit("accepted"))).alias("accepted"),
        F.count_if(data & (F.col("status") == F.lit("skipped"))).alias("skipped"),
        F.count_if(data & (F.col("status") == F.lit("rejected"))).alias("rejected"),
    )


def land_listing_csv(lines: DataFrame, target: str, header: str = CSV_HEADER) -> tuple[str, str]:
    """Write accepted rows and rejected lines as two Parquet tables under ``target``.

    The line classification is persisted so the two writes share one pass
    over the lines.  Returns the paths of the raw table and the quarantine.
    """
    judged = classify_lines(lines, header).persist()
    try:
        raw_path, quarantine_path = f"{target}/raw_listings", f"{target}/quarantine"
        accepted_rows(judged).write.mode("overwrite").parquet(raw_path)
        rejected_lines(judged).write.mode("overwrite").parquet(quarantine_path)
    finally:
        judged.unpersist()
    return raw_path, quarantine_path
