"""Loading applicant CSV text into the typed raw credit layer.

The input is a table of physical lines (file name, 1-based line number, text), the form CSV files
take once they are read with ``spark.read.text`` and tagged with their file and position. Every
line is parsed with built-in string functions on the executors; lines that do not bind to the
typed columns are kept aside with a reason instead of failing the job.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.presets import CREDIT_LABEL, CREDIT_RAW_SCHEMA

# Text forms accepted for integer and floating-point cells.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING_TEXT = ("", "NA")
BROKEN = "_broken_line"


def _fields(line: Column) -> Column:
    """Split a line on commas after removing one trailing carriage return."""
    stripped = F.regexp_replace(line, r"\r$", "")
    return F.split(stripped, ",", -1)


def _cell(fields: Column, i: int) -> Column:
    return F.trim(F.get(fields, i))


def _cell_ok(cell: Column, spark_type: str) -> Column:
    missing = cell.isin(*MISSING_TEXT)
    if spark_type in ("int", "bigint"):
        valid = cell.rlike(INTEGER_TEXT) & cell.try_cast(spark_type).isNotNull()
    else:
        valid = cell.rlike(DECIMAL_TEXT) & cell.try_cast(spark_type).isNotNull()
    return missing | valid


def classify_lines(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]] = CREDIT_RAW_SCHEMA,
    label: str = CREDIT_LABEL,
    line_col: str = "line",
) -> DataFrame:
    """Add ``_kind`` ('blank', 'header', 'data') and ``_reason`` (NULL, 'field_count', 'bad_value')."""
    fields = _fields(F.col(line_col))
    n = len(schema)
    first = _cell(fields, 0)
    second = F.lower(_cell(fields, 1))
    kind = (
        F.when(F.trim(F.regexp_replace(F.col(line_col), r"\r$", "")) == "", F.lit("blank"))
        .when((first == "") & (F.coalesce(second, F.lit("")) == label.lower()), F.lit("header"))
        .otherwise(F.lit("data"))
    )
    all_ok = F.lit(True)
    for i, (_, spark_type) in enumerate(schema):
        all_ok = all_ok & _cell_ok(_cell(fields, i), spark_type)
    reason = (
        F.when(F.size(fields) != n, F.lit("field_count"))
        .when(~all_ok, F.lit("bad_value"))
    )
    return lines.withColumn("_fields", fields).withColumn("_kind", kind).withColumn(
        "_reason", F.when(kind == "data", reason)
    )


def parse_raw_credit(
    lines: DataFrame,
    schema: Sequence[tuple[str, str]] = CREDIT_RAW_SCHEMA,
    label: str = CREDIT_LABEL,
    keep: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split CSV lines into (typed raw rows, rejected data lines with a reason).

    Typed rows begin with the columns of ``lines`` named in ``keep``, such as the file and line number.

    Fields bind by position. Empty and ``NA`` cells become NULL. Blank lines and header lines
    (empty first field, label name second) are skipped wherever they occur.
    """
    classified = classify_lines(lines, schema, label)
    data = classified.where(F.col("_kind") == "data")
    accepted = data.where(F.col("_reason").isNull())
    typed = accepted.select(
        *keep,
        *[
            F.when(~_cell(F.col("_fields"), i).isin(*MISSING_TEXT), _cell(F.col("_fields"), i))
            .cast(spark_type)
            .alias(name)
            for i, (name, spark_type) in enumerate(schema)
        ],
    )
    rejected = data.where(F.col("_reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("_reason").alias("reason")
    )
    return typed, rejected


def column_types(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """What each column really holds, merged from the type of each of its cells.

    ``cells`` has one row per cell, with its trimmed text in ``cell`` and the columns named in ``by``.
    Returns ``by`` with ``type``, ``n``, ``n_missing``, ``n_misfit``, ``lowest`` and ``highest``. A column
    is ``string`` if fewer than half of its present cells are numbers, ``long`` if all numbers are whole
    and fit 64 bits, else ``double``; its type is null if all cells are missing. Misfits are the
    present cells of a numeric column that are no numbers.
    """
    cell = F.col("cell")
    missing = cell.isNull() | cell.isin(*MISSING_TEXT)
    number = ~missing & cell.rlike(DECIMAL_TEXT)
    value = F.when(number, cell.try_cast("double"))
    whole = number & cell.rlike(INTEGER_TEXT) & cell.try_cast("bigint").isNotNull()
    counted = cells.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(missing).alias("n_missing"),
        F.count_if(number).alias("_numbers"),
        F.count_if(whole).alias("_whole"),
        F.min(value).alias("_lowest"),
        F.max(value).alias("_highest"),
    )
    present = F.col("n") - F.col("n_missing")
    kind = (
        F.when(present == 0, F.lit(None))
        .when(F.col("_numbers") * 2 < present, F.lit("string"))
        .when(F.col("_whole") == F.col("_numbers"), F.lit("long"))
        .otherwise(F.lit("double"))
    )
    numeric = F.col("type").isin("long", "double")
    return counted.withColumn("type", kind).select(
        *by,
        "type",
        "n",
        "n_missing",
        F.when(numeric, present - F.col("_numbers")).otherwise(0).alias("n_misfit"),
        F.when(numeric, F.col("_lowest")).alias("lowest"),
        F.when(numeric, F.col("_highest")).alias("highest"),
    )


def profile_files(lines: DataFrame, schema: Sequence[tuple[str, str]] = CREDIT_RAW_SCHEMA, label: str = CREDIT_LABEL) -> DataFrame:
    """:func:`column_types` per file and field position, over data lines with all fields; the index field is left out."""
    data = classify_lines(lines, schema, label).where((F.col("_kind") == "data") & (F.size("_fields") == len(schema)))
    cells = data.select("file_name", F.posexplode("_fields").alias("position", "cell")).where("position > 0").withColumn("cell", F.trim("cell"))
    names = F.get(F.array(*[F.lit(name) for name, _ in schema]), F.col("position"))
    return column_types(cells, ["file_name", "position"]).withColumn("column_name", names)


def read_csv_inferred(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """CSV files with a header as typed rows, and the lines that were set aside.

    Types follow from :func:`column_types` over all lines that have the header's number of fields, so a
    few broken lines do not turn a numeric column into text. Lines with another number of fields, or
    with text in a numeric column, are set aside in ``line``. Repeated headers are skipped; NA and empty
    cells are null. An unnamed leading index column and columns named ``unnamed...`` are dropped. A column
    without any value stays text.
    """
    options = {"header": "true", "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"}
    names = spark.read.options(**options).csv(path).columns
    schema = ", ".join(f"`{name}` string" for name in [*names, BROKEN])
    # With pruned columns the parser would not notice lines of another length.
    whole = {"columnNameOfCorruptRecord": BROKEN, "columnPruning": "false"}
    rows = spark.read.options(**options, **whole).schema(schema).csv(path)
    kept = drop_unnamed(rows.drop(BROKEN)).columns
    header = F.lit(True)
    for name in kept:
        header = header & F.col(f"`{name}`").eqNullSafe(F.lit(name))
    rows = rows.where(~header)

    cells = F.explode(F.array(*[F.struct(F.lit(n).alias("name"), F.trim(F.col(f"`{n}`")).alias("cell")) for n in kept]))
    whole_lines = rows.where(F.col(BROKEN).isNull())
    types = {r["name"]: r["type"] for r in column_types(whole_lines.select(cells.alias("c")).select("c.*"), ["name"]).collect()}
    misfit, typed = F.col(BROKEN).isNotNull(), []
    for name in kept:
        cell = F.trim(F.col(f"`{name}`"))
        present = F.when(~cell.isin(*MISSING_TEXT), cell)
        if types.get(name) in ("long", "double"):
            misfit = misfit | F.coalesce(~present.rlike(DECIMAL_TEXT), F.lit(False))
            present = present.try_cast("bigint" if types[name] == "long" else "double")
        typed.append(present.alias(name))
    line = F.coalesce(F.col(BROKEN), F.concat_ws(",", *[F.coalesce(F.col(f"`{n}`"), F.lit("")) for n in names])).alias("line")
    return rows.where(~misfit).select(*typed), rows.where(misfit).select(line)


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop index columns: names starting with 'unnamed' (any case) and Spark's ``_c<N>``."""
    drop = [c for c in df.columns if c.lower().startswith("unnamed") or re.fullmatch(r"_c\d+", c)]
    return df.drop(*drop)
