"""Parsing scoring request bodies (JSON text) into typed records.

Bodies are parsed once into Spark's VARIANT type with ``try_parse_json``, which yields NULL for
malformed text instead of failing. Shape checks and per-field type checks are higher-order
functions over the record array, so validating a whole request is a narrow, per-row operation
with no shuffle; only scoring explodes the records into rows.

Accepted shapes:

* ``/predict``: one JSON object (the record); the customer id comes from the query parameter.
* ``/predict/batch``: ``{"customers": [records], "customer_ids": [integers]}``; ``customer_ids`` may
  be absent or null.

A field value is a JSON number, or a string whose trimmed text is a decimal number. ``"NaN"``,
null and absence are NULL; any other value is a type error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.columns import error_codes
from riskframe.presets import CHURN_RANGES, CHURN_REQUIRED

SINGLE = "/predict"
BATCH = "/predict/batch"
DECIMAL_STRING = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
#: With this setting an object that repeats a key parses and keeps the key's last value.
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_number_type(t: Column) -> Column:
    return t.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE") | t.startswith("DECIMAL")


def _field(fv: Column) -> tuple[Column, Column]:
    """(value as double or NULL, type error flag) of one extracted field variant."""
    t = F.schema_of_variant(fv)
    text = F.trim(F.try_variant_get(fv, "$", "string"))
    is_num = _is_number_type(t)
    is_str = t == "STRING"
    good_str = is_str & text.rlike(DECIMAL_STRING)
    value = F.when(is_num, F.try_variant_get(fv, "$", "double")).when(good_str, text.try_cast("double"))
    bad = F.coalesce(
        (is_str & ~good_str & (text != "NaN")) | (t.isNotNull() & ~is_num & ~is_str & (t != "VOID")),
        F.lit(False),
    )
    return value, bad


def extract_fields(rec: Column, fields: Sequence[str] = CHURN_REQUIRED) -> Column:
    """Struct of each field's raw variant (one lookup per field) and a null-record flag."""
    return F.struct(
        F.coalesce(F.is_variant_null(rec), F.lit(True)).alias("_null_record"),
        *[F.variant_get(rec, f"$.{f}", "variant").alias(f) for f in fields],
    )


def parse_record(raw: Column, fields: Sequence[str] = CHURN_REQUIRED) -> Column:
    """Struct of the typed fields plus ``record_errors`` from an :func:`extract_fields` struct."""
    values: dict[str, Column] = {}
    conds: list[tuple[Column, str]] = []
    for f in fields:
        v, bad = _field(raw[f])
        values[f] = v
        conds.append((bad, f"type:{f}"))
        conds.append((v.isNull() & ~bad, f"missing:{f}"))
    conds += [(~values[f].between(lo, hi), f"range:{f}") for f, lo, hi in CHURN_RANGES if f in values]
    errors = F.when(raw["_null_record"], F.array(F.lit("null_record"))).otherwise(error_codes(conds))
    return F.struct(*[values[f].alias(f) for f in fields], errors.alias("record_errors"))


def _computed_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Add a column that later steps read but do not compute again.

    The optimizer copies a projected expression into each filter and projection above it. It does not
    do so with the output of a generator, here one that gives a single row."""
    return df.select("*", F.explode(F.array(column)).alias(name))


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Add ``parsed_ok``, ``records`` (array of parsed structs) and ``ids`` (customer id array).

    Malformed or wrongly shaped bodies get ``parsed_ok`` false and NULL records; so do bodies with text
    after their JSON value. Of repeated keys the last counts: for that, ``REPEATED_KEYS`` is switched on in
    the session and stays on.
    """
    # The parser stops after the first JSON value. Between brackets, with the body's digest as a second
    # element, any text after that value makes the whole malformed or longer, so it is noticed.
    requests.sparkSession.conf.set(REPEATED_KEYS, "true")
    kept = requests.columns
    wrapped = F.concat(F.lit("["), F.col("body"), F.lit(',"'), F.sha2("body", 256), F.lit('"]'))
    requests = _computed_once(requests, F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>"), "_pair")
    pair = F.col("_pair")
    whole = (F.size(pair) == 2) & (F.try_variant_get(F.get(pair, F.lit(1)), "$", "string") == F.sha2("body", 256))
    with_v = requests.withColumn("_v", F.when(whole, F.get(pair, F.lit(0))))
    v = F.col("_v")
    t = F.schema_of_variant(v)
    is_object = F.coalesce(t.startswith("OBJECT"), F.lit(False))
    customers_type = F.schema_of_variant(F.variant_get(v, "$.customers", "variant"))
    ids_type = F.schema_of_variant(F.variant_get(v, "$.customer_ids", "variant"))
    ids_items = F.try_variant_get(v, "$.customer_ids", "array<variant>")
    ids_ok = (
        ids_type.isNull()
        | (ids_type == "VOID")
        | (
            F.coalesce(ids_type.startswith("ARRAY"), F.lit(False))
            & F.forall(ids_items, lambda x: F.schema_of_variant(x).isin(*INTEGER_TYPES))
        )
    )
    batch_ok = is_object & F.coalesce(customers_type.startswith("ARRAY"), F.lit(False)) & F.coalesce(ids_ok, F.lit(False))
    endpoint = F.col("endpoint")
    parsed_ok = F.when(endpoint == SINGLE, is_object).when(endpoint == BATCH, batch_ok).otherwise(F.lit(False))
    raw_records = (
        F.when(endpoint == SINGLE, F.array(v))
        .when(endpoint == BATCH, F.try_variant_get(v, "$.customers", "array<variant>"))
    )
    ids = F.when(endpoint == BATCH, F.try_variant_get(v, "$.customer_ids", "array<bigint>"))
    shaped = _computed_once(with_v, F.struct(parsed_ok.alias("parsed_ok"), ids.alias("ids"), raw_records.alias("raw")), "_shape")
    ok = F.col("_shape.parsed_ok")
    fields = _computed_once(shaped, F.when(ok, F.transform("_shape.raw", lambda r: extract_fields(r))), "_fields")
    records = _computed_once(fields, F.transform("_fields", lambda r: parse_record(r)), "records")
    return records.select(*kept, ok.alias("parsed_ok"), F.when(ok, F.col("_shape.ids")).alias("ids"), "records")


def request_errors(parsed: DataFrame) -> Column:
    """Sorted request-level codes: malformed_body, invalid_record, threshold_range, ids_length."""
    threshold = F.when(~F.isnan("threshold"), F.col("threshold"))
    bad_record = F.exists(F.col("records"), lambda r: F.size(r["record_errors"]) > 0)
    ids_len = F.size(F.col("ids"))
    n_records = F.size(F.col("records"))
    return error_codes(
        [
            (~F.col("parsed_ok"), "malformed_body"),
            (F.col("parsed_ok") & bad_record, "invalid_record"),
            (threshold.isNotNull() & ~threshold.between(0.0, 1.0), "threshold_range"),
            (
                F.col("parsed_ok") & (F.col("endpoint") == BATCH) & (ids_len > 0) & (ids_len != n_records),
                "ids_length",
            ),
        ]
    )


def explode_records(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per record of a parsed request: request_id, position, customer_id, the typed
    fields and record_errors (plus the request columns named in ``keep``)."""
    # All a record needs of its request's arrays goes into its element: an array used next to the
    # exploded one would be copied into each row, which takes time with the square of a request's size.
    n_ids, n_records = F.size("ids"), F.size("records")
    elements = F.transform(
        "records",
        lambda r, i: F.struct(i.alias("position"), F.when(n_ids == n_records, F.get("ids", i)).alias("id"), r.alias("rec")),
    )
    rows = parsed.where(F.col("parsed_ok")).select(
        "request_id", *keep, "endpoint", F.col("customer_id").alias("_query_id"), F.explode(elements).alias("_one")
    )
    customer_id = F.when(F.col("endpoint") == SINGLE, F.col("_query_id")).otherwise(F.col("_one.id"))
    return rows.select(
        "request_id",
        *keep,
        F.col("_one.position").cast("int").alias("position"),
        customer_id.cast("long").alias("customer_id"),
        *[F.col(f"_one.rec.{f}").alias(f) for f in CHURN_REQUIRED],
        F.col("_one.rec.record_errors").alias("record_errors"),
    )
