"""Credit layer refresh: CSV lines -> raw -> cleaned -> features, plus the quality reports.

Each layer is written before the next one reads it, which cuts the lineage and lets a lost
executor recompute from the last written layer instead of from the CSV text. Fitted statistics
(two medians, six clip bounds, the largest id) are one-row aggregates folded into the next plan as
literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.prepare import (
    add_age_band,
    add_log_features,
    backfill_id,
    fill_values,
    filter_labels,
    filter_range,
    flag_missing,
    winsorize,
)
from riskframe.operators.quality import (
    class_balance,
    class_by_split,
    group_distribution,
    missing_rates,
    preview,
    split_sizes,
)
from riskframe.operators.quantiles import approx_percentiles, exact_percentiles
from riskframe.operators.split import stratified_split
from riskframe.presets import (
    CREDIT_AGE_RANGE,
    CREDIT_CLIPPED,
    CREDIT_ID,
    CREDIT_IMPUTED,
    CREDIT_LABEL,
    CREDIT_LABELS,
    CREDIT_LOGS,
    CREDIT_MISSING_FLAGS,
    CREDIT_RAW_SCHEMA,
    FEATURES_COLUMNS,
)
from riskframe.session import job_root
from riskframe.sources.csv_lines import parse_raw_credit, profile_files
from riskframe.sources.layers import latest_version, read_layer, write_and_read
from riskframe.sources.tables import nan_to_null, read_table

SEED = 42
MEDIAN_NAMES = {("MonthlyIncome", 0.5): "med_income", ("NumberOfDependents", 0.5): "med_dep"}
BOUND_PROBS = (0.005, 0.995)
BOUND_NAMES = {
    (col, p): f"{short}_{'lo' if p < 0.5 else 'hi'}" for col, short in CREDIT_CLIPPED for p in BOUND_PROBS
}
BOUND_COLUMNS = ("ru_lo", "ru_hi", "dr_lo", "dr_hi", "mi_lo", "mi_hi")


def typed_raw(df: DataFrame) -> DataFrame:
    """Cast to the raw layer schema, in order, with NaN read as NULL."""
    return nan_to_null(df.select(*[F.col(n).cast(t).alias(n) for n, t in CREDIT_RAW_SCHEMA]))


def read_raw_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_raw(read_table(spark, source_dir, "credit_raw"))


# ---- statistics -------------------------------------------------------------------------------

def fit_medians(raw: DataFrame) -> DataFrame:
    """One row: exact medians of income and dependents over all raw rows (before any filter)."""
    return exact_percentiles(raw, list(CREDIT_IMPUTED), [0.5], MEDIAN_NAMES)


def approx_medians(raw: DataFrame, rank_error: float = 0.001) -> DataFrame:
    return approx_percentiles(raw, list(CREDIT_IMPUTED), [0.5], MEDIAN_NAMES, rank_error)


def fit_clip_bounds(cleaned: DataFrame) -> DataFrame:
    """One row: 0.5% and 99.5% interpolated percentiles of the clipped columns on train rows."""
    train = cleaned.where(F.col("split") == "train")
    return exact_percentiles(train, [c for c, _ in CREDIT_CLIPPED], BOUND_PROBS, BOUND_NAMES).select(*BOUND_COLUMNS)


def approx_clip_bounds(cleaned: DataFrame, rank_error: float = 0.001) -> DataFrame:
    train = cleaned.where(F.col("split") == "train")
    return approx_percentiles(train, [c for c, _ in CREDIT_CLIPPED], BOUND_PROBS, BOUND_NAMES, rank_error).select(
        *BOUND_COLUMNS
    )


# ---- layers -----------------------------------------------------------------------------------

def filtered(raw: DataFrame) -> DataFrame:
    """Rows with a plausible age and a 0/1 label; repeated rows stay."""
    lo, hi = CREDIT_AGE_RANGE
    return filter_labels(filter_range(raw, "age", lo, hi), CREDIT_LABEL, CREDIT_LABELS)


def cleaned_layer(raw: DataFrame, seed: int = SEED) -> DataFrame:
    """Filter, backfill ids, flag and impute missing values, then split 70/15/15 per class."""
    stats = fit_medians(raw).first()
    top_id = raw.agg(F.max(CREDIT_ID).alias("m")).first()["m"]
    # The split compares hashes of raw rows, which every pass over the table finds alike.
    rows = backfill_id(stratified_split(filtered(raw), CREDIT_LABEL, seed), CREDIT_ID, top_id)
    rows = flag_missing(rows, CREDIT_IMPUTED)
    rows = fill_values(rows, {"MonthlyIncome": stats["med_income"], "NumberOfDependents": stats["med_dep"]})
    return rows.select(*[c for c in rows.columns if c != "split"], "split")


def features_layer(cleaned: DataFrame, bounds_row) -> DataFrame:
    """Clamp the skewed predictors to the fitted bounds, add age bands and log features."""
    bounds = {col: (bounds_row[f"{s}_lo"], bounds_row[f"{s}_hi"]) for col, s in CREDIT_CLIPPED}
    out = winsorize(cleaned, bounds)
    out = add_age_band(out)
    out = add_log_features(out, CREDIT_LOGS)
    return out.select(*FEATURES_COLUMNS)


# ---- reports ----------------------------------------------------------------------------------

def quality_reports(features: DataFrame) -> dict[str, DataFrame]:
    return {
        "class_balance": class_balance(features, CREDIT_LABEL),
        "split_sizes": split_sizes(features),
        "class_by_split": class_by_split(features, CREDIT_LABEL),
        "missing_rates": missing_rates(
            features, [(CREDIT_MISSING_FLAGS[0], "miss_income_rate"), (CREDIT_MISSING_FLAGS[1], "miss_dep_rate")]
        ),
        "age_groups": group_distribution(features, "age_group"),
    }


# ---- jobs (spark, source_dir) -----------------------------------------------------------------

def _root(spark: SparkSession, source_dir: str, *parts: str) -> str:
    return job_root(spark, source_dir, "credit", *parts)


def write_raw_layer(spark: SparkSession, source_dir: str, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines; write the raw layer and the quarantine table; return both read back."""
    typed, rejected = parse_raw_credit(lines)
    raw = write_and_read(typed, _root(spark, source_dir, "raw", "credit"))
    bad = write_and_read(rejected, _root(spark, source_dir, "raw", "credit_quarantine"))
    return raw, bad


def load_raw_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the applicant CSV lines into the raw layer; bad lines go to the quarantine table."""
    raw, _ = write_raw_layer(spark, source_dir, read_table(spark, source_dir, "credit_csv_lines"))
    return raw


def profile_applicant_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each column of each delivered file really holds, before it is loaded."""
    found = profile_files(read_table(spark, source_dir, "credit_csv_lines"))
    return found.select("file_name", "position", "column_name", "type", "n", "n_missing", "n_misfit", "lowest", "highest")


def quarantine_bad_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The CSV data lines that do not load, with the reason."""
    _, rejected = parse_raw_credit(read_table(spark, source_dir, "credit_csv_lines"))
    return rejected


def build_cleaned_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned layer built from the raw credit table."""
    cleaned = cleaned_layer(read_raw_credit(spark, source_dir))
    return write_and_read(cleaned, _root(spark, source_dir, "cleaned", "credit"), partition_by=["split"])


def written_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The features layer as last written; it is built first if there is none.

    Run :func:`build_features_layer` again after the source tables have changed."""
    table = _root(spark, source_dir, "features", "credit")
    if latest_version(spark, table) is None:
        return build_features_layer(spark, source_dir)
    return read_layer(spark, table).select(*FEATURES_COLUMNS)


def _write_features(spark: SparkSession, source_dir: str, cleaned: DataFrame) -> DataFrame:
    bounds = write_and_read(fit_clip_bounds(cleaned), _root(spark, source_dir, "features", "clip_bounds"))
    features = features_layer(cleaned, bounds.first())
    return write_and_read(features, _root(spark, source_dir, "features", "credit"), partition_by=["split"])


def build_features_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleaned layer, then the clip bounds and the features layer built from it."""
    cleaned = build_cleaned_layer(spark, source_dir)
    return _write_features(spark, source_dir, cleaned)


def refresh_credit_layers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh from CSV lines; returns rows per split and label of the features layer."""
    raw, _ = write_raw_layer(spark, source_dir, read_table(spark, source_dir, "credit_csv_lines"))
    cleaned = write_and_read(
        cleaned_layer(typed_raw(raw)), _root(spark, source_dir, "cleaned", "credit_from_csv"), partition_by=["split"]
    )
    bounds = write_and_read(fit_clip_bounds(cleaned), _root(spark, source_dir, "features", "clip_bounds_from_csv"))
    features = write_and_read(
        features_layer(cleaned, bounds.first()),
        _root(spark, source_dir, "features", "credit_from_csv"),
        partition_by=["split"],
    )
    written = {
        name: write_and_read(report, _root(spark, source_dir, "reports", name))
        for name, report in quality_reports(features).items()
    }
    return written["class_by_split"].orderBy("split", CREDIT_LABEL)


def fit_raw_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_medians(read_raw_credit(spark, source_dir))


def approx_raw_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_medians(read_raw_credit(spark, source_dir))


def fit_clip_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fit_clip_bounds(cleaned_layer(read_raw_credit(spark, source_dir)))


def approx_clip_bounds_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_clip_bounds(cleaned_layer(read_raw_credit(spark, source_dir)))


def class_balance_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports(written_features(spark, source_dir))["class_balance"]


def split_size_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports(written_features(spark, source_dir))["split_sizes"]


def class_by_split_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports(written_features(spark, source_dir))["class_by_split"]


def missing_rate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports(written_features(spark, source_dir))["missing_rates"]


def age_group_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_reports(written_features(spark, source_dir))["age_groups"]


def preview_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five rows of the features layer with the smallest id."""
    return preview(written_features(spark, source_dir), CREDIT_ID, 5)


# Reference SQL (DuckDB dialect) for the reports, used to test the jobs above. The split only
# depends on per-class counts, so the split reports are stated from those counts.
_FILTERED_SQL = """
SELECT * FROM credit_raw
WHERE age BETWEEN 18 AND 120 AND SeriousDlqin2yrs IN (0, 1)
"""

CLASS_BY_SPLIT_REPORT_SQL = f"""
WITH c AS (SELECT SeriousDlqin2yrs, COUNT(*) AS c FROM ({_FILTERED_SQL}) GROUP BY 1),
s AS (
  SELECT 'train' AS split, SeriousDlqin2yrs, (70 * c) // 100 AS n FROM c
  UNION ALL SELECT 'valid', SeriousDlqin2yrs, (85 * c) // 100 - (70 * c) // 100 FROM c
  UNION ALL SELECT 'test', SeriousDlqin2yrs, c - (85 * c) // 100 FROM c)
SELECT split, CAST(SeriousDlqin2yrs AS INTEGER) AS SeriousDlqin2yrs, CAST(n AS BIGINT) AS n
FROM s WHERE n > 0 ORDER BY split, SeriousDlqin2yrs
"""

SPLIT_SIZE_REPORT_SQL = f"""
SELECT split, CAST(SUM(n) AS BIGINT) AS n FROM ({CLASS_BY_SPLIT_REPORT_SQL}) GROUP BY split ORDER BY split
"""

CLASS_BALANCE_REPORT_SQL = f"""
SELECT CAST(SeriousDlqin2yrs AS INTEGER) AS SeriousDlqin2yrs, CAST(COUNT(*) AS BIGINT) AS n,
       CAST(ROUND(100.0 * COUNT(*) / SUM(COUNT(*)) OVER (), 2) AS DECIMAL(5, 2)) AS pct
FROM ({_FILTERED_SQL}) GROUP BY 1 ORDER BY 1
"""

MISSING_RATE_REPORT_SQL = f"""
SELECT CAST(ROUND(AVG(CASE WHEN MonthlyIncome IS NULL OR isnan(MonthlyIncome) THEN 1.0 ELSE 0.0 END), 4)
            AS DECIMAL(6, 4)) AS miss_income_rate,
       CAST(ROUND(AVG(CASE WHEN NumberOfDependents IS NULL OR isnan(NumberOfDependents) THEN 1.0 ELSE 0.0 END), 4)
            AS DECIMAL(6, 4)) AS miss_dep_rate
FROM ({_FILTERED_SQL})
"""

AGE_GROUP_REPORT_SQL = f"""
SELECT CASE WHEN age BETWEEN 18 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
            WHEN age BETWEEN 35 AND 44 THEN '35-44' WHEN age BETWEEN 45 AND 54 THEN '45-54'
            WHEN age BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END AS age_group,
       CAST(COUNT(*) AS BIGINT) AS n
FROM ({_FILTERED_SQL}) GROUP BY 1 ORDER BY n DESC, age_group
"""

FIT_RAW_MEDIANS_SQL = """
SELECT CAST(quantile_cont(CASE WHEN NOT isnan(MonthlyIncome) THEN MonthlyIncome END, 0.5) AS DOUBLE) AS med_income,
       CAST(quantile_cont(CASE WHEN NOT isnan(NumberOfDependents) THEN NumberOfDependents END, 0.5) AS DOUBLE) AS med_dep
FROM credit_raw
"""
