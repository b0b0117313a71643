"""Column presets: the only place that names the credit and churn fields.

Operators take column names as arguments; these constants feed them for the two data sets the
library ships jobs for.
"""

from __future__ import annotations

# Credit applicants: id, label and the 10 predictors, in raw-layer (CSV) order with their types.
CREDIT_ID = "id"
CREDIT_LABEL = "SeriousDlqin2yrs"
CREDIT_RAW_SCHEMA: tuple[tuple[str, str], ...] = (
    ("id", "bigint"),
    ("SeriousDlqin2yrs", "int"),
    ("RevolvingUtilizationOfUnsecuredLines", "double"),
    ("age", "int"),
    ("NumberOfTime30_59DaysPastDueNotWorse", "int"),
    ("DebtRatio", "double"),
    ("MonthlyIncome", "double"),
    ("NumberOfOpenCreditLinesAndLoans", "int"),
    ("NumberOfTimes90DaysLate", "int"),
    ("NumberRealEstateLoansOrLines", "int"),
    ("NumberOfTime60_89DaysPastDueNotWorse", "int"),
    ("NumberOfDependents", "double"),
)
CREDIT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in CREDIT_RAW_SCHEMA)
CREDIT_PREDICTORS: tuple[str, ...] = CREDIT_COLUMNS[2:]
CREDIT_DOUBLE_COLUMNS: tuple[str, ...] = tuple(n for n, t in CREDIT_RAW_SCHEMA if t == "double")

# Columns imputed in the cleaned layer, and the names of their missing flags.
CREDIT_IMPUTED = ("MonthlyIncome", "NumberOfDependents")
CREDIT_MISSING_FLAGS = tuple(f"is_missing_{c}" for c in CREDIT_IMPUTED)

# Winsorised columns with their short names in the bounds table.
CREDIT_CLIPPED: tuple[tuple[str, str], ...] = (
    ("RevolvingUtilizationOfUnsecuredLines", "ru"),
    ("DebtRatio", "dr"),
    ("MonthlyIncome", "mi"),
)
# Log features of the clipped columns.
CREDIT_LOGS: tuple[tuple[str, str], ...] = (
    ("log_MonthlyIncome", "MonthlyIncome"),
    ("log_DebtRatio", "DebtRatio"),
    ("log_RevolvingUtilization", "RevolvingUtilizationOfUnsecuredLines"),
)
CREDIT_AGE_RANGE = (18, 120)
CREDIT_LABELS = (0, 1)

# Column order of the features layer.
FEATURES_COLUMNS: tuple[str, ...] = (
    "id",
    "split",
    "SeriousDlqin2yrs",
    "age_group",
    "age",
    "RevolvingUtilizationOfUnsecuredLines",
    "NumberOfTime30_59DaysPastDueNotWorse",
    "DebtRatio",
    "MonthlyIncome",
    "NumberOfOpenCreditLinesAndLoans",
    "NumberOfTimes90DaysLate",
    "NumberRealEstateLoansOrLines",
    "NumberOfTime60_89DaysPastDueNotWorse",
    "NumberOfDependents",
    "is_missing_MonthlyIncome",
    "is_missing_NumberOfDependents",
    "log_MonthlyIncome",
    "log_DebtRatio",
    "log_RevolvingUtilization",
)

# Churn scoring records: the 8 validated fields, the 5 further scoring fields, the 4 derived ones.
CHURN_REQUIRED: tuple[str, ...] = (
    "Tenure",
    "CityTier",
    "WarehouseToHome",
    "HourSpendOnApp",
    "NumberOfDeviceRegistered",
    "SatisfactionScore",
    "NumberOfAddress",
    "Complain",
)
CHURN_OPTIONAL: tuple[str, ...] = (
    "OrderAmountHikeFromlastYear",
    "CouponUsed",
    "OrderCount",
    "DaySinceLastOrder",
    "CashbackAmount",
)
CHURN_FIELDS: tuple[str, ...] = CHURN_REQUIRED + CHURN_OPTIONAL
CHURN_DERIVED: tuple[str, ...] = (
    "AvgOrdersPerMonth",
    "AvgCashbackPerOrder",
    "EngagementScore",
    "SatisfactionComplainRatio",
)
# Inclusive bounds of the range-checked fields; fractions inside pass.
CHURN_RANGES: tuple[tuple[str, float, float], ...] = (
    ("CityTier", 1.0, 3.0),
    ("SatisfactionScore", 1.0, 5.0),
)
CHURN_MODEL_VERSION = "1.0.0"
CREDIT_MODEL_VERSION = "credit-2.0.0"
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)
