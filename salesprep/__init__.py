"""Prepare store sales, inventory and product data for forecasting with Spark.

The operators below work on any DataFrame. Prebuilt jobs for the retail tables are in
``salesprep.plans``.
"""

from salesprep.functions.columns import numeric_columns
from salesprep.operators.filling import (
    fill_backward,
    fill_both_ways,
    fill_constant,
    fill_forward,
    fill_mean,
)
from salesprep.operators.joins import audit_join, join_tables
from salesprep.operators.repeated_outliers import mark_repeated_outliers
from salesprep.operators.row_features import (
    add_calendar,
    add_cycles,
    add_interactions,
    add_seasons,
    add_weekend_flag,
    parse_date_column,
)
from salesprep.operators.series import Series
from salesprep.operators.series_features import (
    Lags,
    Rolling,
    Trend,
    add_series_features,
)
from salesprep.session import build_session
from salesprep.sources.inference import infer_table
from salesprep.sources.tables import read_table
from salesprep.storage.outputs import materialize
from salesprep.storage.runs import StaleOutputError

__version__ = "0.2.0"

__all__ = [
    "Lags",
    "Rolling",
    "Series",
    "StaleOutputError",
    "Trend",
    "add_calendar",
    "add_cycles",
    "add_interactions",
    "add_seasons",
    "add_series_features",
    "add_weekend_flag",
    "audit_join",
    "build_session",
    "fill_backward",
    "fill_both_ways",
    "fill_constant",
    "fill_forward",
    "fill_mean",
    "infer_table",
    "join_tables",
    "mark_repeated_outliers",
    "materialize",
    "numeric_columns",
    "parse_date_column",
    "read_table",
]
