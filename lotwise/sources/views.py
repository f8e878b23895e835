"""SQL access: the stored tables and the three reporting views as
temporary views, for analysts who prefer SQL to the DataFrame API.

Views are lazy plans, so querying one runs the same Catalyst-optimised plan
as calling the report function. No view exposes a password.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from lotwise.model import SECRET_COLUMNS
from lotwise.operators import inventory, sales
from lotwise.sources.tables import Tables


def register_views(t: Tables, as_of: dt.date | str | None = None) -> dict[str, DataFrame]:
    """Register the eight tables (passwords left out) and the reports
    available_inventory_by_body_type, monthly_sales_by_body_type and
    high_performing_stores; returns the registered DataFrames by name."""
    views: dict[str, DataFrame] = {}
    for name, df in t.items():
        views[name] = df.select(*[c for c in df.columns if c.lower() not in SECRET_COLUMNS])
    views["available_inventory_by_body_type"] = inventory.available_inventory_by_body_type(t)
    views["monthly_sales_by_body_type"] = sales.monthly_sales_by_body_type(t, as_of)
    views["high_performing_stores"] = sales.high_performing_stores(t)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views
