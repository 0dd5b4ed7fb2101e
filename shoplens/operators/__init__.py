"""Reusable DataFrame operators. Each takes DataFrames and column names and
returns a DataFrame; none collects table rows to the Python driver."""

from shoplens.operators.aggregates import salted_join, totals_through_dimension
from shoplens.operators.approx import approx_distinct_per_group, approx_percentiles
from shoplens.operators.dimensions import current_rows, one_row_per_id

__all__ = [
    "salted_join", "totals_through_dimension",
    "approx_distinct_per_group", "approx_percentiles",
    "current_rows", "one_row_per_id",
    
    
]
