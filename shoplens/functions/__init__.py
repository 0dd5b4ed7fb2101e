"""Column-expression helpers; every one is a built-in Spark expression."""

from shoplens.functions.names import full_name
from shoplens.functions.money import exact_sum

__all__ = ["full_name", "exact_sum"]
