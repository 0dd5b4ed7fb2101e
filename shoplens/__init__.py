"""shoplens: sales analytics for retail and food-ordering star schemas on Spark.

Subpackages:

- ``sources``: typed readers for the stored tables and for delivered CSV files.
- ``functions``: small column-expression helpers (names, money, field typing).
- ``operators``: reusable DataFrame operators (current dimension rows, totals,
  top-k, distributed ranks and running totals, approximate statistics).
- ``plans``: the business reports, loads, views and stored aggregates.
- ``streaming``: Structured Streaming jobs that keep totals current and load
  newly landed files exactly once.
"""

__all__ = ["session", "schemas"]
