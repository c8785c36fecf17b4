"""Batch jobs, one package per domain.

Each package's modules define DataFrame transformations. Its ``queries`` module applies them to the
tables in a data directory, and its ``sql`` directory holds equivalent SQL queries for the tests.
"""

import datetime as dt

# Default service date for the named queries.
DEFAULT_SERVICE_DATE = dt.date(2024, 2, 29)
