"""Column expressions used across the tables and reports.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from regiostat.functions.digests import row_digest
from regiostat.functions.geo import STATE_BY_PREFIX, state_from_id
from regiostat.functions.parsing import (
    date_substrings,
    digits_to_int,
    first_valid_date,
    strict_date,
    strict_int,
    strict_long,
)
from regiostat.functions.rates import per_capita

__all__ = [
    "STATE_BY_PREFIX",
    "date_substrings",
    "digits_to_int",
    "first_valid_date",
    "per_capita",
    "row_digest",
    "state_from_id",
    "strict_date",
    "strict_int",
    "strict_long",
]
