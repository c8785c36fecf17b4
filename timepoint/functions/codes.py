"""Column expressions for line numbers, composite IDs and numeric string parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRANSPORT_MODES = ("bus", "tram")

# Lines below this number are trams; all others are buses.
FIRST_BUS_LINE = 100


def get_transport_mode(column: str) -> Column:
    """Return ``bus`` or ``tram`` for a line number."""
    return F.when(F.col(column) >= FIRST_BUS_LINE, "bus").otherwise("tram")


def line_number(column: str) -> Column:
    """Parse a digits-only line number; return null for lines such as ``N58`` or ``46B``."""
    text = F.col(column)
    return F.when(text.rlike(r"^\d{1,18}\z"), text.try_cast("bigint"))


def decimal_number(column: str) -> Column:
    """Parse a plain decimal such as ``-36.44``; return null for commas, exponents or whitespace."""
    text = F.col(column)
    return F.when(text.rlike(r"^-?\d+(?:\.\d+)?\z"), text.try_cast("double"))


def composite_id(first_col: str, second_col: str) -> Column:
    """Concatenate two columns with a slash, as in ``line/brigade``; null if either is null."""
    return F.concat(first_col, F.lit("/"), second_col)


def stop_group(stop_id: Column | str) -> Column:
    """Extract the group from a ``group/post`` stop ID."""
    return F.substring_index(stop_id, "/", 1)
