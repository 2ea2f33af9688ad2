"""Row filters of the catalogue, as DataFrame → DataFrame steps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.text import has_content

REQUIRED_RECORD_FIELDS = ["review_summary", "minimum_cpu", "minimum_rom", "minimum_ram"]
PRICE_FIELDS = ["final_price_number_discount", "final_price_number_original"]


def require_fields(df: DataFrame, columns: list[str] = REQUIRED_RECORD_FIELDS) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL or ''."""
    cond = reduce(lambda a, b: a & b, [F.coalesce(F.length(F.col(c)) > 0, F.lit(False)) for c in columns])
    return df.filter(cond)


def require_any_price(df: DataFrame, columns: list[str] = PRICE_FIELDS) -> DataFrame:
    """Drop rows where every price is NULL; zero counts as a price."""
    return df.dropna(how="all", subset=columns)


def require_developer(df: DataFrame, column: str = "developer") -> DataFrame:
    """Keep rows whose developer has a character other than a space."""
    return df.filter(has_content(F.col(column)))


def bound_column(df: DataFrame, column: str, maximum: float) -> DataFrame:
    """Keep rows whose ``column`` is not NULL and at most ``maximum``."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) <= maximum))


def bound_storage(df: DataFrame, column: str = "minimum_rom_GB", maximum: float = 500) -> DataFrame:
    return bound_column(df, column, maximum)


def bound_ram(df: DataFrame, column: str = "minimum_ram_GB", maximum: float = 16) -> DataFrame:
    return bound_column(df, column, maximum)
