"""Derived attributes used by the reports: age bands and calendar month order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Customer age bands of the age-distribution report, youngest first.
YOUNG = "Jeunes (<25)"
ADULT = "Adultes (25-40)"
SENIOR = "Seniors (40+)"

# English month names in calendar order, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def age_band(age: Column | str) -> Column:
    """Below 25 is young, 25 to 40 inclusive adult, anything else (a NULL age too) senior."""
    a = F.col(age) if isinstance(age, str) else age
    return F.when(a < 25, YOUNG).when(a.between(25, 40), ADULT).otherwise(SENIOR)


def month_order(name: Column | str) -> Column:
    """Calendar position 1..12 of an English month name; unknown names give NULL."""
    c = F.col(name) if isinstance(name, str) else name
    mapping = F.create_map(*[F.lit(x) for i, m in enumerate(MONTH_NAMES, 1) for x in (m, i)])
    return F.try_element_at(mapping, c)
