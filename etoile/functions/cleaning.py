"""Column expressions that turn raw delivery text into typed warehouse values.

Every function takes and returns a ``Column`` and is built only from Spark's
own SQL functions, so the cleaning of a feed stays inside whole-stage codegen
and runs where the data lives.  A value that cannot be parsed becomes NULL;
the load rules then turn that NULL into a ``missing:<column>`` reject.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw tokens that stand for "no value", compared exactly, before trimming.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A")

# White space in the Unicode sense: blanks, tabs, no-break spaces, line ends.
_SPACE = ("\t\n\x0b\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")

# The only accepted shape of a date: four-digit year, one- or two-digit month and day.
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """NULL when the raw value is null or one of the missing tokens, else the raw value."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def strip_text(c: Column | str) -> Column:
    """Remove outer Unicode white space (tabs too), keeping case and Unicode form."""
    return F.btrim(_col(c), F.lit(_SPACE))


def clean_text(c: Column | str) -> Column:
    """A present raw value, stripped; a stripped blank stays the empty string."""
    return strip_text(present(c))


def parse_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Parse decimal text (sign, point and exponent allowed) rounding half away from zero.

    ``inf``, ``NaN``, a decimal comma or a value too wide for the type give NULL.
    """
    return clean_text(c).try_cast(f"decimal({precision},{scale})")


def round_to_int(c: Column | str) -> Column:
    """Parse a number and round it half away from zero to a 32-bit integer."""
    return parse_decimal(c, 38, 0).try_cast("int")


def truncate_to_int(c: Column | str) -> Column:
    """Parse a number and truncate it toward zero to a 32-bit integer ('24.9' is 24)."""
    # Most values are plain digits, which need no decimal arithmetic.
    return F.coalesce(clean_text(c).try_cast("int"), parse_decimal(c, 38, 18).try_cast("int"))


def parse_date(c: Column | str) -> Column:
    """Parse a real calendar date written yyyy-M-d; any other shape or an impossible date is NULL."""
    return F.regexp_extract(clean_text(c), _DATE_SHAPE, 0).try_cast("date")


def normalize_category(c: Column | str, labels: dict[str, str]) -> Column:
    """Upper-case a present value (no trimming) and map it onto its canonical label.

    Unknown values keep their upper-cased form so that the domain rule can name them.
    """
    up = F.upper(present(c))
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, up), up)


def month_number(c: Column | str) -> Column:
    """Month of a date, 1 to 12."""
    return F.month(_col(c))


def month_name(c: Column | str) -> Column:
    """Full English month name of a date ('January')."""
    return F.date_format(_col(c), "MMMM")
