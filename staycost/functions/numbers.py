"""Reading numbers out of text and rounding them the way the reports expect.

Money and averages are computed on exact decimals and rounded half up (away from zero at a
tie), and only converted to DOUBLE at the end of a job. Floating-point sums depend on the order
in which partitions are combined, so doubles would make results depend on the cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits, optional decimal point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Type prices are carried in; two places as in the source text.
MONEY = "decimal(18,2)"
# Type used to read other numeric text (home values, rates, bedroom counts).
NUMBER = "decimal(24,6)"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(price: Column | str, strip_commas: bool = False) -> Column:
    """Price text to ``decimal(18,2)``: remove every ``$`` (and ``,`` when ``strip_commas``),
    trim white space, and read a plain decimal number rounded half up to cents.

    ``'$85.00'`` gives 85.00; ``'$1,250.00'`` gives NULL unless ``strip_commas``; blank,
    empty and NULL give NULL.
    """
    pattern = "[$,]" if strip_commas else "[$]"
    text = F.regexp_replace(as_column(price), pattern, "")
    text = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(MONEY))


def read_number(text: Column | str, dtype: str = NUMBER) -> Column:
    """Numeric text after trimming white space, as an exact decimal; NULL if unreadable."""
    trimmed = F.regexp_replace(as_column(text), r"^\s+|\s+$", "")
    return trimmed.try_cast(dtype)


def is_blank(text: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = as_column(text)
    return c.isNull() | ~c.rlike(r"\S")


def mean_half_up(total: Column, count: Column, scale: int) -> Column:
    """``total / count`` rounded half up to ``scale`` places; NULL when ``count`` is 0.

    A sum keeps 6 places and the quotient 14, whatever the type of ``total``, so the final rounding can't be pushed over a tie by
    an earlier one.
    """
    return F.round(F.try_divide(total.cast("decimal(30,6)"), count.cast("decimal(12,0)")), scale)


def to_double(c: Column | str) -> Column:
    return as_column(c).cast("double")
