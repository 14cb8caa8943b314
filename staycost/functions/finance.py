"""Ownership cost and rental coverage.

Defaults describe the loan of the published table: 30% down, 3.3% interest, 30 years, 2% yearly
property tax. The default ``simple_interest_payment`` charges the rate once over the loan's life, which is
what the published table reports; ``amortized_payment`` is the standard annuity formula.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycost.functions.numbers import as_column

RATE_PCT = Decimal("3.3")
DOWN_PCT = Decimal("30")
YEARS = 30
TAX_PCT = Decimal("2")
# Holds the mean of any readable home values.
HOME_VALUE = "decimal(19,1)"


def _dec(value) -> Column:
    """A decimal literal (or a column passed through) so arithmetic stays exact."""
    if isinstance(value, Column):
        return value
    return F.lit(Decimal(str(value)))


def property_tax(value: Column | str, tax_pct=TAX_PCT) -> Column:
    """Monthly property tax: ``value × tax_pct / 100 / 12``, rounded half up to 1 place."""
    return F.round(as_column(value).cast(HOME_VALUE) * _dec(tax_pct) / F.lit(Decimal("1200")), 1)


def simple_interest_payment(price: Column | str, rate_pct=RATE_PCT, down_pct=DOWN_PCT,
                            years: int = YEARS) -> Column:
    """``price × (1 − down) × (1 + rate) ÷ (12 × years)``, unrounded.

    ``price`` counts to 1 place. All factors stand over one denominator and are divided once, with eleven places
    or more left, so that no later rounding meets a tie that is none. ``rate_pct`` may be a Column (a
    market rate, to 11 places); a NULL rate gives NULL.
    """
    rate = rate_pct.cast("decimal(14,11)") if isinstance(rate_pct, Column) else _dec(rate_pct)
    share = F.lit(100 - Decimal(str(down_pct))) * (F.lit(Decimal(100)) + rate)
    return as_column(price).cast(HOME_VALUE) * share / F.lit(Decimal(100 * 100 * 12 * years))


def amortized_payment(price: Column | str, rate_pct=RATE_PCT, down_pct=DOWN_PCT,
                      years: int = YEARS) -> Column:
    """Monthly payment of a fully amortized loan of ``price × (1 − down)``:
    ``L × r / (1 − (1 + r)^(−n))`` with ``r = rate / 1200`` and ``n = 12 × years``;
    ``L / n`` at a zero rate. Computed in DOUBLE, since the power is not a finite decimal."""
    loan = as_column(price).cast("double") * (1.0 - _dec(down_pct).cast("double") / 100.0)
    r = _dec(rate_pct).cast("double") / 1200.0
    n = 12 * years
    return F.when(r == 0, loan / n).otherwise(loan * r / (1.0 - F.pow(1.0 + r, -n)))


def monthly_cost(payment: Column, tax: Column | str) -> Column:
    """Loan payment plus the (already rounded) monthly tax, rounded half up to 1 place."""
    return F.round(payment + as_column(tax), 1)


def coverage_pct(average: Column | str, monthly: Column | str, nights=1) -> Column:
    """``100 × nights × average ÷ monthly``, rounded half up to 1 place; NULL for a zero cost.

    Operands are cast to decimals that hold every readable price and home value's cost and leave the
    quotient enough fractional digits.
    """
    num = as_column(average).cast("decimal(20,2)") * F.lit(Decimal(100) * Decimal(nights))
    den = as_column(monthly).cast("decimal(18,1)")
    return F.round(F.try_divide(num, den), 1)
