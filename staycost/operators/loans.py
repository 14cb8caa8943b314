"""Loan analyses over the affordability table: rate sensitivity, break-even rates and schedules.

All three expand each row by a small fixed parameter range (13 rates, 60 bisection steps or 360
months) inside one projection, with no join, so the work is spread exactly as the affordability
table is.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycost.functions.finance import (
    DOWN_PCT, RATE_PCT, YEARS, amortized_payment, coverage_pct, monthly_cost, simple_interest_payment,
)

# Rates of the sensitivity grid: 2.0 to 8.0 percent in steps of 0.5.
GRID_RATES = [Decimal("2.0") + Decimal("0.5") * i for i in range(13)]


def rate_sensitivity_grid(table: DataFrame, rates=GRID_RATES) -> DataFrame:
    """Monthly cost and coverage of every affordability row at each rate of the grid."""
    grid = F.array(*[F.lit(r) for r in rates])
    rows = table.select("state", "bedrooms", "city",
                        F.col("average").cast("decimal(16,0)").alias("average"),
                        F.col("house_average").cast("decimal(18,1)").alias("house_average"),
                        F.col("tax").cast("decimal(18,1)").alias("tax"),
                        F.explode(grid).alias("rate"))
    monthly = monthly_cost(simple_interest_payment("house_average", F.col("rate")), F.col("tax"))
    rows = rows.withColumn("monthly_mortgage", monthly)
    return rows.select("state", "bedrooms", "city", F.col("rate").cast("double").alias("rate_pct"),
                       "monthly_mortgage", coverage_pct("average", "monthly_mortgage").alias("coverage_pct"))


def rate_break_even(table: DataFrame, nights: int = 30, steps: int = 60) -> DataFrame:
    """The interest rate at which ``nights`` of rent pay an amortized loan plus tax.

    Cost rises with the rate, and ``cost(R) > L × R / 1200 + tax``, so the answer lies in
    ``[0, 1200 × (income − tax) / L]``; ``steps`` halvings of that bracket run as one
    ``aggregate`` expression per row. NULL when the income is below the zero-rate cost or there
    is no loan.
    """
    loan = F.col("house_average").cast("double") * (1.0 - float(DOWN_PCT) / 100.0)
    income = F.col("average").cast("double") * nights
    tax = F.col("tax").cast("double")
    n = 12 * YEARS
    rows = table.select("state", "bedrooms", "city", loan.alias("L"), income.alias("income"), tax.alias("t"))

    def cost(rate_pct):
        r = rate_pct / 1200.0
        return F.when(r == 0, F.col("L") / n).otherwise(F.col("L") * r / (1.0 - F.pow(1.0 + r, -n))) + F.col("t")

    hi0 = F.greatest(F.lit(1.0), (F.col("income") - F.col("t")) * 1200.0 / F.col("L") + 1.0)
    start = F.struct(F.lit(0.0).alias("lo"), hi0.alias("hi"))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = cost(mid) < F.col("income")
        return F.struct(F.when(below, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(below, acc["hi"]).otherwise(mid).alias("hi"))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)
    solvable = (F.col("L") > 0) & (F.col("income") >= cost(F.lit(0.0)))
    value = F.when(solvable, (found["lo"] + found["hi"]) / 2.0)
    return rows.select("state", "bedrooms", "city", value.alias("break_even_pct"))


def amortization_schedules(table: DataFrame, rate_pct=RATE_PCT) -> DataFrame:
    """Month-by-month schedule of the loan behind each distinct ``(state, bedrooms, house_average)``.

    Balance after month k is ``L(1+r)^k − P((1+r)^k − 1)/r``; interest of month k is the
    balance before it times r, and principal is the payment less interest.
    """
    homes = table.where(F.col("house_average") > 0).select("state", "bedrooms", "house_average").distinct()
    r = float(rate_pct) / 1200.0
    n = 12 * YEARS
    loan = F.col("house_average").cast("double") * (1.0 - float(DOWN_PCT) / 100.0)
    payment = amortized_payment("house_average", rate_pct)
    rows = homes.select("state", "bedrooms", "house_average", loan.alias("L"), payment.alias("payment"),
                        F.explode(F.sequence(F.lit(1), F.lit(n))).alias("month"))
    growth_before = F.pow(F.lit(1.0 + r), F.col("month") - 1)
    growth_after = F.pow(F.lit(1.0 + r), F.col("month"))
    before = F.col("L") * growth_before - F.col("payment") * (growth_before - 1.0) / r
    after = F.col("L") * growth_after - F.col("payment") * (growth_after - 1.0) / r
    interest = before * r
    return rows.select("state", "bedrooms", F.col("house_average").cast("double").alias("house_average"),
                       "month", "payment", interest.alias("interest"),
                       (F.col("payment") - interest).alias("principal"), after.alias("balance"))
