"""Yearly return of money lent once and paid back in parts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Newton steps; each roughly doubles the number of right digits once the rate is near.
STEPS = 24
#: The smallest number above -1: some money always came back.
LEAST = math.nextafter(-1, 0)


def yearly_return(lent: Column, issued: Column, payments: Column, first: Column, last: Column,
                  received: Column, centre: Column) -> Column:
    """The yearly rate at which the payments, discounted to day ``issued``, are worth ``lent``.

    ``payments`` is an array of structs with ``day`` and ``amount``; days are numbers and
    amounts above 0.  ``first`` and ``last`` are the days of the first and the last payment,
    ``received`` is the sum of amounts, and ``centre`` their mean day weighted by amount.
    Give these as columns of the table, since they are used in every step.

    With x = ln(1 + rate), the log of the discounted value falls in x and is convex.  From a
    point below the root Newton's method then climbs to it without overshooting; treating
    all payments as one on their mean day gives such a point.
    """
    def step(x: Column, _: Column) -> Column:
        # Worth is measured on the day that keeps every term below its amount.
        day = F.when(x < 0, last).otherwise(first)

        def add(sums: Column, payment: Column) -> Column:
            worth = payment["amount"] * F.exp(x * (day - payment["day"]) / 365)
            return F.struct((sums["worth"] + worth).alias("worth"),
                            (sums["slope"] + worth * (payment["day"] - issued) / 365).alias("slope"))

        zero = F.struct(F.lit(0.0).alias("worth"), F.lit(0.0).alias("slope"))
        return F.aggregate(payments, zero, add, lambda sums: x + sums["worth"] / sums["slope"] * (
            F.ln(sums["worth"] / lent) - x * (day - issued) / 365))

    start = F.ln(received / lent) * 365 / (centre - issued)
    rate = F.expm1(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step))
    return F.greatest(rate, F.lit(LEAST))
