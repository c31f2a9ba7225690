"""Currency normalisation of site-currency amounts to USD."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion used by the published KPIs: ILS amounts are divided by
# 3.65, GBP amounts multiplied by 1.27, any other or missing currency is
# taken as USD already.
ILS_PER_USD = 3.65
USD_PER_GBP = 1.27


def usd(amount: Column, currency: Column) -> Column:
    return (F.when(currency == "ILS", amount / F.lit(ILS_PER_USD))
            .when(currency == "GBP", amount * F.lit(USD_PER_GBP))
            .otherwise(amount))
