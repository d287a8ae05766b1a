"""Exact money arithmetic: net euros and tiered commission."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commission rates by the owner's position in the order's owner list:
# main owner 6%, second 2.5%, third 0.95%; later owners earn nothing.
COMMISSION_RATES = (Decimal("0.06"), Decimal("0.025"), Decimal("0.0095"))

NET_TYPE = "decimal(22,4)"
COMMISSION_TYPE = "decimal(30,8)"


def net_value(gross_cents: Column, vat_pct: Column) -> Column:
    """Net euros with VAT taken as a share of gross: gross * (100 - vat) / 10000.

    Exact decimal arithmetic; null when either input is null or the result
    does not fit ``decimal(22,4)``.
    """
    gross = gross_cents.cast("decimal(20,0)")
    kept = (F.lit(100).cast("bigint") - vat_pct.cast("bigint")).cast("decimal(20,0)")
    cents = F.try_multiply(gross, kept)
    return F.try_multiply(cents, F.lit(Decimal("0.0001"))).try_cast(NET_TYPE)


def commission(net: Column, rank: Column, rates=COMMISSION_RATES) -> Column:
    """Commission for an owner at 1-based ``rank``; 0 beyond the listed rates.

    Ranks with a rate give null for a null net; other ranks give 0 even then.
    """
    expr = F.lit(Decimal(0)).cast(COMMISSION_TYPE)
    for position in range(len(rates), 0, -1):
        rate = F.lit(rates[position - 1])
        expr = F.when(rank == position, (net * rate).cast(COMMISSION_TYPE)).otherwise(expr)
    return expr


def round_money(total: Column, places: int = 2) -> Column:
    """Round half up once, on the exact decimal, then hand out a double."""
    return F.round(total, places).cast("double")
