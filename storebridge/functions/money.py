"""Tax and amount arithmetic in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_of_vat(gross: Column, rate: Decimal | float | int) -> Column:
    """Unrounded net amount: gross / (1 + rate/100), in decimal arithmetic."""
    factor = F.lit(Decimal(1) + Decimal(str(rate)) / Decimal(100)).cast("decimal(9,6)")
    return gross / factor


def vat_split(gross: Column, rate: Decimal | float | int) -> tuple[Column, Column]:
    """(net, vat) rounded half-up to cents; vat is taken from the unrounded net.

    At 18% the net of a whole number of cents is never exactly half a cent, so
    net + vat always equals the gross amount.
    """
    net = net_of_vat(gross, rate)
    return (F.round(net, 2).cast("decimal(18,2)"),
            F.round(gross - net, 2).cast("decimal(18,2)"))


def plain_decimal(text: Column, spark_type: str = "decimal(18,2)") -> Column:
    """Text holding a plain decimal number (``12.30``, ``-4``) as ``spark_type``; anything else null."""
    from storebridge.functions.text import is_plain_decimal
    return F.when(is_plain_decimal(text), text.try_cast(spark_type))
