"""Builders of small hand-made purchase and merchant frames.

Every row built here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.sources.schemas import MERCHANTS_SCHEMA, PURCHASES_SCHEMA


def purchase(
    merchant_id="M_ID_a",
    city_id=1,
    state_id=1,
    category="A",
    when=(2017, 3, 5, 10, 0),
    amount="10.00",
    installments=1,
):
    return (
        merchant_id,
        city_id,
        state_id,
        category,
        dt.datetime(*when) if when is not None else None,
        Decimal(amount) if amount is not None else None,
        installments,
    )


def purchases(spark, rows):
    return spark.createDataFrame(rows, PURCHASES_SCHEMA)


def merchants(spark, rows):
    return spark.createDataFrame(rows, MERCHANTS_SCHEMA)
