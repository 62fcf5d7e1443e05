"""Repair of merchant ids and states in purchases.

Misspelled merchant ids and contradicting states split or lose sales in the
reports by merchant and state.  Both repairs only replace a value where the
data leave no doubt, keep every row, and change nothing when run again.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import UNKNOWN_ID
from marketlens.operators.cleaning import NULL_KEYS
from marketlens.operators.ranking import dominant_value
from marketlens.sources.readers import read_purchases
from marketlens.sources.schemas import PURCHASE_COLUMNS
from marketlens.sources.sinks import materialize, write_table

#: Characters that do not count at the ends of an id: space, tab and line breaks.
EDGES = " \t\r\n"


def id_key(column: Column) -> Column:
    """An id without white space at its ends and with a-z in upper case, other letters as they are."""
    return F.translate(F.btrim(column, F.lit(EDGES)), ascii_lowercase, ascii_uppercase)


def id_corrections(ids: DataFrame, merchants: DataFrame) -> DataFrame:
    """For each id in ``ids`` that is not listed but fits exactly one listed id: both, as
    ``merchant_id`` and ``listed_id``."""
    listed = merchants.select(F.col("merchant_id").alias("listed_id")).where("listed_id IS NOT NULL").distinct()
    unlisted = ids.where("merchant_id IS NOT NULL").join(listed, F.col("merchant_id") == F.col("listed_id"), "left_anti")
    fitting = (
        listed.groupBy(id_key(F.col("listed_id")).alias("key"))
        .agg(F.min("listed_id").alias("listed_id"), F.count(F.lit(1)).alias("fits")).where("fits = 1")
    )
    return unlisted.join(fitting, id_key(F.col("merchant_id")) == F.col("key")).select("merchant_id", "listed_id")


def main_states(pairs: DataFrame) -> DataFrame:
    """The state most rows of each known city name, from ``rows`` per ``city_id`` and ``state_id``."""
    known = pairs.where((F.col("city_id") != UNKNOWN_ID) & (F.col("state_id") != UNKNOWN_ID))
    return dominant_value(known, ["city_id"], "state_id", "rows").select("city_id", F.col("state_id").alias("main_state"))


def repaired_purchases(purchases: DataFrame, merchants: DataFrame) -> DataFrame:
    """Purchases with repaired ``merchant_id`` and ``state_id``; all rows and other columns stay.

    An id that the merchant list lacks becomes the listed id it equals apart
    from white space at the ends and the case of a-z, if there is exactly one.
    In a known city every row gets the state that most of the city's rows
    name, ties to the smaller id.

    One pass over purchases gathers their distinct ids and pairs of city and
    state.  The rows are then joined only with the few misspelled ids and the
    main state per city.  Both are looked up in hash tables, so that no task
    sorts the rows of a hot merchant or city; rows without an id get keys of
    their own, so that they do not meet in one task.
    """
    seen = materialize(
        purchases.groupingSets([["merchant_id"], ["city_id", "state_id"]], "merchant_id", "city_id", "state_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.grouping("merchant_id").alias("is_place"))
    )
    corrections = id_corrections(seen.where("is_place = 0").select("merchant_id"), merchants)
    states = main_states(seen.where("is_place = 1").select("city_id", "state_id", "rows"))
    spread = F.concat(F.lit("\0"), F.pmod(F.xxhash64(*purchases.columns), F.lit(NULL_KEYS)).cast("string"))
    return (
        purchases.withColumn("_key", F.coalesce("merchant_id", spread))
        .join(corrections.select(F.col("merchant_id").alias("_key"), "listed_id").hint("shuffle_hash"), "_key", "left")
        .join(F.broadcast(states), "city_id", "left")
        .withColumn("merchant_id", F.coalesce("listed_id", "merchant_id"))
        .withColumn("state_id", F.coalesce("main_state", "state_id"))
        .select(PURCHASE_COLUMNS)
    )


def repair_purchases(purchases: DataFrame, merchants: DataFrame, path: str) -> DataFrame:
    """Store :func:`repaired_purchases` as a purchases table at ``path`` and return it."""
    write_table(repaired_purchases(purchases, merchants), path)
    return read_purchases(purchases.sparkSession, path)
