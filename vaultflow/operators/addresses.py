"""Repair addresses for shipping and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultflow.functions.hashing import trim_spaces
from vaultflow.operators.business import current_versions


def _party(hub: DataFrame, sat: DataFrame, party: str) -> DataFrame:
    """The current addresses of ``customer`` or ``seller`` keys, as stored."""
    address = [trim_spaces(f"{party}_{part}").alias(part) for part in ("zip_code_prefix", "city", "state")]
    current = current_versions(sat, f"{party}_hk").select(f"{party}_hk", *address)
    return hub.join(current, f"{party}_hk").select(
        F.lit(party).alias("party"), F.col(f"{party}_id").alias("id"), "zip_code_prefix", "city", "state"
    )


def cleansed_addresses(
    hub_customer: DataFrame, sat_customer: DataFrame, hub_seller: DataFrame, sat_seller: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Every customer's and seller's address with its five-digit zip prefix, and one city name per prefix.

    ``status`` is ``repaired`` where leading zeros were lost, ``known`` where the prefix was right, and ``unmatched``
    where no coordinate names the prefix; such an address keeps its own city and state.
    """
    stored = _party(hub_customer, sat_customer, "customer").unionByName(_party(hub_seller, sat_seller, "seller"))
    short = F.col("zip_code_prefix").rlike(r"\A[0-9]{1,4}\z")
    places = centroids.select("zip_prefix", F.struct("city", "state").alias("place"))
    matched = stored.withColumn(
        "zip", F.when(short, F.lpad("zip_code_prefix", 5, "0")).otherwise(F.col("zip_code_prefix"))
    ).join(places, F.col("zip") == F.col("zip_prefix"), "left")
    known = F.col("place").isNotNull()
    own = lambda c: F.nullif(c, F.lit(""))
    return matched.select(
        "party",
        "id",
        "zip",
        F.when(known, F.col("place.city")).otherwise(own(F.lower("city"))).alias("city"),
        F.when(known, F.col("place.state")).otherwise(own(F.col("state"))).alias("state"),
        F.when(~known, "unmatched").when(short, "repaired").otherwise("known").alias("status"),
    )
