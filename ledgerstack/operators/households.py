"""Households: customers linked, directly or through others, by a shared email or address.

Links are built per shared key without ever listing all pairs of a group: each
member of a key group links to the group's smallest customer id (a star). The
smallest ids are stored before they are joined back, so that a key shared by a
third of all customers can be split over many tasks. Households are then the
connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.operators.components import connected_components
from ledgerstack.session import stored


def household_keys(customers: DataFrame, id_col: str = "customer_id", email: str = "email",
                   address: str = "address", city: str = "city_id") -> DataFrame:
    """(id, key) pairs: normalised email, and normalised address within a city."""
    email_key = F.when(F.col(email).isNotNull(), F.concat(F.lit("e:"), F.lower(F.trim(F.col(email)))))
    addr_key = F.when(
        F.col(address).isNotNull() & F.col(city).isNotNull(),
        F.concat(F.lit("a:"), F.col(city).cast("string"), F.lit(":"), F.upper(F.trim(F.col(address)))),
    )
    return (
        customers.select(F.col(id_col).alias("id"), F.explode(F.array(email_key, addr_key)).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def star_edges(keys: DataFrame) -> DataFrame:
    """Each member of a key group linked to the group's smallest id: (src, dst), src > dst."""
    keys = stored(keys, "household-keys")
    roots = stored(keys.groupBy("key").agg(F.min("id").alias("root")), "household-roots")
    return (
        keys.join(roots, "key")
        .where(F.col("id") != F.col("root"))
        .select(F.col("id").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )


def households(customers: DataFrame) -> DataFrame:
    """One row per customer id in a household of two or more ids.

    Columns: CustomerID, HouseholdID (smallest id of the household), HouseholdSize.
    """
    members = stored(connected_components(star_edges(household_keys(customers))), "household-members")
    sizes = stored(members.groupBy("component").agg(F.count(F.lit(1)).alias("HouseholdSize")), "household-sizes")
    return members.join(sizes, "component").select(
        F.col("node").cast("bigint").alias("CustomerID"),
        F.col("component").cast("bigint").alias("HouseholdID"),
        F.col("HouseholdSize").cast("bigint").alias("HouseholdSize"),
    )
