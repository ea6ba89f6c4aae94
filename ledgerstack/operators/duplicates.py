"""Customers that may have been entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACE = ["CityName", "StateName"]


def duplicate_candidates(dim_customer: DataFrame) -> DataFrame:
    """Pairs of customers in one city whose names are equal or one character apart.

    Surrounding spaces don't count; a NULL or blank name, or a NULL city, matches nothing, while two
    NULL states are equal. ``NameDistance`` is 0 for equal names and 1 for a character inserted, deleted
    or replaced. Pairs are not chained.

    Two names that are one character apart are equal once a character is removed from one or both. So
    each distinct name of a city is listed under itself and under what remains without each of its characters,
    and only names that share such a key are compared. Customers join in after that.

    Spark takes the keys for no larger than the names, and the names for as small as their compressed file, so
    it would send either whole to every task; the joins are told to sort and merge instead.
    """
    state = F.struct(F.col("StateName").alias("state"))  # a struct is never NULL, so it joins on NULL states too
    people = dim_customer.select("CustomerID", "CityName", state.alias("state"), F.trim("CustomerName").alias("name")) \
        .where("name <> '' AND CityName IS NOT NULL").hint("merge")
    shorter = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    keys = people.select("CityName", "state", "name").distinct() \
        .withColumn("key", F.explode(F.array_distinct(F.concat(F.array("name"), shorter))))
    other = keys.withColumnRenamed("name", "other_name").hint("merge")
    near = (
        keys.join(other, ["CityName", "state", "key"]).where("name < other_name AND levenshtein(name, other_name, 1) = 1")
        .select("CityName", "state", "name", "other_name").distinct()
    )
    others = people.withColumnsRenamed({"CustomerID": "other_id", "name": "other_name"})
    same = people.join(others.withColumnRenamed("other_name", "name"), ["CityName", "state", "name"]).where("CustomerID < other_id") \
        .select("CustomerID", "other_id", F.lit(0).alias("NameDistance"))
    apart = near.join(people, ["CityName", "state", "name"]).join(others, ["CityName", "state", "other_name"]) \
        .select("CustomerID", "other_id", F.lit(1).alias("NameDistance"))
    return same.union(apart).select(F.least("CustomerID", "other_id").alias("CustomerID"),
                                    F.greatest("CustomerID", "other_id").alias("OtherCustomerID"), "NameDistance")
