"""Entity resolution for ids, city names and customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import ascii_lower, normalize_place_name
from tallyhouse.operators.graph import connected_components
from tallyhouse.sources.scratch import materialize


def find_case_collisions(ids: DataFrame) -> DataFrame:
    """Find the ids (``spelling``) within each ``entity`` that differ only in ASCII case."""
    spellings = (
        ids.where("spelling <> ''")
        .groupBy("entity", "spelling")
        .agg(F.expr("count(1) AS record_count"))
        .withColumn("folded_id", ascii_lower("spelling"))
    )
    collisions = spellings.groupBy("entity", "folded_id").count().where("count > 1")
    return spellings.join(
        materialize(collisions), ["entity", "folded_id"], "left_semi"
    ).select("entity", "spelling", "folded_id", "record_count")


def standardise_city_names(customers: DataFrame) -> DataFrame:
    """Map each city spelling to its most common variant, ignoring case and accents to match."""
    spellings = materialize(
        customers.where("trim(customer_city) <> ''")
        .groupBy("customer_city")
        .agg(F.expr("count(1) AS customer_count"))
        .withColumn("folded", normalize_place_name("customer_city"))
    )
    cities = spellings.groupBy("folded").agg(
        F.expr(
            "min_by(customer_city, struct(-customer_count, customer_city)) AS standard_city"
        ),
        F.expr("sum(customer_count) AS city_customers"),
    )
    return spellings.join(materialize(cities), "folded").select(
        "customer_city", "standard_city", "customer_count", "city_customers"
    )


def resolve_identity_groups(customer_rows: DataFrame) -> DataFrame:
    """Return each account with the minimum account id and size of its identity group.

    Two accounts are linked if they have ever had the same person id. Only the few accounts whose
    person id changed can connect different ids, so only their ids are added to the graph.
    """
    # An account has at most one row per batch, which bounds the size of collect_set.
    accounts = materialize(
        customer_rows.groupBy("customer_id")
        .agg(F.expr("collect_set(nullif(customer_unique_id, '')) AS persons"))
        .withColumn("node", F.array_min("persons"))
    )
    edges = accounts.selectExpr("node AS a", "explode(persons) AS b").where("a <> b")
    members = materialize(
        accounts.where("node IS NOT NULL")
        .join(connected_components(edges), "node", "left")
        .selectExpr("customer_id", "coalesce(component, node) AS person")
    )
    groups = members.groupBy("person").agg(
        F.expr("min(customer_id) AS group_id"), F.expr("count(1) AS group_size")
    )
    unlinked = accounts.where("node IS NULL").selectExpr(
        "customer_id", "customer_id", "1L"
    )
    return members.join(materialize(groups), "person").drop("person").union(unlinked)
