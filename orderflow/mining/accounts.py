"""Entity resolution for accounts that belong to the same person."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from orderflow.operators.components import connected_components
from orderflow.operators.joins import skew_join
from orderflow.sources.shop import Source, open_shop

# Digits of the placeholder entered when a customer provides no phone number.
PLACEHOLDER_PHONE = "9990000000000"


def link_duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group accounts connected by shared contact details, and return each with its group's lowest id and size.

    Email addresses are normalized by trimming spaces and lowercasing ASCII letters, and phone numbers
    by keeping only digits. Each account is linked only to the lowest id with the same contact,
    so a widely shared contact produces a star graph rather than an edge for every pair.
    """
    accounts = open_shop(spark, source)["customer"]
    email = translate(
        trim("contact_email"), string.ascii_uppercase, string.ascii_lowercase
    )
    phone = nullif(
        regexp_replace("contact_phone", "[^0-9]", ""), lit(PLACEHOLDER_PHONE)
    )
    contacts = (
        accounts.select("id", posexplode(array(email, phone)).alias("kind", "value"))
        .filter("value <> ''")
        .select(col("id").alias("target"), concat("kind", "value").alias("contact"))
    )
    contact_stats = contacts.groupBy("contact").agg(
        F.min("target").alias("source"), count("*").alias("accounts")
    )
    edges = skew_join(contacts, contact_stats.filter("accounts > 1"), "contact").filter(
        "source <> target"
    )

    components = connected_components(edges.select("source", "target"))
    groups = components.groupBy("root").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked = skew_join(components, groups, "root").withColumnRenamed("node", "id")
    return accounts.join(linked, "id", "left").selectExpr(
        "id AS customer_id",
        "coalesce(group_id, id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
