"""PII masking for turning a production shop into test data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, sha2, struct, unhex, when

from orderflow.defaults import SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.generation.people import (
    CUSTOMER_POOLS,
    with_address,
    with_identity,
    with_staff_identity,
)
from orderflow.loading.pools import Pools
from orderflow.operators.joins import skew_join, union_all
from orderflow.parallel import run_together
from orderflow.schema import (
    CUSTOMER,
    DELIVERY,
    EMPLOYEE,
    NOTES,
    ORDER_STATUS,
    PLACED_ORDER,
    Table,
)
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize, scratch_scope
from orderflow.sources.shop import (
    Shop,
    Source,
    get_business_tables,
    open_shop,
    with_physical_table_names,
)

IDENTITY_GENERATORS = {CUSTOMER: with_identity, EMPLOYEE: with_staff_identity}
ADDRESS_COLUMNS = (
    (CUSTOMER, "address"),
    (CUSTOMER, "delivery_address"),
    (PLACED_ORDER, "delivery_address"),
)
FREE_TEXT_COLUMNS = {
    PLACED_ORDER: "details",
    ORDER_STATUS: "details",
    DELIVERY: "notes",
    NOTES: "note_text",
}
DISPLAY_COLUMNS = (
    "first_name",
    "last_name",
    "user_name",
    "contact_email",
    "contact_phone",
    "address",
    "delivery_address",
)
MASKED = "masked"


def mask_shop_copy(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    pools: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Copy the shop to `target` with synthetic names, contacts, credentials and addresses, and free text redacted.

    Ids, timestamps, amounts and nulls are preserved, so reports select the same rows. Replacements are sampled
    from `pools` (default: the source's own), as for generated people. Equal addresses stay equal.
    Earlier database versions remain readable, so a target that ever held unmasked data is rejected.

    Returns the table_name, id and masked PII, excluding credentials, of every customer, employee and order.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    if database.version and MASKED not in database.marks:
        raise ValueError(f"{database.folder} holds tables that are not masked")
    with scratch_scope(spark):
        value_pools, address_keys = run_together(
            spark,
            lambda: Pools(spark, pools or shop, list(CUSTOMER_POOLS.values())),
            lambda: _find_first_address_occurrences(shop),
        )
        copies = {
            table.name: _mask_table(
                shop[table.name], table, address_keys, value_pools, seed
            )
            for table in get_business_tables(shop)
        }
        database.replace_all(copies)
    database.marks[MASKED] = database.next_version
    database.publish()

    published = (
        database[t.name].withColumn("table_name", lit(t.name))
        for t in (CUSTOMER, EMPLOYEE, PLACED_ORDER)
    )
    return with_physical_table_names(
        union_all(published).select("table_name", "id", *DISPLAY_COLUMNS), shop
    )


def _find_first_address_occurrences(shop: Shop) -> DataFrame:
    """Map each distinct address hash (`_digest`) to its lowest column index and row id (`_first_use`).

    Replacement addresses are keyed on this first occurrence. Keying on the address text would let
    anyone with the seed verify a guessed address.
    """
    occurrences = union_all(
        shop[table.name]
        .dropna(subset=column)
        .select(
            _digest(column).alias("_digest"),
            struct(lit(column_index).alias("column"), "id").alias("use"),
        )
        for column_index, (table, column) in enumerate(ADDRESS_COLUMNS)
    )
    return materialize(
        occurrences.groupBy("_digest").agg(F.min("use").alias("_first_use")),
        "addresses",
    )


def _mask_table(
    df: DataFrame, table: Table, address_keys: DataFrame, pools: Pools, seed: int
) -> DataFrame:
    """Conform `df` to the table's schema and replace its non-null PII values."""
    masked = table.conform(df).select("*", struct("*").alias("_old"))
    for column in (
        column for address_table, column in ADDRESS_COLUMNS if address_table == table
    ):
        masked = skew_join(
            masked.withColumn("_digest", _digest(column)),
            address_keys,
            "_digest",
            "left",
        )
        masked = with_address(
            masked, pools, KeyedRandom(seed, "masked address", "_first_use"), column
        ).drop("_first_use")
    if table in IDENTITY_GENERATORS:
        # Use a separate random stream; otherwise masking a generated shop with its own seed would be a no-op.
        masked = IDENTITY_GENERATORS[table](
            masked, pools, KeyedRandom(seed, f"masked {table.name}", "id"), col("id")
        )
    if table in FREE_TEXT_COLUMNS:
        masked = masked.withColumn(FREE_TEXT_COLUMNS[table], lit(""))
    return masked.select(
        [
            when(isnotnull(f"_old.{name}"), col(name)).alias(name)
            for name in table.columns
        ]
    )


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))
