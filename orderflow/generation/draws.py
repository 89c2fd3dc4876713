"""Sampling helpers for data generation, and jobs that preview the resulting skew before a dataset is built."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.defaults import SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.loading.pools import LINEAGE_COLUMNS, read_pool_records
from orderflow.operators.chances import (
    penalized_chances,
    scaled_max_chances,
    scaled_min_chances,
)
from orderflow.operators.dealing import with_draw_counts
from orderflow.operators.sampling import (
    WeightedSampler,
    build_weighted_sampler,
    build_indexed_pool,
    sample_penalized,
    sample_scaled_max,
    sample_uniform,
)
from orderflow.schema import CITY_POOL
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

# The range of order rates, and the penalty added to an item's score per unit of price.
LOWEST_RATE, HIGHEST_RATE = 100, 900
PRICE_PENALTY = 0.003


def with_order_rate(
    df: DataFrame, seed: int, customer_id_column: str = "id"
) -> DataFrame:
    """Add a uniformly distributed placed_orders_rate per customer. A lower rate means more orders."""
    rate = KeyedRandom(seed, "customer", customer_id_column).between(
        "order rate", LOWEST_RATE, HIGHEST_RATE
    )
    return df.withColumn("placed_orders_rate", rate)


def get_customer_weights(customers: DataFrame) -> DataFrame:
    """Add each customer's selection probability, based on placed_orders_rate, and rename id to customer_id."""
    return scaled_min_chances(
        customers.withColumnRenamed("id", "customer_id"), "placed_orders_rate"
    )


def build_item_sampler(shop: Shop) -> WeightedSampler:
    """Build a sampler of item_id and unit_price, weighted towards the shop's cheaper items."""
    return build_weighted_sampler(
        penalized_chances(_get_item_prices(shop), "unit_price", PRICE_PENALTY),
        ["item_id"],
    )


def build_employee_pool(shop: Shop) -> DataFrame:
    """Build an indexed pool of employee ids for sampling."""
    return build_indexed_pool(shop["employee"].select("id"), ["id"])


def assign_random_employees(
    df: DataFrame, pool: DataFrame, rng: KeyedRandom, column: str = "employee_id"
) -> DataFrame:
    """Add an employee id sampled uniformly from a `build_employee_pool` result; null if the pool is empty."""
    return sample_uniform(
        df, pool.withColumnRenamed("id", column), rng.uniform("employee")
    )


def sample_cities_by_population(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Sample a city pool record for each customer by maximizing population times a random number.

    This is far more skewed than proportional sampling: given two cities, one with twice the population is
    selected three times as often.
    """
    customers = open_shop(spark, source)["customer"].selectExpr("id AS customer_id")
    random_value = KeyedRandom(seed, "customer", "customer_id").uniform("city")
    return sample_scaled_max(
        customers,
        _load_city_records(spark, source),
        LINEAGE_COLUMNS,
        "population",
        random_value,
    )


def sample_customers_by_rate(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Assign each customer an order rate and sample the number of orders they receive.

    Selection minimizes rate times a random number, so with many customers, order counts are roughly inversely
    proportional to the rate. Counts are sampled directly, so the cost scales with customers rather than orders.
    """
    shop = open_shop(spark, source)
    rates = with_order_rate(shop["customer"].select("id"), seed)
    return with_draw_counts(
        get_customer_weights(rates), "customer_id", shop["placed_order"].count(), seed
    ).drop("wins_before")


def sample_items_by_price(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Sample an item for each order line by minimizing a random number plus a price penalty.

    The skew towards the cheapest items grows with catalog size. Returns line_id, item_id and
    unit_price.
    """
    shop = open_shop(spark, source)
    lines = shop["order_item"].selectExpr("id AS line_id")
    random_value = KeyedRandom(seed, "line", "line_id").uniform("item")
    return sample_penalized(
        lines,
        _get_item_prices(shop),
        ["item_id"],
        "unit_price",
        PRICE_PENALTY,
        random_value,
    )


def city_win_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the selection probability in `sample_cities_by_population` of each record with a positive population.

    Use this to preview how concentrated customers will be in a few cities before generating a dataset.
    """
    return scaled_max_chances(_load_city_records(spark, source), "population")


def customer_win_probabilities(
    spark: SparkSession, source: Source, seed: int = SEED
) -> DataFrame:
    """Return each customer's order rate and selection probability in `sample_customers_by_rate` for the same seed.

    Multiply the probability by the total number of orders to get the customer's expected order count.
    """
    customers = open_shop(spark, source)["customer"].selectExpr("id AS customer_id")
    return scaled_min_chances(
        with_order_rate(customers, seed, "customer_id"), "placed_orders_rate"
    )


def item_win_probabilities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item's selection probability in `sample_items_by_price`.

    Use this to preview how concentrated order lines will be on a few items before generating a dataset.
    """
    items = open_shop(spark, source)["item"].selectExpr("id AS item_id", "price")
    return penalized_chances(items, "price", PRICE_PENALTY)


def _get_item_prices(shop: Shop) -> DataFrame:
    return shop["item"].selectExpr("id AS item_id", "price AS unit_price")


def _load_city_records(spark: SparkSession, source: Source) -> DataFrame:
    records = read_pool_records(spark, source, CITY_POOL).selectExpr(
        *LINEAGE_COLUMNS, "city AS city_name", "population"
    )
    return materialize(records, "city-records")
