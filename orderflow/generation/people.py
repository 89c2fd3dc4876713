"""Generate customers and employees."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit

from orderflow.defaults import NOW, SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.functions.times import jitter, timestamp_literal, months_before
from orderflow.generation.draws import with_order_rate
from orderflow.loading.pools import Pools
from orderflow.operators.integrity import validate_values
from orderflow.operators.joins import natural_join
from orderflow.operators.lookup import lookup_first
from orderflow.operators.numbering import id_range
from orderflow.operators.sampling import (
    POSITION_COLUMN,
    sample_scaled_max,
    sample_uniform,
)
from orderflow.schema import (
    CITY_POOL,
    CUSTOMER,
    EMPLOYEE,
    FIRST_NAME_POOL,
    LAST_NAME_POOL,
    ORDER_RATES,
    PHONE_POOL,
    STREET_POOL,
    Table,
)
from orderflow.sources.database import Database, publish_table
from orderflow.sources.shop import Shop, Source, open_shop

NAME_POOLS = {"first_name": FIRST_NAME_POOL, "last_name": LAST_NAME_POOL}
IDENTITY_POOLS = {**NAME_POOLS, "contact_phone": PHONE_POOL}
CUSTOMER_POOLS = {**IDENTITY_POOLS, "street": STREET_POOL}

# Formats and value ranges for generated customer accounts and employee codes.
PASSWORD_LENGTH, CONFIRMATION_CODE_LENGTH = 8, 4
SIGNUP_MONTHS = 10
MAX_CONFIRMATION_DELAY = timedelta(hours=1)
LOWEST_HOUSE_NUMBER = 100
HIGHEST_HOUSE_NUMBER = 200
MAIL_DOMAIN = "example.com"
EMPLOYEE_CODE_PREFIX = "EMP_C"

DEFAULT_EMPLOYEE_COUNT = 10


def make_customers(
    ids: DataFrame,
    pools: Pools,
    seed: int,
    now: datetime,
    first_id: int = 1,
    known_cities: DataFrame | None = None,
) -> DataFrame:
    """Generate one customer per id. User names and emails use a sequence number that is 1 at `first_id`.

    Cities are sampled from the pool by population. A city's id is its position in the pool or, if
    `known_cities` is given, the lowest id there with the same name. Unmatched cities are then excluded.
    """
    rng = KeyedRandom(seed, "customer", "id")
    sequence_number = col("id") - (first_id - 1)
    cities = pools[CITY_POOL].selectExpr(
        f"{POSITION_COLUMN} AS city_id", "city AS city_name", "population"
    )
    if known_cities is not None:
        cities = lookup_first(cities, known_cities, "city_name").withColumn(
            "city_id", col("match.id")
        )
    cities = cities.select("city_id", "population").dropna()
    if cities.filter("population > 0").isEmpty():
        raise ValueError(
            f"Nothing to draw from the pool {CITY_POOL.name}: no eligible city has a positive population"
        )
    customers = sample_scaled_max(
        ids, cities, ["city_id"], "population", rng.uniform("city")
    )
    customers = with_address(
        with_identity(customers, pools, rng, sequence_number), pools, rng
    )

    signup_time = months_before(
        timestamp_literal(now), rng.between("sign-up", 0, SIGNUP_MONTHS)
    )
    derived_columns = {
        "time_inserted": signup_time,
        "time_confirmed": jitter(
            signup_time, MAX_CONFIRMATION_DELAY, rng.uniform("confirmation")
        ),
        "delivery_city_id": col("city_id"),
        "delivery_address": col("address"),
    }
    return CUSTOMER.conform(customers.withColumns(derived_columns))


def make_employees(
    ids: DataFrame, pools: Pools, seed: int, first_id: int = 1
) -> DataFrame:
    """Generate one employee per id. Employee codes use a sequence number that is 1 at `first_id`."""
    return EMPLOYEE.conform(
        with_staff_identity(
            ids, pools, KeyedRandom(seed, "employee", "id"), col("id") - (first_id - 1)
        )
    )


def with_identity(
    rows: DataFrame, pools: Pools, dice: KeyedRandom, number: Column
) -> DataFrame:
    """Set name, contact and credential columns. `number` disambiguates customers with the same name."""
    derived_columns = {
        "user_name": concat("first_name", "last_name", number),
        "password": dice.hex_token("password", PASSWORD_LENGTH),
        "confirmation_code": dice.hex_token(
            "confirmation code", CONFIRMATION_CODE_LENGTH
        ),
        "contact_email": concat(
            "first_name",
            "last_name",
            number.cast("decimal(20)") * 10,
            lit(f"@{MAIL_DOMAIN}"),
        ),
    }
    return _with_pool_samples(rows, pools, IDENTITY_POOLS, dice).withColumns(
        derived_columns
    )


def with_staff_identity(
    rows: DataFrame, pools: Pools, dice: KeyedRandom, number: Column
) -> DataFrame:
    """Set the name columns and an employee_code derived from `number`."""
    employee_code = concat_ws("", lit(EMPLOYEE_CODE_PREFIX), number)
    return _with_pool_samples(rows, pools, NAME_POOLS, dice).withColumn(
        "employee_code", employee_code
    )


def with_address(
    rows: DataFrame, pools: Pools, dice: KeyedRandom, output_column: str = "address"
) -> DataFrame:
    """Set `output_column` to a random house number and street."""
    house_number = dice.nearest_whole(
        "house number", LOWEST_HOUSE_NUMBER, HIGHEST_HOUSE_NUMBER
    )
    with_street = _with_pool_samples(rows, pools, {"street": STREET_POOL}, dice)
    return with_street.withColumn(
        output_column, concat(house_number, lit(" "), "street")
    ).drop("street")


def store_order_rates(database: Database, seed: int) -> None:
    """Write an order rate for each customer in the database."""
    database.replace(
        ORDER_RATES.name, with_order_rate(database[CUSTOMER.name].select("id"), seed)
    )


def get_customers_with_rates(shop: Shop) -> DataFrame:
    """Join customers to their stored placed_orders_rate."""
    return natural_join(shop[CUSTOMER.name], shop[ORDER_RATES.name])


def generate_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    now: datetime = NOW,
    strict: bool = False,
) -> DataFrame:
    """Generate and write `count` customers and their order rates. `count` defaults to the source's customer count.

    Names, streets and phone numbers are sampled uniformly from the pools, and cities by population. Sign-ups fall
    in the ten months before `now`. Returns the customers with their placed_orders_rate. Names are never truncated;
    those too long for their column are logged or, if `strict`, fail validation so that nothing is published.
    """
    ids = id_range(
        spark,
        open_shop(spark, source)[CUSTOMER.name].count() if count is None else count,
    )
    pools = Pools(spark, source, [CITY_POOL, *CUSTOMER_POOLS.values()])
    database = Database(spark, target)
    database.replace(CUSTOMER.name, make_customers(ids, pools, seed, now))
    store_order_rates(database, seed)
    validate_values(database, [CUSTOMER], strict)
    database.publish()
    return get_customers_with_rates(database)


def generate_employees(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Generate and write `count` employees. `count` defaults to the source's employee count.

    Employee codes are derived from the id, and names are sampled uniformly from the pools.
    """
    ids = id_range(
        spark,
        open_shop(spark, source)[EMPLOYEE.name].count() if count is None else count,
    )
    pools = Pools(spark, source, list(NAME_POOLS.values()))
    return publish_table(make_employees(ids, pools, seed), target, EMPLOYEE.name)


def _with_pool_samples(
    rows: DataFrame, pools: Pools, pool_by_column: dict[str, Table], dice: KeyedRandom
) -> DataFrame:
    """Set each column in `pool_by_column` to a value sampled uniformly from its pool's first column."""
    for column_name, table in pool_by_column.items():
        values = pools[table].select(
            POSITION_COLUMN, col(table.columns[0]).alias(column_name)
        )
        rows = sample_uniform(
            rows.drop(column_name), values, dice.uniform(column_name), pools.size(table)
        )
    return rows
