"""Generate the item and unit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from orderflow.defaults import SEED
from orderflow.functions.randomness import KeyedRandom
from orderflow.loading.pools import Pools
from orderflow.operators.integrity import validate_values
from orderflow.operators.joins import skew_join
from orderflow.operators.lookup import get_or_create
from orderflow.operators.numbering import id_range
from orderflow.operators.sampling import sample_uniform
from orderflow.schema import BRAND_POOL, ITEM, PRODUCT_POOL, UNIT
from orderflow.sources.database import Database
from orderflow.sources.shop import Source, open_shop

# The range of generated unit prices.
LOWEST_PRICE, HIGHEST_PRICE = 0.1, 100.0


def generate_catalog(
    ids: DataFrame,
    pools: Pools,
    seed: int,
    existing_units: DataFrame | None = None,
    first_unit_id: int = 1,
) -> dict[str, DataFrame]:
    """Generate one branded item per id, plus unit rows for any sampled units missing from `existing_units`."""
    rng = KeyedRandom(seed, "item", "id")
    products = pools[PRODUCT_POOL].withColumnsRenamed(
        {"name": "product", "unit": "unit_name"}
    )
    items = sample_uniform(
        ids, products, rng.uniform("product"), pools.size(PRODUCT_POOL)
    )
    existing_units = (
        UNIT.conform(ids.limit(0)) if existing_units is None else existing_units
    )
    items, units = get_or_create(
        items, existing_units, "unit_name", ["id"], "unit_id", first_id=first_unit_id
    )

    brands = pools[BRAND_POOL].withColumnRenamed("name", "brand")
    items = sample_uniform(items, brands, rng.uniform("brand"), pools.size(BRAND_POOL))
    item_columns = {
        "item_name": concat_ws(" ", "product", "brand"),
        "price": rng.between("price", LOWEST_PRICE, HIGHEST_PRICE),
    }
    return {
        ITEM.name: ITEM.conform(items.withColumns(item_columns)),
        UNIT.name: UNIT.conform(units),
    }


def generate_items(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    count: int | None = None,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Generate and write `count` items (default: the source's item count) and their units.

    Each item combines a product and a brand sampled from the pools, with a uniform price from 0.10 to 100.00.
    Unit ids are assigned in order of first occurrence. Names are never truncated; length violations are logged
    or, if `strict` is set, prevent anything from being published.
    """
    ids = id_range(
        spark, open_shop(spark, source)[ITEM.name].count() if count is None else count
    )
    database = Database(spark, target)
    database.replace_all(
        generate_catalog(ids, Pools(spark, source, [PRODUCT_POOL, BRAND_POOL]), seed)
    )
    validate_values(database, [ITEM, UNIT], strict)
    database.publish()
    items = skew_join(
        database[ITEM.name],
        database[UNIT.name].withColumnRenamed("id", "unit_id"),
        "unit_id",
    )
    return items.select("id", "item_name", "price", "unit_id", "unit_name")
