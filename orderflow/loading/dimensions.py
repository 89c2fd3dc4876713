"""Load the city and unit dimension tables from the pools. Names are matched exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from orderflow.loading.pools import LINEAGE_COLUMNS, read_pool_records
from orderflow.operators.lookup import get_or_create, lookup_first
from orderflow.operators.numbering import next_id, number_rows
from orderflow.schema import CITY, CITY_POOL, PRODUCT_POOL, UNIT
from orderflow.sources.shop import Source, open_shop, open_working_copy


def cities_from_pool(records: DataFrame, first_id: int = 1) -> DataFrame:
    """Build one city row per city pool record, including duplicates, with consecutive ids in pool order."""
    cities = records.selectExpr(
        *LINEAGE_COLUMNS, "city AS city_name", "zips AS postal_code"
    )
    return CITY.conform(number_rows(cities, LINEAGE_COLUMNS, "id", first_id))


def append_pool_cities(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Append the city pool to the city table of `target`, and return that table with an is_new flag.

    New ids continue from the current maximum, in pool order. Names are not deduplicated, so every run appends
    the pool again.
    """
    database = open_working_copy(spark, source, target, CITY)
    first_id = next_id(database[CITY.name])
    database.append(
        CITY.name,
        cities_from_pool(read_pool_records(spark, source, CITY_POOL), first_id),
    )
    database.publish()
    return database[CITY.name].withColumn("is_new", col("id") >= first_id)


def lookup_city_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each city pool record by name, returning the first matching city, if any, and the match count.

    Use before loading to find new (match_count 0) or ambiguous (above 1) records. The first match is the
    city with the lowest id.
    """
    records = read_pool_records(spark, source, CITY_POOL).withColumnRenamed(
        "city", "city_name"
    )
    matched = lookup_first(records, open_shop(spark, source)[CITY.name], "city_name")
    return matched.selectExpr(
        *LINEAGE_COLUMNS,
        "city_name",
        "match.id AS city_id",
        "match.postal_code",
        "match_count"
    )


def get_or_create_units(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Resolve each product record's unit, inserting missing names into the unit table of `target`.

    Returns each record's unit_name, unit_id and is_new flag. Names over the column's maximum length are not
    inserted and get no id. Rerunning inserts nothing.
    """
    database = open_working_copy(spark, source, target, UNIT)
    products = read_pool_records(spark, source, PRODUCT_POOL).selectExpr(
        *LINEAGE_COLUMNS, "unit AS unit_name"
    )
    is_valid = length("unit_name") <= UNIT["unit_name"].max_length
    resolved, created = get_or_create(
        products,
        database[UNIT.name],
        "unit_name",
        LINEAGE_COLUMNS,
        "unit_id",
        creatable=is_valid,
    )
    database.append(UNIT.name, UNIT.conform(created))
    database.publish()
    return resolved
