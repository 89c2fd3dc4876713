"""Publish the four standard reports as one consistent snapshot."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from orderflow.operators.joins import union_all
from orderflow.parallel import run_together
from orderflow.plans.dispatch import order_dispatch
from orderflow.plans.orders import order_spend
from orderflow.reports.dispatch import pick_slowest_cities, pick_slowest_items
from orderflow.reports.spend import pick_customers_of_top_orders, pick_top_customers
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Shop, Source, open_shop

ReportBuilder = Callable[[Shop, DataFrame], DataFrame]

SPEND_REPORTS = {
    "customers_of_top_orders": pick_customers_of_top_orders,
    "top_customers": pick_top_customers,
}
DISPATCH_REPORTS = {
    "slowest_cities": pick_slowest_cities,
    "slowest_items": pick_slowest_items,
}
REPORT_NAMES = (*SPEND_REPORTS, *DISPATCH_REPORTS)


def write_reports(shop: Shop, database: Database) -> dict[str, DataFrame]:
    """Write each report to its own table without publishing, and return the tables keyed by name.

    Per-order spend and dispatch metrics are each computed once and shared by two reports.
    """

    def write_report_group(
        order_metrics: DataFrame, builders: dict[str, ReportBuilder]
    ) -> None:
        order_metrics = materialize(order_metrics, "order-figures")
        database.replace_all(
            {
                name: build_report(shop, order_metrics)
                for name, build_report in builders.items()
            }
        )

    run_together(
        database.spark,
        partial(write_report_group, order_spend(shop), SPEND_REPORTS),
        partial(write_report_group, order_dispatch(shop), DISPATCH_REPORTS),
    )
    return {name: database[name] for name in REPORT_NAMES}


def publish_reports(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write each report to its own folder under `target`, replacing all four atomically.

    Returns the number of rows written per report and entity (customer, city or item).
    """
    database = Database(spark, target)
    reports = write_reports(open_shop(spark, source), database)
    database.publish()
    entities = union_all(
        df.selectExpr(f"'{name}' AS report", "id AS entity_id")
        for name, df in reports.items()
    )
    return entities.groupBy("report", "entity_id").agg(count("*").alias("row_count"))
