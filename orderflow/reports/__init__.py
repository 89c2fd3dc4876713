"""Reports on spend, dispatch times, fulfilment, demand and customers."""

from orderflow.reports.customers import (
    delivery_address_history,
    signup_cohort_retention,
)
from orderflow.reports.demand import (
    customers_per_population,
    demand_by_price_band,
    units_per_order,
)
from orderflow.reports.dispatch import (
    item_dispatch_times,
    monthly_city_dispatch,
    slowest_cities,
    slowest_items,
)
from orderflow.reports.estimates import (
    approx_active_customers,
    approx_dispatch_quantiles,
    approx_heavy_items,
    approx_top_order_cutoff,
)
from orderflow.reports.fulfilment import (
    courier_punctuality,
    daily_transit_backlog,
    delivery_manifests,
    grades_by_lateness,
    open_orders_by_age,
    order_lifecycle_facts,
    weekly_status_funnel,
)
from orderflow.reports.packing import packer_workload
from orderflow.reports.publish import publish_reports
from orderflow.reports.quantiles import dispatch_quantiles
from orderflow.reports.recent import recent_status_orders
from orderflow.reports.spend import (
    customer_spend_ranking,
    customers_of_top_orders,
    daily_city_revenue,
    item_revenue_classes,
    top_customers,
    top_fraction_of_orders,
    top_items_per_city,
)

__all__ = [
    "approx_active_customers",
    "approx_dispatch_quantiles",
    "approx_heavy_items",
    "approx_top_order_cutoff",
    "courier_punctuality",
    "customer_spend_ranking",
    "customers_of_top_orders",
    "customers_per_population",
    "daily_city_revenue",
    "daily_transit_backlog",
    "delivery_address_history",
    "delivery_manifests",
    "demand_by_price_band",
    "dispatch_quantiles",
    "grades_by_lateness",
    "item_dispatch_times",
    "item_revenue_classes",
    "monthly_city_dispatch",
    "open_orders_by_age",
    "order_lifecycle_facts",
    "packer_workload",
    "publish_reports",
    "recent_status_orders",
    "signup_cohort_retention",
    "slowest_cities",
    "slowest_items",
    "top_customers",
    "top_fraction_of_orders",
    "top_items_per_city",
    "units_per_order",
    "weekly_status_funnel",
]
