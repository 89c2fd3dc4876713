"""Spark SQL versions of the four standard reports, for any session that can resolve the shop's tables by name.

The queries mirror the DataFrame jobs: lines, events and deliveries are aggregated to one row per order
before they are joined, and no step ranks all orders in a single task. When the tables have matching
buckets, no query shuffles by order id.
"""

from orderflow.reports.dispatch import SLOWEST_CITIES_LIMIT
from orderflow.reports.spend import TOP_CUSTOMERS_LIMIT, TOP_FRACTION
from orderflow.schema import CONFIRMED


def _sum_micros_sql(timestamp_col: str) -> str:
    return f"sum(CAST(({timestamp_col} - TIMESTAMP_NTZ '1970-01-01') div INTERVAL '0.000001' SECOND AS decimal(20, 0)))"


CONFIRMATIONS_CTE = f"""
confirmations AS (
    SELECT placed_order_id AS order_id, count(*) AS confirmations, {_sum_micros_sql("status_time")} AS confirmed_sum_us
    FROM order_status
    WHERE array_contains(
        (SELECT array_agg(id) FROM status_catalog WHERE status_name = '{CONFIRMED}'), status_catalog_id
    )
    GROUP BY placed_order_id
)"""

ORDER_SPEND_CTE = f"""{CONFIRMATIONS_CTE},
totals AS (SELECT placed_order_id AS order_id, count(*) AS lines, sum(price) AS total FROM order_item GROUP BY ALL),
order_spend AS (
    SELECT totals.order_id, customer_id, lines, total * confirmations AS spend
    FROM placed_order JOIN totals ON order_id = id LEFT JOIN confirmations ON confirmations.order_id = id
)"""

ORDER_DISPATCH_CTE = f"""{CONFIRMATIONS_CTE},
arrivals AS (
    SELECT placed_order_id AS order_id, count(delivery_time_actual) AS arrivals,
           coalesce({_sum_micros_sql("delivery_time_actual")}, 0) AS arrival_sum_us
    FROM delivery GROUP BY placed_order_id
),
order_dispatch AS (
    SELECT order_id, delivery_city_id, confirmations * arrivals AS finished,
           confirmations * arrival_sum_us - arrivals * confirmed_sum_us AS total_us
    FROM confirmations JOIN arrivals USING (order_id) JOIN placed_order ON id = order_id
)"""

MEAN_DISPATCH_SQL = """
(2 * sum(total_us) + if(sum(total_us) < 0, -1, 1) * sum(finished)) div nullif(2 * sum(finished), 0) AS dispatch_time_us
"""

# LIMIT requires a constant and would collect the orders in a single task. Instead, orders are counted at
# three nested levels: spend tiers 2% wide, about 1,000 bands per tier, and cells keyed by exact spend and id
# block. Each group gets the quota left after higher-ranked groups, so row_number only runs within a cell.
CUSTOMERS_OF_TOP_ORDERS_SQL = f"""
WITH {ORDER_SPEND_CTE},
placed AS (
    SELECT *, floor(sign(spend) * log1p(abs(spend)) * 50000) AS band, shiftright(order_id, 20) AS block FROM order_spend
),
cells AS (SELECT band, spend, block, count(spend) AS orders, sum(lines) AS lines FROM placed GROUP BY ALL),
bands AS (
    SELECT shiftright(band, 10) AS tier, band, sum(orders) AS orders, sum(lines) AS lines FROM cells GROUP BY band
),
tiers AS (
    SELECT tier, round({TOP_FRACTION} * sum(sum(lines)) OVER ())
               + sum(orders) - sum(sum(orders)) OVER (ORDER BY tier DESC) AS places
    FROM bands GROUP BY tier
),
open_bands AS (
    SELECT band, places + orders - sum(orders) OVER (PARTITION BY tier ORDER BY band DESC) AS places
    FROM bands JOIN tiers USING (tier) WHERE places > 0
),
open_cells AS (
    SELECT spend, block, places + orders - sum(orders) OVER (PARTITION BY band ORDER BY spend DESC, block) AS places
    FROM cells JOIN open_bands USING (band) WHERE places > 0
),
ranked AS (
    SELECT customer_id, places, row_number() OVER (PARTITION BY spend, block ORDER BY order_id) AS place
    FROM placed JOIN open_cells USING (spend, block) WHERE places > 0
)
SELECT customer.* FROM ranked JOIN customer ON id = customer_id WHERE place <= places
"""

TOP_CUSTOMERS_SQL = f"""
WITH {ORDER_SPEND_CTE},
best AS (
    SELECT customer_id FROM order_spend WHERE spend IS NOT NULL
    GROUP BY customer_id ORDER BY sum(spend) DESC, customer_id LIMIT {TOP_CUSTOMERS_LIMIT}
)
SELECT customer.* FROM best JOIN customer ON id = customer_id
"""

SLOWEST_CITIES_SQL = f"""
WITH {ORDER_DISPATCH_CTE},
means AS (SELECT delivery_city_id, {MEAN_DISPATCH_SQL} FROM order_dispatch GROUP BY delivery_city_id)
SELECT city.*, dispatch_time_us FROM city JOIN means ON delivery_city_id = id
ORDER BY dispatch_time_us DESC NULLS FIRST, id LIMIT {SLOWEST_CITIES_LIMIT}
"""

# Spark keeps only the top-ranked rows of each partition before computing the global rank.
SLOWEST_ITEMS_SQL = f"""
WITH {ORDER_DISPATCH_CTE},
means AS (
    SELECT item_id, {MEAN_DISPATCH_SQL} FROM order_item JOIN order_dispatch ON order_id = placed_order_id GROUP BY item_id
),
ranked AS (
    SELECT means.*, rank() OVER (ORDER BY dispatch_time_us DESC) AS place
    FROM means JOIN item ON id = item_id WHERE dispatch_time_us IS NOT NULL
)
SELECT dispatch_time_us, item.* FROM ranked JOIN item ON id = item_id WHERE place = 1
"""

REPORT_QUERIES = {
    "customers_of_top_orders": CUSTOMERS_OF_TOP_ORDERS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "slowest_cities": SLOWEST_CITIES_SQL,
    "slowest_items": SLOWEST_ITEMS_SQL,
}
