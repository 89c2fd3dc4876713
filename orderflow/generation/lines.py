"""Generate order sizes and order lines."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    expr,
    floor,
    isnull,
    posexplode_outer,
    shiftright,
    struct,
    when,
)

from orderflow.defaults import SEED
from orderflow.functions.labels import any_of
from orderflow.functions.randomness import KeyedRandom
from orderflow.generation.draws import build_item_sampler
from orderflow.operators.joins import skew_join
from orderflow.operators.numbering import number_rows
from orderflow.operators.sampling import WeightedSampler
from orderflow.parallel import run_together
from orderflow.plans.orders import order_totals, orders
from orderflow.schema import ORDER_ITEM
from orderflow.sources.database import Database
from orderflow.sources.scratch import materialize
from orderflow.sources.shop import Source, open_shop

MEAN_UNITS = 5
# Each line gets half the remaining units on average, so one pass of this size almost always completes an order.
LINES_PER_PASS = 256
OVERSIZED_LINES = "oversized_order_item"


def generate_unit_budgets(
    numbered_orders: DataFrame, mean: int, seed: int
) -> DataFrame:
    """Add pair_no and units to orders with a 1-based order_no, so that units average exactly `mean`.

    Consecutive orders are paired: the first gets 1 to `mean` units and the second gets the remainder of
    `2 * mean`. Both values are derived from pair_no, so no state is shared between rows. If the
    order count is odd, the first order is alone in pair 0 and gets `mean` units.
    """
    if mean < 1:
        raise ValueError("An order needs at least one unit on average")
    position = col("order_no") - numbered_orders.count() % 2
    first_units = (
        floor(KeyedRandom(seed, "order pair", "pair_no").between("units", 0, mean)) + 1
    )
    units = (
        when(position == 0, mean)
        .when(position % 2 == 1, first_units)
        .otherwise(2 * mean - first_units)
    )
    return numbered_orders.withColumn(
        "pair_no", shiftright(position + 1, 1)
    ).withColumn("units", units.cast("int"))


def with_quantities(budgets: DataFrame, seed: int) -> DataFrame:
    """Add a `quantities` array that sums to the `budget` of each placed_order_id.

    Each line gets a random quantity from 1 to the number of remaining units, until none remain.
    """
    initial_state = expr(
        "struct(CAST(budget AS bigint) AS rest, CAST(array() AS array<bigint>) AS lines)"
    )
    allocations = budgets.withColumn("quantities", initial_state)
    for first_line in count(1, LINES_PER_PASS):
        allocations = allocations.withColumn(
            "quantities", _extend_line_quantities(col("quantities"), first_line, seed)
        )
        if allocations.filter(
            f"budget >= {first_line + LINES_PER_PASS} AND quantities.rest > 0"
        ).isEmpty():
            return allocations.withColumn("quantities", col("quantities.lines"))


def make_order_lines(
    allocations: DataFrame, items: WeightedSampler, seed: int
) -> DataFrame:
    """Explode `with_quantities` output into lines with a 1-based line_no, quantity, sampled item_id and price."""
    # Use the outer variant: before a plain explode, Spark would recompute the array to filter out empty ones.
    lines = allocations.select(
        "*", posexplode_outer("quantities").alias("line_no", "quantity")
    ).drop("quantities")
    lines = lines.dropna(subset="line_no").withColumn("line_no", col("line_no") + 1)
    lines = items(
        lines, KeyedRandom(seed, "line", "placed_order_id", "line_no").uniform("item")
    )
    return lines.withColumn(
        "price", expr("quantity * unit_price").cast("decimal(24,2)")
    ).drop("unit_price")


def allocate_order_units(
    spark: SparkSession, source: Source, mean: int = MEAN_UNITS, seed: int = SEED
) -> DataFrame:
    """Allocate a random number of units to each source order, averaging exactly `mean`.

    Orders are paired in id order: the first gets 1 to `mean` units and the second gets the remainder of
    `2 * mean`. Returns order_id, pair_no and units.
    """
    numbered_orders = number_rows(
        orders(open_shop(spark, source)).select("order_id"), ["order_id"], "order_no"
    )
    return generate_unit_budgets(numbered_orders, mean, seed).drop("order_no")


def generate_order_lines(
    spark: SparkSession, source: Source, target: str | None = None, seed: int = SEED
) -> DataFrame:
    """Generate and write new lines for the source orders, preserving each order's total units (rounded up).

    An order's total may overflow the column types of a single line. If any line overflows, all lines of that order
    are written untruncated to oversized_order_item instead of order_item. Returns the lines of both tables.
    """
    shop = open_shop(spark, source)
    database = Database(spark, target)
    totals = orders(shop).join(order_totals(shop), "order_id")
    budgets = totals.selectExpr(
        "order_id AS placed_order_id", "CAST(ceil(units) AS bigint) AS budget"
    )
    allocations, item_sampler = run_together(
        spark,
        lambda: with_quantities(materialize(budgets, "budgets"), seed),
        lambda: build_item_sampler(shop),
    )
    lines = make_order_lines(allocations, item_sampler, seed)
    lines = materialize(
        lines.select(
            "placed_order_id", "line_no", "budget", "item_id", "quantity", "price"
        ),
        "lines",
    )

    has_overflow = any_of(
        isnull(col(name).try_cast(ORDER_ITEM[name].type))
        for name in ("quantity", "price")
    )
    oversized_orders = lines.filter(has_overflow).select("placed_order_id").distinct()
    valid_lines, oversized_lines = (
        skew_join(lines, oversized_orders, "placed_order_id", how)
        for how in ("left_anti", "left_semi")
    )
    numbered_lines = number_rows(valid_lines, ["placed_order_id", "line_no"], "id")
    database.replace_all(
        {
            ORDER_ITEM.name: ORDER_ITEM.conform(numbered_lines),
            OVERSIZED_LINES: oversized_lines,
        }
    )
    database.publish()
    return lines


def _extend_line_quantities(so_far: Column, first_line: int, seed: int) -> Column:
    """Run one allocation pass on `so_far`, a struct of remaining units (`rest`) and allocated quantities (`lines`)."""

    def allocate_line(acc: Column, line_no: Column) -> Column:
        quantity = KeyedRandom(seed, "line", "placed_order_id", line_no).nearest_whole(
            "quantity", 1, acc.rest
        )
        next_acc = struct(
            (acc.rest - quantity).alias("rest"),
            array_append(acc.lines, quantity).alias("lines"),
        )
        return when(acc.rest > 0, next_acc).otherwise(acc)

    last_line = f"CAST(least(greatest(budget, {first_line}), {first_line + LINES_PER_PASS - 1}) AS int)"
    return aggregate(
        expr(f"sequence({first_line}, {last_line})"), so_far, allocate_line
    )
