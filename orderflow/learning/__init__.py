"""Models trained on orders before a cutoff and applied to the period after it."""

from orderflow.learning.customers import predict_customer_return, segment_customers
from orderflow.learning.deliveries import predict_dispatch_time, predict_late_delivery
from orderflow.learning.forecast import forecast_city_orders
from orderflow.learning.recommendations import recommend_items

__all__ = [
    "forecast_city_orders",
    "predict_customer_return",
    "predict_dispatch_time",
    "predict_late_delivery",
    "recommend_items",
    "segment_customers",
]
