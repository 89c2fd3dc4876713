"""Query plans shared across jobs.

Lines, events and deliveries are aggregated to one row per `order_id` before joining, which
prevents join fan-out and skew from large orders.
"""
