"""Batch and streaming analytics for an online shop, built on Spark DataFrames.

App logs and database change entries go in; daily active devices, orders with
first-order flags, coupon-abuse alerts, sale lines and dashboard answers come out.
"""

__version__ = "0.1.0"
