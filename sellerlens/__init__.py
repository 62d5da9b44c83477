"""Seller-lifecycle metrics for a live-shopping marketplace, on Spark.

Registration, show setup, the live show and shipment: funnels, cohorts,
click-to-outcome timings and ratio metrics, rolled up by day, retail week,
month and all time across shared seller dimensions.
"""

__version__ = "0.1.0"
