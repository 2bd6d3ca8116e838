"""Order, funnel and campaign analytics for a food-ordering business, on Apache Spark."""

__version__ = "0.2.0"
