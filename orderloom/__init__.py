"""Order event processing on Spark: landed CSVs to current order lines, daily sales and reports."""

__version__ = "0.1.0"
