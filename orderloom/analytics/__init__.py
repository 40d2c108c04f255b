"""Business reports: sales, returns, customers and products.

Each report is a function of live order lines, change records or daily sales, whether or not they
are persisted. ``queries`` runs the reports on the tables in a data directory.
"""
