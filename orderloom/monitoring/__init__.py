"""Operational reports on landed files, event quality, CDC changes and sales.

Each report is a function of its input layers, whether or not they are persisted. ``queries`` runs
the reports on the tables in a data directory.
"""
