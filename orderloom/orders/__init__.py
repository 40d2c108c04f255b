"""Business logic for order events: cleaning, validation, CDC, current lines and sales.

All functions are pure DataFrame transformations with no storage I/O. Row-level transformations
support both batch and streaming DataFrames.
"""
