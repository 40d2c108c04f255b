"""Streaming jobs that can be safely stopped and resumed at any point.

No job sets a watermark, because order events may arrive arbitrarily late. Each run processes the
available data and stops. Small aggregates use Spark's state store (``aggregate``). State that grows
with event volume is stored in Parquet instead: a streaming query appends each new batch to a
``StreamTable``, and the batch is then merged into a persisted result.
"""
