"""Storage for job output: Parquet folders on any file system that Spark supports.

Data is never deleted or overwritten. Each update writes a new folder and then commits it.
"""
