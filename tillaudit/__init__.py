"""tillaudit: a Spark-native data-quality audit for retail point-of-sale sales feeds.

The library profiles sales tables, flags bad rows and malformed keys, finds reporting
gaps and dormant stores or products, tracks monthly totals, and runs incrementally from
a per-market date watermark, writing typed result tables. Every operator is a function
from DataFrames to a DataFrame built from Spark's built-in expressions, so Catalyst
plans it and whole-stage code generation runs it.
"""

__all__ = ["schema", "session"]
