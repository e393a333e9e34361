"""martflow: a Spark-native real-time commerce warehouse.

Raw app logs and database change feeds (Maxwell and Canal envelopes) are
decoded with Spark's VARIANT type, routed per table, folded into current
dimensions and order facts, and summarised into dashboard metrics.  Every
operator is a function from DataFrames to DataFrames, so the same code serves
batch reruns and Structured Streaming micro-batches.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
