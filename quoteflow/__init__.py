"""quoteflow: market-quote analytics on Spark.

Cleans and merges exchange quote feeds, builds 5-second snapshots, one-minute
bars, change metrics, float-weighted sector indices and day/week/month/year
candlesticks, raises market alerts and detects event patterns. Every operator
is a DataFrame -> DataFrame function, so the same code serves batch history
and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
