"""shopflow: an online shop's warehouse as Spark jobs.

Loading of CSV feeds, keyed and type-2 history tables, the order-line fact,
product and user dimensions, marts, data checks, scheduled feed runs and
Structured Streaming jobs; see the README for the layout and the jobs.
"""

__version__ = "0.1.0"
