"""ridelens: bike-share trip analytics as Spark jobs.

Load and type delivered ride extracts, deduplicate and correct them, count
demand by calendar fields, compare trips with their peers, keep station
dimensions current, and run the same logic on streams.
"""

__version__ = "0.1.0"
