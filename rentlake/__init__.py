"""rentlake: a Spark lake for daily dumps of rental listings.

Bronze ingests delimited files incrementally with lineage and rescued
off-schema values; silver types the listings, keeps the latest version of
each, and normalises tag lists into dimensions and bridges; gold publishes a
wide fact view with a slice per municipality. Everything is DataFrame, SQL and
Structured Streaming work that Spark plans and distributes.
"""

__version__ = "0.1.0"
