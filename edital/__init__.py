"""Analytics over public-procurement notices on Apache Spark.

Collected notices with a JSON payload are cleaned into a stored table,
loaded in full or incrementally, staged, enriched and summarised into
marts by state, procurement modality and contracting agency, checked for
quality, and explored through reports, streaming jobs and models.
"""

__version__ = "0.1.0"
