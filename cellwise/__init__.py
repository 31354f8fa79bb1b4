"""cellwise: grid-cell analytics of geolocated city event data on Apache Spark.

Cleans raw permit, crime, violation and service-request tables, bins events
onto a configurable grid, aggregates per cell, totals activity in a box
around every permit cell with a bucketed range join, and fits and evaluates
random-forest models on the result.
"""

__version__ = "0.1.0"
