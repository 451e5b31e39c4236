"""tidewatch: coastal algal-bloom monitoring on Spark.

The library turns delivered satellite chlorophyll tiles into a scored
measurement table, assigns every cell to its nearest monitoring site,
profiles and audits the measurement file, links sites to harmful-algal-bloom
incident reports by fuzzy name matching, and answers whole tables of
site-and-period risk questions at once, optionally asking a language model
that the caller supplies for an explanation.

Every operator takes and returns Spark DataFrames (or Columns); nothing is
collected to the driver.
"""

__version__ = "0.1.0"
