"""citeflow: Spark-native analytics over large tables of parking citations.

The package reads raw citation records (Parquet tables or CSV export files),
normalises dirty dates, clock times, codes and county names with built-in Spark
expressions, removes duplicate citations deterministically, and builds the
reports a city enforcement team looks at: repeat offenders, a citation timeline,
hotspots by street, county, month and hour, agency activity, data-quality
audits, incremental and streaming variants of these, and a few models.

Every transformation is a function from DataFrame to DataFrame so Catalyst can
push filters and projections down to the scan and plan shuffles itself.
"""

__version__ = "0.1.0"
