"""estatelens: time-on-market, seasonality and settlement analytics for
property-sale adverts, written as composable Spark DataFrame operators.

The package is organised by what the code does:

- ``sources``   read the raw advert exports with declared schemas, clean them
                into one listings table, and publish result tables to files.
- ``functions`` scalar ``Column`` helpers (calendar labels, exact rounding,
                place-name cleaning, safe ratios).
- ``operators`` ``DataFrame -> DataFrame`` building blocks: derived columns,
                segment, seasonal and settlement aggregates, rankings, change
                feed analysis, data quality checks, sketches and models.
- ``plans``     whole reports and one job per published query, each taking a
                ``SparkSession`` and the folder that holds the raw tables.
- ``streaming`` Structured Streaming jobs over the advert change feed.
"""

__version__ = "0.1.0"
