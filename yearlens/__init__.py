"""yearlens: year-by-year comparison of a city's crime reports and venue attendance on Spark.

The package reads the city's open-data exports (raw CSV export lines and typed tables),
cleans them, and compares incident counts with visitor figures by year, area and month.
Everything is expressed with the DataFrame API so that Catalyst plans the work and the
same code runs on a laptop and on a large cluster.

Layout:

* ``yearlens.sources``   reading tables and export lines, writing the CSV report
* ``yearlens.functions`` Column expressions: field extraction, year and number parsing
* ``yearlens.operators`` DataFrame operators: header removal, current versions, series,
  ranking, statistics, sampling, size-checked joins
* ``yearlens.plans``     the named jobs, each a function ``(spark, data_dir) -> DataFrame``
* ``yearlens.streaming`` incremental versions of the jobs on Structured Streaming
"""

__version__ = "0.1.0"
