"""reelscope: ratings analytics and curve fitting as Spark DataFrame jobs.

The package is organised by layer:

* ``sources``   -- table readers, CSV readers and the raw catalog feed parser.
* ``functions`` -- Column-level building blocks (title patterns, genre
  splitting, UTC calendar parts, histogram binning, Student-t helpers).
* ``operators`` -- DataFrame -> DataFrame operators (joins, grouped rating
  statistics, histograms, data-quality checks, regression, OLS inference).
* ``plans``     -- end-to-end jobs that read named tables from a folder and
  return one result DataFrame each.
* ``streaming`` -- Structured Streaming versions of the ingest and
  aggregation jobs, with checkpointed, restartable progress.
"""

__version__ = "0.1.0"
