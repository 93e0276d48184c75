"""voltframe: Spark jobs for power-plant capacity listings.

The package turns raw listings of electricity generation plants (scraped
table rows, stored statistics pages, CSV exports and flat plant lists) into
clean plant tables, capacity reports by fuel, merit-order supply curves and
data-quality figures.  Everything is expressed as DataFrame operations so
that Spark plans, partitions and shuffles the work:

* ``voltframe.functions``  column expressions (capacity parsing, text cleaning,
  fuel classification, costs, labels, search predicates)
* ``voltframe.sources``    readers for the stored tables, HTML pages and CSV
  file contents
* ``voltframe.operators``  DataFrame -> DataFrame operators
* ``voltframe.plans``      end-to-end jobs that take ``(spark, root)`` and read
  the stored tables under ``root``
* ``voltframe.streaming``  Structured Streaming versions of the record jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
