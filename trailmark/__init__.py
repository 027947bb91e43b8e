"""trailmark: location-history analytics on Apache Spark.

Phone timeline exports (two JSON dialects) are read in bulk, flattened,
normalised and validated into one table of path points, visits and activity
ends.  DataFrame operators then answer per-user and global statistics,
paging, sampling and path thinning, follow-graph visibility questions, table
maintenance and GeoJSON export.  Documents are taken apart in Arrow batches;
all else is expressed with native Spark expressions, so the work spreads over
many files and users at once.
"""

from trailmark.config import configure

__all__ = ["configure"]
