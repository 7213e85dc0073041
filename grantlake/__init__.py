"""grantlake: research-funding records as Spark jobs.

The package loads project exports and grant dumps, flattens nested project
records, cleans and classifies them, keeps tables current through audited
upserts, reconciles the two sources and answers searches, facets, pages and
exports over the enriched view.

Layout:

- ``functions``  Column -> Column helpers (cleaning, dates, programme labels).
- ``operators``  DataFrame -> DataFrame building blocks (dedupe, conform,
  enrich, filters, ranking, upserts, reconciliation, nested flattening,
  reports).
- ``sources``    readers and writers for landed files and archive members.
- ``plans``      named jobs that read the landed tables and return a result.
- ``streaming``  Structured Streaming versions of the loads.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
