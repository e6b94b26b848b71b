"""homestat: residential sale and listing analytics on Spark.

The library turns monthly MLS extract rows, a weekly mortgage-rate series and a
school-district polygon layer into typed, enriched, cleaned and outlier-flagged
sale tables plus market-segment reports. Every step is a DataFrame-to-DataFrame
function so Catalyst plans the whole chain; nothing row-sized reaches the driver.

Subpackages:
  functions  column expressions (parsing, guarded division, month keys, day spans)
  sources    folder-listing manifest, extract scans, rate series, district layer, sinks
  operators  filters, quality flags, exact/approximate quantiles, segments, spatial join
  plans      the end-to-end jobs and the named queries built from them
  streaming  incremental ingest of arriving monthly files and a live county summary
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
