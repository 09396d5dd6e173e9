"""registerlake: a Spark-native pipeline for company-register data.

It lands raw JSON company documents, extracts every delivery into a typed
raw table, deduplicates companies, gazette notices and mutation events,
builds three marts (company overview, company activity, canton statistics),
answers metric-by-dimension questions through a small semantic layer, and
keeps everything current with incremental batch or Structured Streaming
loads backed by data-quality checks.
"""

__version__ = "0.1.0"
