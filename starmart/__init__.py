"""starmart: an arrivals star-schema warehouse built on Spark DataFrames.

The package turns raw arrival extracts, city temperatures, city demographics,
airport listings and code lists into a checked star schema (eight dimensions,
a country-temperature bridge and an arrivals fact), profiles the raw inputs,
and answers analytical questions over the result.  Every job is a composition
of DataFrame operations so that Catalyst plans it and the cluster runs it.

Sub-packages
------------
functions  column expressions (missing values, SAS day numbers, surrogate keys)
sources    raw table schemas, readers and writers, the SAS extract data source
operators  table-agnostic operators (cleaning, profiling, lookups, sketches)
plans      the arrivals workload: staging, dimensions, fact, reports, checks
streaming  Structured Streaming ingest of arrival extracts
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
