"""Spark jobs for smart-building sensor telemetry.

The package turns raw sensor readings and the messages that carry them into
alerts, postal-code staging, anomaly marts, data-quality reports, place and
weather enrichment, and vector similarity search.  Every job is a chain of
DataFrame transformations, so Catalyst plans it and the same code runs on a
laptop and on a cluster.

Layout:

- ``sources``   reading tables, JSONL vector files and landed batch files
- ``functions`` Column helpers (grid cells, unit conversion, JSON decoding)
- ``operators`` DataFrame -> DataFrame building blocks
- ``plans``     complete jobs over a folder of tables, one per report or model
- ``streaming`` Structured Streaming jobs over the message topic and landing zone
"""

__all__ = ["session"]
