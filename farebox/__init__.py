"""farebox: Spark jobs for city trip records.

Conform differently shaped trip feeds to one schema, audit and clean them,
enrich them with zone and calendar attributes, store a date-partitioned
analytical table, and analyse it - volume, time patterns, zones and routes,
fares and tips, anomalies - plus screened read-only SQL for ad-hoc questions.
"""

__version__ = "0.1.0"
