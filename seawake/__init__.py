"""seawake: vessel-telemetry (AIS) cleaning, storage and fleet analytics on Apache Spark.

The library turns noisy receiver messages (nested JSON envelopes or flat CSV exports)
into one keyed position table, applies batches to that table as upserts, and answers
fleet, dashboard and data-quality questions over it. Every step is a DataFrame
transformation, so Catalyst plans the work and it scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
