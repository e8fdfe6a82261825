"""Spark-native analytics and bulk change processing for membership and booking data.

Two data models share the package:

* the *service* model (``svc_`` tables): timed appointments with priced line items;
* the *hotel* model (``htl_`` tables): room stays with payments and an audit trail.

Every operator is a DataFrame transformation; nothing is collected to the driver
except bounded metadata (bucket boundaries, per-bucket counts).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
