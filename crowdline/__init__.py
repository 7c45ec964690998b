"""crowdline: zone-occupancy analytics on Spark.

Object detections are assigned to polygon zones, turned into a time series of
people counts per camera and zone, and summarised as per-minute statistics,
a raw JSON archive, a history fact table and each zone's latest state.  Every
job is a DataFrame plan, and the same operators serve batch and Structured
Streaming.
"""

from crowdline.session import build_session, scratch_path

__all__ = ["build_session", "scratch_path"]
