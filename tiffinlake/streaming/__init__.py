"""Structured Streaming jobs that update the `live_*` tables as export files arrive.

Every job can be stopped and restarted at any time: checkpoints are stored in the warehouse, and
batch processing is idempotent. No job uses a watermark, because rows can arrive weeks late and
must not be dropped.
"""
