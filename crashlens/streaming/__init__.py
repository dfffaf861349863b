"""Structured Streaming jobs over crash-record files as they arrive.

Every job reads a folder of Parquet files as a stream, keeps its progress in a
checkpoint folder and can be stopped and restarted at any micro-batch
boundary.  ``run_available`` processes whatever has arrived and stops, which
suits scheduled runs; the same queries run continuously with another trigger.
"""
