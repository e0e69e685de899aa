"""Structured Streaming jobs over the ad-click topic and the action log.

Each job has the signature ``job(spark, source, output=None, interval=None)``. It stores its checkpoints and tables
under ``output`` and resumes from them on restart. Without an ``interval``, it processes all available data and returns
its result; with a trigger interval such as ``"1 minute"``, it runs indefinitely.
"""
