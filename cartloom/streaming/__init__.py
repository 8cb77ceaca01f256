"""Structured Streaming jobs. Each writes its results to a versioned table and can be stopped safely at any time.

Input streams must be ordered by ``received_at`` across micro-batches. Results do not depend on where the
batch boundaries fall.
"""
