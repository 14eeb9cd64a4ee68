"""Streaming jobs that watch a directory for new files and incrementally update stored tables.

With ``every=0`` (the default), a job processes all available files, stops and returns its result.
Otherwise it polls for new files at that interval, in seconds, until it is stopped. State never
expires, so results do not depend on arrival order or micro-batch boundaries.
"""
