"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rides are published months late and none may be dropped, so no job uses a watermark. Spark's state
store therefore only holds state bounded by the number of calendar dates; anything that grows with
trip volume is kept in the stored tables.
"""
