"""Structured Streaming versions of the lake's batch jobs.

Each `start_*` function takes streaming DataFrames and a lake, checkpoints to that lake, and can be restarted
without losing or duplicating rows. Files can arrive days or weeks late, so no job uses a watermark:
state is kept on disk indefinitely, and results do not depend on arrival order.
"""
