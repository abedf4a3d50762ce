"""Structured Streaming jobs.

Each job is a class configured with an output folder. ``writer`` turns an input stream into a ``DataStreamWriter``
that can be started with any trigger, and ``read`` returns the output committed so far. The folder holds both the
checkpoint and the job's tables; keep them together so that a restart neither loses nor duplicates data.
No job uses a watermark, because late data is always accepted.
"""
