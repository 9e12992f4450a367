"""Structured Streaming jobs over landed post files.

Every job takes the path to read, an output folder and a checkpoint folder,
and returns the started :class:`StreamingQuery` objects.  Stateful jobs keep
their window state in Spark's state store with a watermark on arrival time;
stateless outputs are written from ``foreachBatch`` into folders keyed by the
batch id, so a replayed batch replaces its own output.
"""
