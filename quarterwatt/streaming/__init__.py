"""Streaming jobs that update tables incrementally as rows, files and feed responses arrive.

Prices can be revised days later, and all late data must be processed. A watermark would drop late rows,
and without one Spark's state would grow unbounded. The jobs therefore keep their history in upserted
tables, and each micro-batch reads and recomputes only the affected hours. Writes are idempotent and
resolve conflicts by load sequence number, so results do not depend on arrival order, batch size or restarts.

Each job processes all available data and returns its table. Rerun it with the same `output_dir` to
resume from its checkpoint, or set `spark.quarterwatt.triggerInterval` to keep it running.
"""
