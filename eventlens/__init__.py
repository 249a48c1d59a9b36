"""eventlens: event-stream analytics as Spark DataFrame jobs.

The library is a set of plain functions from DataFrames to a DataFrame.
Operators live in ``eventlens.operators``, table readers and parsers in
``eventlens.sources``, column functions and user-defined functions in
``eventlens.functions``, sinks to external stores in ``eventlens.sinks``,
Structured Streaming jobs in ``eventlens.streaming`` and the named jobs
that read a folder of tables in ``eventlens.plans``.
"""

from eventlens.session import build_session, work_root

__all__ = ["build_session", "work_root"]
