"""The jobs over tables read as Structured Streaming sources.

Every stream job appends to a folder through a sink with exactly-once
commits and records its progress in a checkpoint folder, so it can be stopped
and restarted, or run as a scheduled incremental batch with
``trigger(availableNow=True)`` that processes only the files that arrived
since its last run.
"""
