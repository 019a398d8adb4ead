"""Structured Streaming jobs.

Each job processes all available input and then stops. When rerun with the same `warehouse`, it resumes
from its checkpoint there and processes only new files.

Jobs that depend on arrival order emit a result only once later rows confirm that it is final.
Their `last_run` setting marks the input as complete, so that all pending results are flushed as well.
A call without a warehouse is always treated as the last run.
"""
