"""Whole jobs over named input tables.

Every public job takes ``(spark, root)`` - a session and the folder holding the
input tables - plus keyword parameters with defaults, and returns a DataFrame.
Jobs that maintain tables write them to a :class:`~tidemark.sources.store.TableStore`
(a fresh one under the shared checkpoint folder unless one is passed in).
"""
