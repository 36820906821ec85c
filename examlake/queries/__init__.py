"""All jobs and reports, exposed as functions of ``(spark, data_dir)`` that run on a snapshot.

A snapshot (see ``examlake.sources.snapshot``) stores the lake's inputs as tables and is
read-only. Jobs that write create a separate lake in the session's checkpoint directory and
return the data stored there. Use these queries to test a change on real data before deploying.
"""
