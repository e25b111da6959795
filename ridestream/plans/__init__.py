"""Batch jobs: each is a function of (spark, data_dir) that returns a DataFrame.

``data_dir`` is the folder holding the landed tables as ``<name>.parquet``.
Jobs with side effects (tables, topic, index) write below the session's work
folder (``ridestream.session.work_root``) and return what they wrote, read back.
"""
