"""Runnable jobs: each takes a session and the folder holding the input
tables (``listen_log``, ``song_catalog``, ``log_json``, ``song_json``,
``listener_state`` as Parquet) and returns its result as a DataFrame.
"""
