"""Whole jobs. Each ``*_job`` function takes a session and the folder of the
landed tables and returns its result as a DataFrame; jobs that write take a
``warehouse`` folder (a fresh one below the shared folder when omitted)."""
