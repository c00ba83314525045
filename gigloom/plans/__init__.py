"""Runnable jobs: each takes a Spark session and the folder of a table version.

Jobs that change tables or publish reports write their outputs under a fresh
folder of the shared output root (``gigloom.session.output_root``) and return
the main result read back from what they wrote.
"""
