"""End-to-end jobs that read input folders or tables and write output.

Jobs run eagerly and return their output and diagnostics. Jobs that accept ``reports`` save their
diagnostics as Parquet tables in a new subfolder of that path, which defaults to shared scratch space.
"""
