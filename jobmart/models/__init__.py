"""Models that are fitted on the warehouse. Each job takes ``(spark, data_dir)``.

A job that predicts learns from the earlier snapshots only, answers for the later ones, and logs
its quality there beside that of a naive baseline. The same input always gives the same output.
"""
