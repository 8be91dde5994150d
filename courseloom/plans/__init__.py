"""The catalogue's data pipelines, one package per subject area.

In each package, ``jobs`` holds the runnable ``(spark, data_dir)`` entry points, ``sql`` holds
independent reference queries for the tests, and the other modules contain the DataFrame logic.
"""
