"""Query plans: each public function takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is the folder holding the input tables as ``<name>.parquet``.
Functions ending in ``_of`` take DataFrames instead and hold the logic.
"""
