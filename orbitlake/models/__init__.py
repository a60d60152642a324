"""Models trained on fleet telemetry.

Training runs as Spark aggregations over all rows. Only fixed-size results, such as per-state
means or cluster centroids, are collected to the driver.
"""
