"""DataFrame-to-DataFrame transformations: parsing, codecs, audits and reports.

By convention, `telemetry` arguments take bronze table rows and `frames` arguments take raw topic
records. All string comparisons use binary collation.
"""
