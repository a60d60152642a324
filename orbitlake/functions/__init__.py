"""Column expressions composed of built-in Spark functions.

All are independent of the session time zone and ANSI mode, and return null on invalid input
instead of raising an error.
"""
