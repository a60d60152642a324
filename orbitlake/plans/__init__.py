"""Predefined jobs that run on a directory of recorded data. Each takes `(spark, data_dir)`.

A plan combines sources, operators and tables and returns its result as a DataFrame. Plans that
write data use a `Sandbox`, so they never modify production tables. The `sql` directory contains
reference SQL implementations of most plans, which the tests compare results against.
"""
