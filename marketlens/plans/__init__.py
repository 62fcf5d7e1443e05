"""Query plans: each function takes DataFrames and returns a DataFrame.

Plans accept the raw purchases table or the stored clean fact; the month,
hour and category buckets are added lazily when missing.  Every SQL constant
beside a plan states the same result for DuckDB over tables of the same
names and is used to test the plan.
"""
