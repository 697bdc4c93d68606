"""Column expressions: time conversions, the rating rule and numeric cleaning.

All are built from Spark's native functions, so they stay inside whole-stage code
generation; no Python runs per row.
"""
