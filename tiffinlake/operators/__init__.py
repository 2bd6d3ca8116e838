"""Generic DataFrame operators that take column names as parameters.

All operators return exact results and handle heavily skewed keys.
"""
