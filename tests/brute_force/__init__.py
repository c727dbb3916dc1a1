"""Row-by-row reference implementations of the plans in plain Python, sharing no code with the library.

Each function is named after its plan, takes the tables as lists of rows, and yields the expected rows as tuples.
"""
