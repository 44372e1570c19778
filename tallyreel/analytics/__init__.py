"""Descriptive analyses of ratings, implemented as DataFrame transformations.

Unless documented otherwise, duplicate rows are counted, NaN and infinite ratings are treated as
null, out-of-range ratings are used as is, and years are UTC years from 1 to 9999.
"""
