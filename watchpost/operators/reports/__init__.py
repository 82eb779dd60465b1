"""The 25 standard reports, grouped by theme.

Every report has a total sort order, so ties are broken deterministically, and nulls sort last.
Values are rounded half away from zero.
"""
