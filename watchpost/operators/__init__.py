"""DataFrame-to-DataFrame transformations.

Argument naming conventions:

- ``feed``: raw collector events.
- ``logs``: access log rows.
- ``events``: access log rows with their ``rule_score``.
- ``employees``: the roster, one row per ``employee_id``.
- ``scores``: the profile and risk scores of every account with events, on the roster or not.
- ``risk``: the roster joined with each employee's profile and scores.

Unless documented otherwise, log rows are not deduplicated, string comparisons are exact, null
flags are treated as false, and null and NaN sizes are ignored.
"""
