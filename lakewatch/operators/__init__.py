"""DataFrame-to-DataFrame operators, one module per monitoring area.

- ``registry``: companies, monitored tables, the expected company/table grid and
  the pairs the status job tracks.
- ``freshness``: load stamps, run records, traffic-light status and matrices.
- ``status``: load statistics and the update-only merge into the status table.
- ``access``: access lists, captures, capture diffs and the access matrix.
- ``audit``: audit-log usage, inactivity, anomaly and change reports.
- ``drift``: schema flattening and table-pair comparison.
"""
