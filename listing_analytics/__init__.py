"""Spark analytics for property listings, the offers buyers make on them and the invoices of sales.

Subpackages:

- ``sources``: typed scans of the snapshot tables and the command log;
- ``functions``: column helpers (months and time zones, price floor, search
  conditions, display formats, distributed ranking);
- ``operators``: DataFrame-in, DataFrame-out transforms (report, dashboard,
  lists, validation, workflow, command replay, estimates, models);
- ``plans``: ready-to-run queries and jobs over a folder of tables, with
  atomic publication of their outputs;
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""
