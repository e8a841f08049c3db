"""Spark-native analytics for software-engineering activity.

Turns webhook queues, landed API responses, sign-ins and admin change logs
into clean multi-tenant tables and dashboards: developer and repository
rankings, daily activity, pull-request cycle times, work-item state,
reporting hierarchies, status-report visibility and repository hygiene.

Every job is a function from DataFrames to a DataFrame; nothing is
collected to the driver except single scalars such as a default report date.
"""

__version__ = "0.1.0"
