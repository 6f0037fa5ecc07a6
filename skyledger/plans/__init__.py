"""The airline jobs. Each job takes the airline tables (a :class:`skyledger.Tables` handle, or
``spark, root``) and returns a DataFrame; jobs that persist a result also take a target path.

* ``loads``: the flight load table and the reports built on it.
* ``reports``: sales and operations reports.
* ``views``: analytic views by age band, home city and weekday.
* ``analytics``: revenue, customer, fleet and approximate (sketch) analytics.
* ``rules``: integrity rule sets, key checks and declared defaults.
* ``guards``: write guards with all-or-nothing writes.
* ``audit``: the column-level audit trail and row images.
* ``ticket_changes``: applying the ticket change feed.
* ``landing``: loading and merging the flight landing feed.
* ``staff``: the management hierarchy.
* ``etl``: extract-transform-append loads.
* ``fleet_design``: the early fleet design's rules.
"""
