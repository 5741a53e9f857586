"""DataFrame-to-DataFrame transformations that do not depend on storage paths or the current time.

Most take *actions*, the rows of both logs as returned by `tidewatch.sources.logs.read_actions`:
`service, user_id, time, day, action, source, os`. Unless an operator states otherwise, days and
weeks are in UTC, duplicate rows are counted, and strings are compared exactly.

The logs can be heavily skewed towards a single account. Raw rows are therefore always reduced by a
map-side aggregation first, and window partitions are bounded by the number of calendar periods,
such as a user's days or a metric's 15-minute periods.
"""
