"""Jobs that write data: warehouse and layer builds, the daily refresh, and incremental loads."""
