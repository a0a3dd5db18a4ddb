"""DataFrame -> DataFrame operators of the growth report and the override sync."""
