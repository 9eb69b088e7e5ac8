"""End-to-end jobs that combine operators and persist their results in a `Database`."""
