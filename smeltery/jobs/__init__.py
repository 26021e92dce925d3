"""Built-in jobs. Each takes a session and a location, and returns a DataFrame.

Read-only jobs (`checks`, `rules`, `reports`, `models`) accept the root of a loaded warehouse or a
snapshot folder. Jobs that write (`loads`, `merges`, `streams`) take a snapshot folder and dry-run
a load in a scratch warehouse, so a batch can be tested without modifying the real warehouse.
Dates come from `settings` rather than the system clock, which makes results reproducible;
date-dependent read-only jobs accept an `as_of` override.
"""
