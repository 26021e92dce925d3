"""Load plans: ordered, audited procedures that populate and update a warehouse."""
