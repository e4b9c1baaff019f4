"""The retail chain's data model: table schemas, constraints and joins shared across jobs."""
