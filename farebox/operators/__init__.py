"""``DataFrame -> DataFrame`` operators: conform, rules, derive, dedup, aggregate,
constraints, dimension upkeep, serving reads and analytics."""
