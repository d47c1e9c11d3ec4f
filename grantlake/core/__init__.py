"""Domain-independent Spark utilities: skew handling, ranking, ordering and scratch space."""
