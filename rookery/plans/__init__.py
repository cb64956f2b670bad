"""Query plan utilities shared by operators: checkpoints, skew-safe joins, ordering, edge layouts."""
