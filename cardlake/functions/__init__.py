"""Column expressions shared by the operators: predicates, keys, measures and quantiles."""
