"""DataFrame-to-DataFrame operators: cleaning, marts, quality checks, profiling, accounts, model."""
