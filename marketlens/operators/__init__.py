"""DataFrame-to-DataFrame operators: cleaning, profiling, ranking and graph jobs."""
