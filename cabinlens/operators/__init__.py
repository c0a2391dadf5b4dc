"""DataFrame-to-DataFrame operators: profiling, cleaning, features, evaluation, reports."""
