"""Query plans that compose the operators and decide which intermediate results to materialize."""
