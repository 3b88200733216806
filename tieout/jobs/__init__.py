"""Job entry points that read inputs, write outputs and report the run status."""
