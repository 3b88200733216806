"""Supporting analyses for a reconciliation: run diagnostics, fix priorities and change history."""
