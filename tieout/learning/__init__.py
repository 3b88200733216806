"""Models trained on the extracts to prioritize manual review and suggest corrections."""
