"""Credential detection and redaction using regex rules and a character-level CNN."""
