"""Reconciliation of customer master data and partner assignments on Spark."""
