"""Fraud, event log, customer and product analytics."""
