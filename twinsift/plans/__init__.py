"""Batch jobs composed from the operators: clustering, maintenance, reports and parameter tuning."""
