"""Cleaning, validation, reporting and admission scoring for school records, on Spark."""
