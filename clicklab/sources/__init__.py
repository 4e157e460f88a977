"""Readers and writers: tables, the raw click log, predictions, reports, runs."""
