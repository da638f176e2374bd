"""Readers and writers: sales, plan records, CSV files, stored tables and scratch space."""
