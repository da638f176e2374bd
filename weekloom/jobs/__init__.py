"""End-to-end batch jobs that take DataFrames as input and write under an output path."""
