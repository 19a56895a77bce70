"""Compositions of operators into jobs that read, build and write tables."""
