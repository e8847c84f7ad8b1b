"""Readers and writers for daily files, staged tables, result files and scratch space."""
