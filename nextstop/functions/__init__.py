"""Column expressions for keys, dates, CSV text and binary search over sorted arrays."""
