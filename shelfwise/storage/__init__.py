"""Storage for scratch tables, job outputs and versioned tables."""
