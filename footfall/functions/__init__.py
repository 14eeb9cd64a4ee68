"""Column expressions for row-level transformations of the review site's data."""
