"""Reading, parsing, writing and storing the review site's data."""
