"""Business logic as lazy DataFrame transformations. This package does not read files or write tables."""
