"""Column expressions: parsing, scoring, distances, similarity, noise, text."""
