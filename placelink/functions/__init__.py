"""Column expressions: match keys, similarity scores, edit distances and identifiers."""
