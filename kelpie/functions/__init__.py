"""Column expressions: game text, forms, requests, state messages and arrays."""
