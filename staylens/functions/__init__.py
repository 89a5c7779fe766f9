"""Column expressions: tokens, calendar encodings, array statistics and settings parsing."""
