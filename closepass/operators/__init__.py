"""DataFrame to DataFrame operators: parsing, validation, proximity join, sessions, ranking."""
