"""Column functions: JSON decoding with malformed marking, JSON encoding."""
