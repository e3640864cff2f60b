"""Column-level helpers: parameter lookups, URL rules, text and time."""
