"""Column-level rules: names, parsing, money."""
