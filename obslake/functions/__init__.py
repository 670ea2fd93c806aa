"""Column functions: value parsing and the strict JSON verdict."""
