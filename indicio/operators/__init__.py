"""DataFrame -> DataFrame operators. Each is a plan of built-in expressions."""
