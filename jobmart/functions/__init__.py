"""Column expressions based on Spark built-in functions. All work with ANSI mode on or off."""
