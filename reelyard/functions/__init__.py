"""Column expressions. They use built-in functions only and give the same result with or without ANSI mode."""
