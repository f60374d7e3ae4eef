"""Relational operators: DataFrame-to-DataFrame steps and the marts built from them."""
