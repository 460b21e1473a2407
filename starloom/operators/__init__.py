"""Generic star schema DataFrame operators, parameterized by key and attribute names."""
