"""Generic DataFrame operators, independent of the civic tables."""
