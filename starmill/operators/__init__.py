"""Generic DataFrame operators, independent of the warehouse's tables and columns."""
