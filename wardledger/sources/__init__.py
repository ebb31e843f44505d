"""I/O for reading the warehouse and writing intermediate data, tables and results."""
