"""I/O utilities for reading student records and writing results."""
