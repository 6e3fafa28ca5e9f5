"""Readers and writers for landed polls, stored pages, the CSV archive and versioned outputs."""
