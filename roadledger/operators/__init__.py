"""Domain-independent DataFrame operators for keys, lifetimes, timelines, graphs and ranks."""
