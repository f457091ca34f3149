"""Data sources and sinks: landing folders, archives, databases and the warehouse."""
