"""Data sources and sinks: extracts, the shop database, the warehouse, CSV exports and trace files."""
