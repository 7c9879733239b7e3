"""Sales pipeline: silver tables, marts, rankings and analysis built from the daily load."""
