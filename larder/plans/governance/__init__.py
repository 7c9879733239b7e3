"""Data governance: job run monitoring, catalog comments and tags, and table lineage."""
