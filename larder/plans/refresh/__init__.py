"""Daily refresh of the warehouse's bronze, silver and gold layers, and related audits."""
