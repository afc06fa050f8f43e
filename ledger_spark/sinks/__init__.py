"""Writers for persistent tables and per-portal CSV exports."""
