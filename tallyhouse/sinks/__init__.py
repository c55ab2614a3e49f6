"""Writers for data marts, sorted tables, keyed tables, CSV exports and SQL databases."""
