"""Standard transaction, log and order reports, plus the dashboard datasets."""
