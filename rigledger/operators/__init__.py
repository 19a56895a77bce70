"""DataFrame operators: feeds to daily tables, the fact table and its analyses."""
