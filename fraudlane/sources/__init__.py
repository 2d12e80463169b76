"""Reading tables and landed topics; writing topics and tables."""
