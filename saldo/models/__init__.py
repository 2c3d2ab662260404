"""Statistical models of loans and postings."""
