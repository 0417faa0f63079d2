"""DataFrame-to-DataFrame operators: flatten, silver, gold, quality and audit reports."""
