"""Jobs composed from the operators: ingestion, presentation tables, reports."""
