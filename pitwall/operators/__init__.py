"""DataFrame operators: table writes, row-level changes, history, ranking, audits."""
