"""Sources and sinks: stored pages, table snapshots and the training CSV."""
