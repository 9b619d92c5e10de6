"""Sources and sinks: topics, commit-based datasets, keyed tables and dimension stores."""
