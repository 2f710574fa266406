"""Sources and sinks: stored tables, raw portal payloads, partitioned stores."""
