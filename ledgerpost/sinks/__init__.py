"""Output sinks: outboxes, daily logs and tables."""
