"""DataFrame -> DataFrame operators. Each takes raw or prepared logs and returns a lazy plan."""
