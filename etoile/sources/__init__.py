"""Sources and sinks: raw feeds, the versioned warehouse, audit folders and JDBC export."""
