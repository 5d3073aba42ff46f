"""Sources: landed tables, the REST source and relational sinks."""
