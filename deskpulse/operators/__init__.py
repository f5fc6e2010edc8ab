"""DataFrame -> DataFrame building blocks.  Each is a declarative plan."""
