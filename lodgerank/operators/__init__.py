"""DataFrame operators that group, join or order rows."""
