"""DataFrame -> DataFrame transforms. Each is a declarative plan: no rows pass
through Python except where a module says so."""
