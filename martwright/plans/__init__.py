"""Jobs that build, load and repair the warehouse."""
