"""Jobs that read input datasets or stored tables, apply the operators and commit to the store."""
