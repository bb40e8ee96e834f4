"""Column-level building blocks: time parsing, keyword matching (inlined
or by automaton) and HTML extraction."""
