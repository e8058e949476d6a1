"""Jobs of the project, each a composition of DataFrame operators."""
