"""Column expressions: keyed random draws, generators and text cleaning."""
