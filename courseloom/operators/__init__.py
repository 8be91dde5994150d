"""Domain-independent DataFrame operators, parameterised by column and key names."""
