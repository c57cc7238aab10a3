"""Dataset-agnostic DataFrame operators, configured by column roles."""
