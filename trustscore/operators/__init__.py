"""The data work: column roles, profiles, quality checks, scores, run history and investigation queries."""
