"""PII detection and masking using exact patterns and a semi-Markov conditional random field."""
