"""Token alignment between two tokenizations of the same text, for cross-tokenizer model distillation."""
