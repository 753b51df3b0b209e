"""Document scoring with a small causal attention model and a unigram baseline."""
