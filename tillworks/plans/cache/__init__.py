"""Jobs that populate the key-value cache and reconstruct its state from the command log."""
