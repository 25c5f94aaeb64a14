"""Hidden Markov models: decoding and training over tables of sequences."""
