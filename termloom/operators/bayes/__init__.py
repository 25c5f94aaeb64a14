"""Multinomial and binary naive Bayes over tables of tokenized documents."""
